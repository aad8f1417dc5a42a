"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm import near_dedup
from riskloom.llm.components import connected_components
from riskloom.llm.minhash import LshBanding, build_shingle_sets
from riskloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_copies,
    mark_near_duplicates,
)
from riskloom.llm.queries import near_copies
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus, generate_text


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def groups_of(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_near_duplicates(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (n_common := len(a & b)) and 4 * n_common >= 3 * (len(a) + len(b) - n_common)
    ]
    for row_index, component in groups_of(range(len(rows)), edges).items():
        doc_ids = [
            rows[member][0] for member in component if rows[member][0] is not None
        ]
        yield rows[row_index][0], len(shingle_sets[row_index]), min(
            doc_ids, default=None
        )


def make_token_sequence(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_near_duplicate_rows():
    chain = [make_token_sequence("chain", 10 * i, 10 * i + 100) for i in range(20)]
    at_threshold = [make_token_sequence("on", 0, 104), make_token_sequence("on", 0, 79)]
    below_threshold = [
        make_token_sequence("under", 0, 104),
        make_token_sequence("under", 0, 78),
    ]
    boilerplate = [
        f"{generate_text('shared', 80)} {generate_text(i, i)}" for i in range(60)
    ]
    duplicates = [
        generate_text("copied", 60),
        generate_text("copied", 60).upper().replace(" ", "\n"),
    ] * 20
    texts = [
        *chain,
        *at_threshold,
        *below_threshold,
        *boilerplate,
        *duplicates,
        "a b",
        "A  B",
        "a b c",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), (None, "a b"), *EDGE_CASE_ROWS]


def test_shingles_do_not_cross_document_boundaries():
    texts = [make_token_sequence("w", 0, n) for n in (0, 1, 4, 5, 0, 6, 30, 2)] + [
        "a " * 9,
        "",
    ]
    batched_sets = build_shingle_sets([text.encode() for text in texts], 5)
    for text, hashes in zip(texts, batched_sets, strict=True):
        assert len(hashes) == len(shingles(text))
        assert hashes.tolist() == build_shingle_sets([text.encode()], 5)[0].tolist()


def test_clusters_match_brute_force(spark, folder_of, tiny_dir):
    sample_rows = spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()
    rows = make_near_duplicate_rows() + [
        (1000 + row.doc_id, row.text) for row in sample_rows
    ]
    expected = Counter(
        (*row, row[0] == row[2]) for row in brute_force_near_duplicates(rows)
    )
    assert row_multiset(near_copies(spark, folder_of(rows))) == expected


def test_finds_all_duplicates_when_bucket_representative_is_dissimilar(spark):
    class SingleBucketBanding(LshBanding):
        def buckets(self, shingle_sets):
            return np.zeros((len(shingle_sets), 1), np.int64)

    rows = make_near_duplicate_rows()
    marked_df = mark_near_duplicates(
        corpus(spark, rows), SimilarityConfig(banding=SingleBucketBanding())
    )
    assert row_multiset(marked_df) == Counter(brute_force_near_duplicates(rows))


def test_large_cluster_deduplicates_to_one_row_with_bounded_comparisons(
    spark, monkeypatch
):
    pair_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    docs_df = corpus(
        spark,
        [(i, f"{generate_text(0, 150)} edit{i}") for i in range(600)] + EDGE_CASE_ROWS,
    )
    expected = row_multiset(
        docs_df.filter("doc_id IS NULL OR doc_id NOT BETWEEN 1 AND 599").distinct()
    )
    assert row_multiset(drop_near_copies(docs_df)) == expected
    assert sum(pair_counts) < 4 * 600


@pytest.mark.parametrize("size", [12, 120, 2400])
def test_densified_minhash_estimates_jaccard_similarity(size):
    estimates = []
    for trial in range(30):
        texts = [
            make_token_sequence(f"{trial}:", start, start + size + 4)
            for start in (0, size // 4)
        ]
        signature_a, signature_b = LshBanding().signatures(
            build_shingle_sets([text.encode() for text in texts], 5)
        )
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.025)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((400, i) for i in range(200, 400)), (7, 7)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    component_by_node = groups_of({node for edge in edges for node in edge}, edges)
    expected = Counter(
        (node, min(component))
        for node, component in component_by_node.items()
        if node > min(component)
    )
    assert (
        row_multiset(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )
