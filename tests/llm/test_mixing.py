"""Test source targets against iterative reallocation, and cube sampling for balance and bias."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.mixing import (
    apply_mix,
    round_robin_weights,
    sample_mix,
    run_flight_phase,
    weights_by_source,
)
from riskloom.llm.queries import source_mix
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus


def make_source_rows(doc_counts):
    rng = random.Random(0)
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    return [
        (i, "w " * rng.randint(0, 90), None, source) for i, source in enumerate(sources)
    ]


def expected_allocations(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name
            for name, allocation in allocations.items()
            if allocation > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * source_sizes[name]
            budget -= targets[name]
            del weights[name]


def test_sampled_sizes_approximate_reallocated_targets(spark, folder_of):
    doc_counts = {
        "hot": 500,
        "Z": 3,
        "": 90,
        "src10": 40,
        "src9": 200,
        "é": 150,
        None: 120,
    }
    rows = [*make_source_rows(doc_counts), (5000, None, None, "wordless")]
    source_by_doc_id = {row[0]: row[3] for row in rows}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len((text or "").split())
    targets = expected_allocations(source_sizes)
    mix_rows = source_mix(spark, folder_of(rows)).collect()
    assert len(mix_rows) == len(rows)
    for row in mix_rows:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, abs=10)
    assert row_multiset(source_mix(spark, folder_of(rows[::-1], 7))) == Counter(
        map(tuple, mix_rows)
    )


def test_skewed_source_stays_balanced_after_merging_blocks(spark):
    rows = (
        make_source_rows({"hot": 1_200}) + [(7, "one repeated row", None, "hot")] * 600
    )
    mix_df = sample_mix(
        corpus(spark, rows), round_robin_weights([1]), 0.3, block_docs=60
    ).toPandas()
    assert len(mix_df) == len(rows) and set(mix_df.copies) == {0, 1}
    assert (mix_df.copies * mix_df["size"]).sum() == pytest.approx(
        mix_df.target[0], abs=45
    )
    assert mix_df.copies.sum() == pytest.approx(0.3 * len(rows), abs=2)


@given(
    st.lists(st.tuples(st.floats(0, 1), st.integers(0, 5_000)), min_size=1),
    st.randoms(),
)
def test_flight_phase_preserves_count_and_size_totals(units, rng):
    inclusion_probs, sizes = zip(*units)
    updated_probs = run_flight_phase(inclusion_probs, sizes, rng.random)
    assert ((updated_probs > 0) & (updated_probs < 1)).sum() <= 2 and (
        (updated_probs >= 0) & (updated_probs <= 1)
    ).all()
    assert updated_probs.sum() == pytest.approx(sum(inclusion_probs), abs=1e-6)
    assert updated_probs @ sizes == pytest.approx(
        np.dot(inclusion_probs, sizes), abs=1e-2
    )


def test_flight_phase_preserves_inclusion_probabilities():
    inclusion_probs = [0.1, 0.3, 0.5, 0.7, 0.2, 0.9]
    sizes = [1, 5, 5, 5, 40, 9]
    rng = random.Random(0)
    mean_probs = np.mean(
        [run_flight_phase(inclusion_probs, sizes, rng.random) for _ in range(8_000)],
        axis=0,
    )
    np.testing.assert_allclose(mean_probs, inclusion_probs, atol=0.02)


def test_apply_mix_replicates_and_drops_whole_rows(spark):
    docs_df = corpus(
        spark, make_source_rows({"kept": 30, "unwanted": 30}) + EDGE_CASE_ROWS
    )
    mix_df = sample_mix(
        docs_df,
        weights_by_source({"kept": 1, "unwanted": 0}, otherwise=1),
        budget_share=3,
    )
    included_df = docs_df.where("source IS DISTINCT FROM 'unwanted'")
    assert row_multiset(apply_mix(docs_df, mix_df)) == row_multiset(
        included_df.union(included_df)
    )
