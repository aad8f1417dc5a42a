"""Cluster near-duplicates with MinHash LSH, verifying every match on the full shingle sets.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes are hashed into LSH buckets and compared only with their bucket's centre, giving a star of
   ``n - 1`` edges instead of all pairs. The centre is the member with the most bucket collisions
   across all bands, a proxy for being the most similar to the others.
3. If a bucket still spans several connected components, its members may match each other. An
   exact prefix filter finds those matches, so no bucket has to be capped or dropped.

Text that is null or has no words has an empty set and never matches. Duplicate rows share a
component. A component's id is its smallest ``doc_id``, and is null only if all its ids are null.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from riskloom.llm.batches import Columns, map_texts, iter_text_chunks
from riskloom.llm.components import connected_components, with_root
from riskloom.llm.frames import (
    IDENTITY_COLUMNS,
    attach,
    first_row_per_key,
    identity,
    checkpoint_to_storage,
    text_bytes,
    row_struct,
)
from riskloom.llm.minhash import LshBanding, build_shingle_sets
from riskloom.operators.lookups import frequent_keys, salted_left_join

_CHUNK_BYTES = 512 * 1024


class SimilarityConfig(NamedTuple):
    """Match settings: shingle sets must have a Jaccard similarity of at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 75
    banding: LshBanding = LshBanding()


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, identity columns, ``n_shingles``, ``set_digest`` and ``buckets`` per row."""

    def sketch_texts(texts: list[bytes]) -> Columns:
        shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
        return {
            "n_shingles": [len(hashes) for hashes in shingle_sets],
            "set_digest": [
                xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
            ],
            "buckets": list(similarity.banding.buckets(shingle_sets)),
        }

    schema = "n_shingles long, set_digest binary, buckets array<long>"
    return checkpoint_to_storage(
        map_texts(docs, sketch_texts, schema, ["doc_id", *identity()], _CHUNK_BYTES)
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty set, keeping its first document's sketch."""
    first_sketch = F.min(
        F.struct(*IDENTITY_COLUMNS, "doc_id", "n_shingles", "buckets")
    ).alias("first")
    distinct_sets = (
        sketches.filter(F.col("n_shingles") > 0).groupBy("set_digest").agg(first_sketch)
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return checkpoint_to_storage(distinct_sets.select(node_id, "set_digest", "first.*"))


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, n_shingles, centre, centre_shingles)`` for each non-centre member."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node", "n_shingles")
    has_collisions = F.col("n_mates") > 0
    shared_buckets = (
        members.groupBy("bucket")
        .agg((F.count("*") - 1).alias("n_mates"))
        .filter(has_collisions)
    )
    colliding_members = checkpoint_to_storage(
        attach(members, checkpoint_to_storage(shared_buckets), "bucket", "node")
        .filter(has_collisions)
        .withColumn("n_mates", F.sum("n_mates").over(Window.partitionBy("node")))
    )
    centre = F.max(F.struct("n_mates", "node", "n_shingles"))
    centres = colliding_members.groupBy("bucket").agg(
        centre["node"].alias("centre"), centre["n_shingles"].alias("centre_shingles")
    )
    edges = attach(colliding_members.drop("n_mates"), centres, "bucket", "node")
    return checkpoint_to_storage(edges.filter(F.col("node") != F.col("centre")))


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, star_edges: DataFrame
) -> DataFrame:
    """Return ``(node, n_shingles, text)`` for nodes that share a bucket with another node."""
    candidate_ids = star_edges.select(
        F.explode(F.array("node", "centre")).alias("node")
    ).distinct()
    candidates = nodes.join(candidate_ids, "node").select(
        "node", "n_shingles", *IDENTITY_COLUMNS
    )
    texts = first_row_per_key(docs.select(*identity(), "text"), IDENTITY_COLUMNS)
    return checkpoint_to_storage(
        texts.join(candidates, IDENTITY_COLUMNS).drop(*IDENTITY_COLUMNS)
    )


def _confirm(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``(node, other)`` pairs whose exact Jaccard similarity meets the threshold."""
    shingle_words = similarity.shingle_words
    min_percent = similarity.min_percent

    def is_match(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * overlap >= min_percent * (len(left) + len(right) - overlap)

    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, left_texts in iter_text_chunks(batches, _CHUNK_BYTES):
            right_texts = rows["other_text"].to_pylist()
            distinct_texts = list({*left_texts, *right_texts})
            shingles_by_text = dict(
                zip(distinct_texts, build_shingle_sets(distinct_texts, shingle_words))
            )
            matches = map(
                is_match,
                map(shingles_by_text.get, left_texts),
                map(shingles_by_text.get, right_texts),
            )
            yield rows.select(["node", "other"]).filter(np.fromiter(matches, bool))

    pairs = checkpoint_to_storage(pairs.distinct())
    node_texts = texts.select("node", text_bytes())
    other_texts = node_texts.toDF("other", "other_text")
    hot_keys = frequent_keys(pairs, ["other"])
    text_pairs = salted_left_join(
        pairs.join(node_texts, "node"), other_texts, ["other"], "node", hot_keys
    )
    return checkpoint_to_storage(
        text_pairs.mapInArrow(filter_matches, "node long, other long")
    )


def _find_unresolved_nodes(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for members of buckets that still span several components."""
    members = checkpoint_to_storage(
        with_root(star_edges.select("bucket", "node"), components)
    )
    bucket_status = members.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("unsettled")
    )
    flagged = attach(members, bucket_status.filter("unsettled"), "bucket", "node")
    return flagged.filter("unsettled").select("node", "root").distinct()


def _prefix_filter_candidates(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-component candidate pairs, including every pair that meets the threshold.

    Only shingles found in several components are considered. The rarest one shared by two similar
    sets must leave enough more frequent ones in both to reach the threshold (Xiao et al., 2008).
    For each shingle, one component (most likely the largest) is indexed but left off the probe side.
    """
    min_percent = similarity.min_percent

    def extract_shingles(chunk: list[bytes]) -> Columns:
        shingle_sets = build_shingle_sets(chunk, similarity.shingle_words)
        return {"shingles": [hashes.view(np.int64) for hashes in shingle_sets]}

    passthrough_cols = ["node", "root", "n_shingles"]
    shingle_sets = map_texts(
        texts, extract_shingles, "shingles array<long>", passthrough_cols, _CHUNK_BYTES
    )
    postings = (
        checkpoint_to_storage(shingle_sets)
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        (F.min("root") < F.max("root")).alias("crosses"),
        F.min_by("root", F.xxhash64("node")).alias("passive_root"),
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "shingle"
    )
    prefixes = checkpoint_to_storage(
        attach(
            postings,
            checkpoint_to_storage(shingle_stats.filter("crosses")),
            "shingle",
            "node",
        )
        .filter("crosses")
        .withColumn("reach", F.row_number().over(by_frequency_desc).cast("long"))
        .filter(100 * F.col("reach") >= min_percent * F.col("n_shingles"))
    )
    inverted_index = prefixes.select(
        "shingle", F.struct("node", "root", "n_shingles", "reach").alias("to")
    )
    probes = prefixes.filter(F.col("root") != F.col("passive_root"))
    is_canonical_order = (F.col("root") < F.col("to.root")) | (
        F.col("to.root") == F.col("passive_root")
    )
    total_size = F.col("n_shingles") + F.col("to.n_shingles")
    can_meet_threshold = (100 + min_percent) * F.least(
        "reach", "to.reach"
    ) >= min_percent * total_size
    pairs = probes.join(inverted_index, "shingle").filter(
        is_canonical_order & can_meet_threshold
    )
    return pairs.select("to.node", F.col("node").alias("other"))


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, identity, ``n_shingles`` and cluster representative (``first``)."""
    sketches = _compute_sketches(docs, similarity)
    nodes = _deduplicate_sketches(sketches)
    star_edges = _build_star_edges(nodes)
    texts = _get_candidate_texts(docs, nodes, star_edges)

    size_cols = ["n_shingles", "centre_shingles"]
    passes_size_filter = 100 * F.least(
        *size_cols
    ) >= similarity.min_percent * F.greatest(*size_cols)
    star_pairs = star_edges.filter(passes_size_filter).select(
        "node", F.col("centre").alias("other")
    )
    components = connected_components(_confirm(star_pairs, texts, similarity))
    prefix_pairs = _prefix_filter_candidates(
        texts.join(_find_unresolved_nodes(star_edges, components), "node"), similarity
    )
    components = connected_components(
        components.union(_confirm(prefix_pairs, texts, similarity))
    )

    doc_key = F.struct(*IDENTITY_COLUMNS, "doc_id")
    nodes_with_root = checkpoint_to_storage(
        with_root(nodes.drop("buckets"), components)
    )
    representatives = nodes_with_root.groupBy("root").agg(F.min(doc_key).alias("first"))
    representative_by_set = attach(
        nodes_with_root, representatives, "root", "node"
    ).select("set_digest", "first")
    clustered = attach(
        sketches.drop("buckets"), representative_by_set, "set_digest", "doc_hash"
    )
    return clustered.withColumn("first", F.coalesce("first", doc_key))


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row."""
    component_id = F.col("first.doc_id").alias("component_id")
    return _cluster_documents(docs, similarity).select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, choosing one with the smallest ``doc_id``."""
    representatives = (
        _cluster_documents(docs, similarity)
        .select("first.*")
        .select(*IDENTITY_COLUMNS)
        .distinct()
    )
    unique_rows = first_row_per_key(
        docs.select(*identity(), row_struct()), IDENTITY_COLUMNS
    )
    return unique_rows.join(representatives, IDENTITY_COLUMNS, "left_semi").select(
        "row.*"
    )
