"""Exact deduplication that avoids shuffling the largest duplicate groups.

Texts are compared after ASCII lowercasing, with null treated as empty. Misra-Gries summaries find
candidate heavy-hitter digests and an exact count confirms them. The winner for each is broadcast,
so its duplicates are resolved map-side. Every other digest appears in at most ``1 / max_heavy``
of the rows and goes through a regular shuffle.

Exactly one row is kept per group: the one with the largest ``doc_id``. Null IDs rank last, and
ties are broken arbitrarily.
"""

import hashlib
import heapq
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    first_row_per_key,
    checkpoint_to_storage,
    text_bytes,
    row_struct,
)

MAX_HEAVY_HITTERS = 10_000


def _digest() -> Column:
    @F.arrow_udf("binary")
    def sha256(texts: pa.Array) -> pa.Array:
        digests = [hashlib.sha256(text.as_py().lower()).digest() for text in texts]
        return pa.array(digests, pa.binary())

    return sha256(text_bytes()).alias("digest")


def misra_gries(batches: Iterable[Iterable[Hashable]], n_counters: int) -> Counter:
    """Build a Misra-Gries frequency summary with at most ``n_counters`` entries.

    Each count is underestimated by at most ``1 / (n_counters + 1)`` of the total item count.
    Whole batches are merged into the summary, as in Agarwal et al. (2012).
    """
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > n_counters:
            cutoff = heapq.nlargest(n_counters + 1, summary.values())[-1]
            summary = Counter(
                {item: n - cutoff for item, n in summary.items() if n > cutoff}
            )
    return summary


def build_digest_table(docs: DataFrame) -> DataFrame:
    """Checkpoint each row's ``digest`` and ``claim``, a priority key where the largest wins."""
    priority = F.struct("doc_id", F.monotonically_increasing_id().alias("row_no"))
    return checkpoint_to_storage(docs.select(_digest(), priority.alias("claim")))


def find_heavy_hitters(
    digests: DataFrame, max_heavy: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Find duplicate digests that appear in more than ``1 / max_heavy`` of the rows.

    Returns ``(digest, group_size, winner)``. There are fewer than ``max_heavy`` heavy hitters and
    fewer than ``2 * max_heavy`` candidates.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = misra_gries(
            (batch["digest"].to_pylist() for batch in batches), 2 * max_heavy
        )
        if summary:
            yield pa.record_batch(
                {"digest": list(summary), "at_least": list(summary.values())}
            )

    threshold = digests.count() / max_heavy
    candidates = (
        digests.select("digest")
        .mapInArrow(summarize_partition, "digest binary, at_least long")
        .groupBy("digest")
        .agg(F.sum("at_least").alias("at_least"))
        .filter(F.col("at_least") > threshold / 2)
    )
    return checkpoint_to_storage(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.max("claim").alias("winner"))
        .filter(F.col("group_size") > max(threshold, 1))
    )


def mark_exact_duplicates(
    docs: DataFrame, max_heavy: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` per row, using SHA-256 digests."""
    digests = build_digest_table(docs)
    window = Window.partitionBy("digest")
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, max_heavy))
    infrequent_df = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {"group_size": F.count("*").over(window), "winner": F.max("claim").over(window)}
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(infrequent_df)
        .select(
            "claim.doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("claim.row_no") == F.col("winner.row_no")).alias("kept"),
            "digest",
        )
    )


def drop_exact_copies(docs: DataFrame, max_heavy: int = MAX_HEAVY_HITTERS) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest ``doc_id``."""
    heavy_hitters = F.broadcast(find_heavy_hitters(build_digest_table(docs), max_heavy))
    joined_df = docs.select(_digest(), "doc_id", row_struct()).join(
        heavy_hitters, "digest", "left"
    )
    is_candidate = F.col("winner").isNull() | F.col("doc_id").eqNullSafe(
        F.col("winner.doc_id")
    )
    candidates = joined_df.filter(is_candidate).select("digest", "doc_id", "row")
    return first_row_per_key(candidates, ["digest"], F.desc("doc_id")).select("row.*")
