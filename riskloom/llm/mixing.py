"""Mix sources to target weights using balanced sampling (the cube method).

If a source's target is 1.3 times its size, each document is included once, plus a second time with
probability 0.3. The flight phase of Deville and Tillé (2004) rounds these inclusion probabilities
to 0 or 1 while preserving the expected word and document counts. It runs on the blocks of a source
in parallel, then again on their merged undecided documents. A landing phase rounds the last few.

Documents are never split. Size is the number of words separated by ASCII whitespace, or 0 for null
text. Null is treated as a regular source, and a source with no words contributes no documents.
Duplicate rows are sampled individually. The sample depends on the rows and the seed, not on
partitioning or row order.
"""

import random
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    IDENTITY_COLUMNS,
    attach,
    first_row_per_key,
    identity,
    repeated,
    checkpoint_to_storage,
    row_struct,
    text_or_empty,
)
from riskloom.operators.columns import union_all

BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
BLOCK_DOCS = 8_192
LANDING_DOCS = 14

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROUNDING_TOLERANCE = 1e-9

# Landing phase penalty for being off by one document, as a fraction of the mean document size.
_DOCUMENT_COST = 0.05


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def weights_by_source(weights: Mapping[str, float], otherwise: float = 0.0) -> Column:
    """Look up each source's weight by name, defaulting to ``otherwise``."""
    entries = (
        F.lit(item)
        for name, weight in weights.items()
        for item in (name, float(weight))
    )
    return F.coalesce(F.create_map(*entries)[F.col("source")], F.lit(otherwise))


def with_source_targets(
    sources: DataFrame, weight: Column, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with one row per source and its ``source_size``.

    The budget is allocated by weight. Each source is capped at ``max_epochs``, and the excess is
    redistributed to the others (water-filling). Sources saturate in order of cap-to-weight ratio,
    so the final words per unit weight is the maximum over all prefixes of saturated sources.
    """
    cap = F.col("source_size") * float(max_epochs)
    source_weight = F.col("weight")
    all_sources = Window.partitionBy()
    saturation_order = all_sources.orderBy(F.try_divide(cap, source_weight), "source")
    preceding_sources = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    allocated = F.coalesce(
        F.sum(F.when(source_weight > 0, cap)).over(preceding_sources), F.lit(0.0)
    )
    budget = F.sum("source_size").over(all_sources) * float(budget_share)
    preceding_weight = F.coalesce(
        F.sum(source_weight).over(preceding_sources), F.lit(0.0)
    )
    level = F.try_divide(
        budget - allocated, F.sum(source_weight).over(all_sources) - preceding_weight
    )
    target = F.least(
        cap, F.coalesce(F.max("level").over(all_sources), F.lit(0.0)) * source_weight
    )
    with_level = sources.withColumn("weight", weight).withColumn("level", level)
    return with_level.withColumn("target", target).drop("level")


def run_flight_phase(
    probs: Sequence[float],
    sizes: Sequence[int],
    rand: Callable[[], float],
    max_undecided: int = 2,
) -> np.ndarray:
    """Round probabilities to 0 or 1, in order, until at most ``max_undecided`` are fractional.

    Preserves their sum, their size-weighted sum and the expected value of each probability.
    ``max_undecided`` must be at least 2.
    """
    probs, active = list(probs), []
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]
    for unit in undecided[: max(len(undecided) - max_undecided + 2, 0)]:
        active.append(unit)
        if len(active) < 3:
            continue
        a, b, c = (sizes[i] for i in active)
        null_vector = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        direction = [(i, slope) for i, slope in zip(active, null_vector) if slope]
        max_forward = min(((slope > 0) - probs[i]) / slope for i, slope in direction)
        max_backward = min((probs[i] - (slope < 0)) / slope for i, slope in direction)
        step = (
            max_forward
            if rand() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, slope in direction:
            updated = probs[i] + step * slope
            probs[i] = (
                updated
                if _ROUNDING_TOLERANCE < updated < 1 - _ROUNDING_TOLERANCE
                else round(updated)
            )
        active = [i for i in active if 0 < probs[i] < 1]
    return np.array(probs, float)


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few remaining fractional probabilities, minimizing word and document count error."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = roundings - probs[undecided]
    word_error = np.abs(deltas @ sizes[undecided])
    document_error = np.abs(deltas.sum(axis=1))
    best = np.argmin(word_error + _DOCUMENT_COST * (sizes.mean() + 1) * document_error)
    rounded = probs.copy()
    rounded[undecided] = roundings[best]
    return rounded


def _sort_for_flight_phase(block: pa.Table) -> pa.Table:
    """Sort by size, moving a few rows of varied sizes last so the landing phase can balance finely."""
    by_size = block.sort_by([("size", "ascending"), ("lot", "ascending")])
    is_reserved = np.zeros(len(block), bool)
    is_reserved[
        np.linspace(0, len(block), LANDING_DOCS // 2, endpoint=False, dtype=int)
    ] = True
    return by_size.take(np.argsort(is_reserved, kind="stable"))


def _round_inclusion_probabilities(
    units: DataFrame, max_blocks: int, fan_in: int
) -> DataFrame:
    """Round every ``share`` to 0 or 1 block by block, merging until each source has one block."""

    def round_block(block: pa.Table) -> pa.Table:
        block = _sort_for_flight_phase(block)
        sizes = block["size"].to_numpy()
        n_blocks = block["n_blocks"][0].as_py()
        rand = random.Random(f"{block['lot'][0]}:{n_blocks}").random
        probs = run_flight_phase(
            block["share"].to_pylist(), sizes.tolist(), rand, LANDING_DOCS
        )
        if n_blocks == 1:
            probs = run_landing_phase(probs, sizes)
        return block.set_column(block.column_names.index("share"), "share", [probs])

    rounded = units.groupBy("source_no", "block").applyInArrow(
        round_block, units.schema
    )
    if max_blocks == 1:
        return rounded
    rounded = checkpoint_to_storage(rounded)
    is_decided = F.col("share").isin(0.0, 1.0)
    merged = rounded.filter(~is_decided).withColumns(
        {
            "block": F.floor(F.col("block") / fan_in),
            "n_blocks": F.ceil(F.col("n_blocks") / fan_in),
        }
    )
    remaining = _round_inclusion_probabilities(merged, -(max_blocks // -fan_in), fan_in)
    return union_all([rounded.filter(is_decided), remaining])


def _document_key() -> list[Column]:
    return identity(F.col("source"), F.col("source").isNull())


def sample_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies)`` and identity columns per row.

    The total budget is ``budget_share`` times the corpus word count. ``weight`` is an expression
    over ``source``, ``source_size`` and ``source_docs``, such as one from ``weights_by_source``.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = docs.select("doc_id", "source", size, *_document_key())
    row_counts = checkpoint_to_storage(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n_rows"))
    )
    sources = row_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
        F.sum("n_rows").alias("source_docs"),
    )
    source_key = F.concat_ws("", F.col("source").isNull().cast("string"), "source")
    targets = checkpoint_to_storage(
        with_source_targets(sources, weight, budget_share, max_epochs).select(
            source_key.alias("source_key"),
            F.monotonically_increasing_id().alias("source_no"),
            "source_size",
            "target",
            F.ceil(F.col("source_docs") / block_docs).alias("n_blocks"),
        )
    )
    hashed_rows = repeated(row_counts, "n_rows").withColumns(
        {
            "source_key": source_key,
            "lot": F.xxhash64(*IDENTITY_COLUMNS, "repeat_no", F.lit(seed)),
        }
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = (
        attach(hashed_rows, targets, "source_key", "lot")
        .withColumns(
            {"block": F.pmod("lot", "n_blocks"), "share": rate - F.floor(rate)}
        )
        .drop("source_key", "repeat_no")
    )
    max_blocks = targets.agg(F.max("n_blocks")).first()[0] or 1
    rounded = _round_inclusion_probabilities(
        units, max_blocks, max(block_docs // LANDING_DOCS, 2)
    )
    copies = (F.floor(rate) + F.col("share")).cast("long").alias("copies")
    return rounded.select(
        "doc_id", "source", "size", "source_size", "target", copies, *IDENTITY_COLUMNS
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each document as many times as ``sample_mix`` selected it.

    Rows with the same ``doc_id``, source and text are represented by an arbitrary one of them.
    """
    copy_counts = (
        mix.filter(F.col("copies") > 0)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
    )
    unique_rows = first_row_per_key(
        docs.select(*_document_key(), row_struct()), IDENTITY_COLUMNS
    )
    return repeated(unique_rows.join(copy_counts, IDENTITY_COLUMNS), "copies").select(
        "row.*"
    )
