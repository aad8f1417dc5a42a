"""Gradient-boosted trees trained on a full large table, cached in Spark as blocks of binned rows.

``GBTClassifier`` scans every feature of every row at every level of every tree. Here the same
algorithm does far less work: tasks build histograms over feature bundles, and only for the smaller
child of each split. Sums are exact and sampling is by key, so partitioning cannot affect the model.
"""

import math
import operator
import sys
from collections.abc import Iterable, Iterator
from dataclasses import asdict
from functools import partial
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.histogram_trees import (
    BinnedRows,
    TreeGrower,
    Levels,
    BoostingRound,
    compute_cut_points,
    negative_gradients,
    tree_weights,
)
from riskloom.models.learners import BoostingParams
from riskloom.models.saved_trees import as_mllib_model
from riskloom.operators.sampling import sample_rows
from riskloom.schema import KEY, LABEL
from riskloom.sources.scratch import shared_folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, bin edges are computed from this many rows, or max_bins squared if that is larger.
_BINNING_SAMPLE_ROWS = 10_000
_ROWS_PER_CHUNK = 1_000
_PIECES_PER_BLOCK = 128
_MIN_ROWS_PER_TASK = 100_000
_ROUNDS_PER_CHECKPOINT = 20
# If tasks * nodes exceeds this, histograms are summed in a shuffle before being collected.
_MAX_COLLECTED_HISTOGRAMS = 256


class _SamplingParams(NamedTuple):
    """Per-round parameters that keep row sampling and target rounding consistent across blocks."""

    row_share: float
    multiplier: int
    unit: float

    def start(self, block: tuple, margins: np.ndarray | None) -> BoostingRound:
        """Start a boosting round for a block. The first has no margins and fits the labels."""
        binned, signed_labels, key_hashes = block
        targets = (
            signed_labels
            if margins is None
            else negative_gradients(signed_labels, margins)
        )
        sample_mask = None
        if self.row_share < 1:
            sample_mask = key_hashes * np.uint32(self.multiplier) < np.uint32(
                self.row_share * 2**32
            )
        return BoostingRound(
            binned, np.rint(targets / self.unit) * self.unit, sample_mask
        )


def _compute_bin_edges(rows: DataFrame, max_bins: int, seed: int) -> list[np.ndarray]:
    """Compute each feature's cut points from a sample of the rows."""

    def compute_feature_cuts(feature_values: pa.Table) -> pa.Table:
        cuts = compute_cut_points(feature_values["col"].to_numpy(), max_bins)
        return pa.table({"pos": feature_values["pos"][:1], "cuts": [cuts.tobytes()]})

    sampled_df = sample_rows(rows, KEY, max(_BINNING_SAMPLE_ROWS, max_bins**2), seed)
    exploded_df = sampled_df.select(F.posexplode("values"))
    cut_rows = (
        exploded_df.groupBy("pos")
        .applyInArrow(compute_feature_cuts, "pos int, cuts binary")
        .collect()
    )
    return [np.frombuffer(cuts) for _, cuts in sorted(cut_rows)]


def _build_binned_blocks(
    rows: DataFrame, cuts: list[np.ndarray], n_partitions: int
) -> RDD:
    """Bin all rows and repartition them evenly into blocks.

    A block is stored as a header followed by each bundle's codes, as small items transfer faster.
    """
    bins_per_feature = [len(feature_cuts) + 1 for feature_cuts in cuts]
    bins_field = ("bins", np.min_scalar_type(max(bins_per_feature) - 1), (len(cuts),))
    record_dtype = np.dtype([bins_field, ("sign", np.int8), ("lot", np.uint32)])

    def bin_and_assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_offset = TaskContext.get().partitionId()
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(len(batch), len(cuts))
            if not np.isfinite(values).all():
                raise ValueError("features must not be NaN or infinite")
            records = np.empty(len(batch), record_dtype)
            columns = values.T.copy()
            records["bins"] = np.array(
                list(map(np.searchsorted, cuts, columns)), bins_field[1]
            ).T
            records["sign"] = 2 * batch[LABEL].to_numpy() - 1
            records["lot"] = batch["lot"].to_numpy()
            chunks = np.array_split(records, math.ceil(len(batch) / _ROWS_PER_CHUNK))
            partition_ids = (partition_offset + np.arange(len(chunks))) % n_partitions
            yield pa.record_batch(
                [partition_ids, [chunk.tobytes() for chunk in chunks]],
                ["task", "piece"],
            )
            partition_offset += len(chunks)

    def assemble_blocks(chunks: Iterable[tuple[int, bytes]]) -> Iterator:
        chunks = (chunk for _, chunk in chunks)
        while block_bytes := b"".join(islice(chunks, _PIECES_PER_BLOCK)):
            records = np.frombuffer(block_bytes, record_dtype)
            codes, *tables = BinnedRows.of(records["bins"].T.copy(), bins_per_feature)
            yield len(codes), tables, records["sign"].copy(), records["lot"].copy()
            yield from codes

    chunks = rows.select(LABEL, "values", F.hash(KEY).alias("lot"))
    chunks = chunks.mapInArrow(bin_and_assign_partitions, "task long, piece binary").rdd
    return chunks.partitionBy(n_partitions, int).mapPartitions(assemble_blocks)


def _persist_unbatched(rdd: RDD) -> RDD:
    """Persist an RDD with items pickled individually, so ``zip`` pairs them without rebatching.

    The JVM already holds them as bytes; a serialized storage level would add decoding to each pass.
    """
    unbatched_rdd = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    return unbatched_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _with_margins(pairs: Iterable[tuple]) -> Iterator[tuple[tuple, np.ndarray | None]]:
    """Yield each ``(binned rows, signed labels, key hashes)`` block with its header's margins."""
    pairs = iter(pairs)
    for (n_bundles, tables, signed_labels, key_hashes), margins in pairs:
        codes = [bundle for bundle, _ in islice(pairs, n_bundles)]
        yield (BinnedRows(codes, *tables), signed_labels, key_hashes), margins


def _histograms(
    rows: RDD, draw: _SamplingParams, levels: Levels, places: list[int]
) -> list[np.ndarray]:
    """Sum ``BoostingRound.histograms`` over all blocks."""

    def aggregate_partition(partition: Iterable) -> Iterator[tuple[int, np.ndarray]]:
        totals = {}
        for block, margins in _with_margins(partition):
            for node, histogram in zip(
                places, draw.start(block, margins).histograms(levels, places)
            ):
                totals[node] = totals.get(node, 0) + histogram
        yield from totals.items()

    histograms_rdd = rows.mapPartitions(aggregate_partition)
    totals = dict.fromkeys(places, 0)
    if rows.getNumPartitions() * len(places) > _MAX_COLLECTED_HISTOGRAMS:
        histograms_rdd = histograms_rdd.reduceByKey(
            operator.add, min(rows.getNumPartitions(), len(places)), int
        )
    for node, histogram in histograms_rdd.collect():
        totals[node] += histogram
    return list(totals.values())


def _update_margins(rows: RDD, levels: Levels, weight: float) -> RDD:
    """Add a tree's weighted predictions to each block's margins, padding with a None per bundle."""

    def add_tree(partition: Iterable) -> Iterator[np.ndarray]:
        for (binned, signed_labels, _), margins in _with_margins(partition):
            delta = weight * BoostingRound(binned, signed_labels).predictions(levels)
            yield delta if margins is None else margins + delta
            yield from repeat(None, len(binned.codes))

    return _persist_unbatched(rows.mapPartitions(add_tree))


def fit_in_blocks(
    learner: BoostingParams,
    rows: DataFrame,
    features_col: str,
    seed: int,
    max_tasks: int,
) -> GBTClassificationModel:
    """Train on all labeled rows, running one Spark job per tree level.

    Only histograms are collected. Their size depends on the number of bins and nodes, not rows.
    """
    spark = rows.sparkSession
    params = asdict(learner)
    n_rows = rows.count()
    invalid_label_error = F.raise_error(f"{LABEL} must be 0 or 1")
    label = F.when(F.col(LABEL).isin(0, 1), F.col(LABEL).cast("int")).otherwise(
        invalid_label_error
    )
    values = vector_to_array(features_col, "float32")
    rows = rows.select(KEY, label.alias(LABEL), values.alias("values"))
    estimator = learner.estimator(seed)
    cuts = _compute_bin_edges(rows, learner.max_bins, seed)
    grower = TreeGrower(cuts, params, seed)
    # Targets lie in [-4, 4], so once quantized to multiples of this step they sum exactly.
    quantization_step = 2.0 ** (n_rows.bit_length() - 50)
    shared_folder(spark)
    blocks_rdd = _persist_unbatched(
        _build_binned_blocks(
            rows, cuts, min(max_tasks, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
        )
    )
    blocks_rdd.checkpoint()
    margin_rdds = [_persist_unbatched(blocks_rdd.map(lambda _: None))]
    trees = []
    try:
        blocks_rdd.count()
        for round_no, weight in enumerate(tree_weights(params), 1):
            # zip runs on the executor that caches the block; union only gives host-level locality.
            zipped_rdd = blocks_rdd.zip(margin_rdds[-1])
            sampling_params = _SamplingParams(
                learner.row_share,
                int(grower.random.integers(2**32)) | 1,
                quantization_step,
            )
            trees.append(grower.grow(partial(_histograms, zipped_rdd, sampling_params)))
            if len(margin_rdds) > 1:
                margin_rdds.pop(0).unpersist()
            margin_rdds.append(_update_margins(zipped_rdd, trees[-1], weight))
            if round_no % _ROUNDS_PER_CHECKPOINT == 0:
                margin_rdds[-1].checkpoint()
    finally:
        for cached_rdd in (blocks_rdd, *margin_rdds):
            cached_rdd.unpersist(blocking=True)
    return as_mllib_model(spark, estimator, trees, tree_weights(params), len(cuts))
