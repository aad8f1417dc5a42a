"""Pairwise correlation and correlation-based feature selection for wide tables with nulls.

A few hundred columns produce tens of thousands of pairs, which is too many aggregates for one
query plan, and MLlib's correlation does not support pairwise deletion of nulls. Each partition is
therefore reduced to per-pair moments with matrix products, and Spark merges them by pair.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql_text import double_array, literal_array

# Absolute correlation above which a pair of columns is considered redundant.
CORRELATION_THRESHOLD = 0.85

_MOMENTS_SCHEMA = "a int, b int, n double, mean_a double, mean_b double, aa double, bb double, ab double"


def _make_moments_reducer(
    width: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the per-partition reducer as a closure, so it is serialised with the job."""

    def compute_pair_moments(x, y):
        """Compute the six moments of two columns directly, over rows where both are non-null."""
        both_present = ~np.isnan(x) & ~np.isnan(y)
        x, y = x[both_present], y[both_present]
        mean_x = x[0] + (x - x[0]).mean()
        mean_y = y[0] + (y - y[0]).mean()
        x, y = x - mean_x, y - mean_y
        return len(x), mean_x, mean_y, x @ x, y @ y, x @ y

    def deduplicate_masks(is_null):
        """Return the distinct 0/1 non-null masks and each column's index into them."""
        seen = {}
        first_seen = [
            seen.setdefault(mask.tobytes(), i) for i, mask in enumerate(is_null)
        ]
        unique_idx, mask_idx = np.unique(np.array(first_seen, int), return_inverse=True)
        return (~is_null[unique_idx]).astype(float), mask_idx

    def compute_batch_moments(values, a, b):
        """Compute the six moments of all pairs, zero-filling nulls to exclude them from sums."""
        centred = values.T.copy()
        is_null = np.isnan(centred)
        masks, mask_idx = deduplicate_masks(is_null)
        pair_counts = masks @ masks.T
        median_idx = pair_counts.diagonal().astype(int)[mask_idx] // 2
        centre = np.nan_to_num(
            [np.sort(column)[i] for column, i in zip(centred, median_idx)]
        )
        centred -= centre[:, None]
        np.putmask(centred, is_null, 0.0)
        n = pair_counts[mask_idx[a], mask_idx[b]]
        products = centred @ centred.T
        sums = (centred @ masks.T)[:, mask_idx]
        squares = (np.square(centred, out=centred) @ masks.T)[:, mask_idx]
        shift_a = sums[a, b] / np.maximum(n, 1)
        shift_b = sums[b, a] / np.maximum(n, 1)
        aa = squares[a, b] - sums[a, b] * shift_a
        bb = squares[b, a] - sums[b, a] * shift_b
        ab = products[a, b] - sums[a, b] * shift_b
        moments = np.stack([n, centre[a] + shift_a, centre[b] + shift_b, aa, bb, ab])
        # The subtractions above suffer catastrophic cancellation when a pair's complete rows
        # cluster far from the column centre. Recompute those few so constants keep zero variance.
        for pair in np.flatnonzero(
            (aa < 1e-4 * squares[a, b]) | (bb < 1e-4 * squares[b, a])
        ):
            moments[:, pair] = compute_pair_moments(
                values[:, a[pair]], values[:, b[pair]]
            )
        return moments

    def merge_moments(acc, partial):
        """Merge one batch into the running moments in place (Chan, Golub and LeVeque, 1979)."""
        weight = partial[0] / np.maximum(acc[0] + partial[0], 1)
        delta = partial[1:3] - acc[1:3]
        acc[3:] += partial[3:] + delta[[0, 1, 0]] * delta[[0, 1, 1]] * acc[0] * weight
        acc[1:3] += delta * weight
        acc[0] += partial[0]

    def reduce_partition(batches):
        a, b = (index.astype(np.int32) for index in np.triu_indices(width))
        acc = np.zeros((6, len(a)))
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            merge_moments(
                acc, compute_batch_moments(values.reshape(batch.num_rows, width), a, b)
            )
        names = ["a", "b", "n", "mean_a", "mean_b", "aa", "bb", "ab"]
        yield pa.record_batch([a, b, *acc], names=names)

    return reduce_partition


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments for each column index pair ``a <= b``, over rows where both are non-null.

    ``n`` is the number of such rows, ``mean_a`` is the first column's mean over them, and ``aa``,
    ``bb`` and ``ab`` are the centred sums of squares and cross-products.
    """
    packed_df = df.select(double_array(columns).alias("values"))
    partial_moments = packed_df.mapInArrow(
        _make_moments_reducer(len(columns)), _MOMENTS_SCHEMA
    )
    n = F.col("n")
    pair_window = Window.partitionBy("a", "b")
    # Shift each partition's means by those of the largest one to avoid subtracting large sums.
    anchored_df = partial_moments.withColumns(
        {
            f"anchor_{side}": F.max_by(f"mean_{side}", n).over(pair_window)
            for side in "ab"
        }
    )
    delta = {side: F.col(f"mean_{side}") - F.col(f"anchor_{side}") for side in "ab"}
    mean_delta = {side: F.try_divide(F.sum(n * delta[side]), F.sum(n)) for side in "ab"}

    def sum_centred_products(x: str, y: str) -> Column:
        shifted_sum = F.sum(F.col(x + y) + n * delta[x] * delta[y])
        return (shifted_sum - F.sum(n * delta[x]) * mean_delta[y]).alias(x + y)

    return anchored_df.groupBy("a", "b").agg(
        F.sum(n).cast("long").alias("n"),
        (F.first("anchor_a") + mean_delta["a"]).alias("mean_a"),
        sum_centred_products("a", "a"),
        sum_centred_products("b", "b"),
        sum_centred_products("a", "b"),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, n_rows, correlation)`` for every pair of columns.

    ``column_a`` precedes ``column_b`` in ``columns``. Pearson's r is computed over rows where both
    are non-null, and is null if either is constant over those rows.
    """
    names = literal_array(columns).cast("array<string>")
    r = F.col("ab") / (F.sqrt("aa") * F.sqrt("bb"))
    has_variance = (F.col("aa") > 0) & (F.col("bb") > 0)
    return (
        pairwise_moments(df, columns)
        .filter(F.col("a") < F.col("b"))
        .select(
            names[F.col("a")].alias("column_a"),
            names[F.col("b")].alias("column_b"),
            F.col("n").alias("n_rows"),
            F.when(has_variance, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias(
                "correlation"
            ),
        )
    )


class Redundancy(NamedTuple):
    """Whether a column was flagged as redundant due to correlation with earlier columns."""

    column_name: str
    n_earlier_partners: int
    picked: bool


def find_redundant_columns(
    df: DataFrame, columns: Sequence[str], threshold: float = CORRELATION_THRESHOLD
) -> list[Redundancy]:
    """Flag redundant columns greedily, in the given order.

    A column is flagged if its absolute correlation with any earlier columns exceeds the threshold
    and none of those was flagged. This is conservative: of three mutually correlated columns, only
    the second is flagged. Only the names of correlated pairs are collected to the driver.
    """
    correlated_pairs = correlations(df, columns).filter(
        F.abs("correlation") > threshold
    )
    correlated_with = defaultdict(set)
    for earlier, later in correlated_pairs.select("column_a", "column_b").collect():
        correlated_with[later].add(earlier)
    redundant = set()
    for name in columns:
        if correlated_with[name] and redundant.isdisjoint(correlated_with[name]):
            redundant.add(name)
    return [
        Redundancy(name, len(correlated_with[name]), name in redundant)
        for name in columns
    ]
