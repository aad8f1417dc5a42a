"""Histograms and kernel density estimates for plotting.

``by`` must have low cardinality (e.g. splits or classes), because one row per group is broadcast.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.columns import unpivot_columns, column_name

# Tolerance, in bin widths, for treating a value as lying on a bin edge.
EDGE_TOLERANCE = 1e-10

# Number of bandwidths by which the density grid extends beyond the minimum and maximum.
CURVE_MARGIN = 3
MIN_DENSITY = 1e-300


def _count_bins(
    values: DataFrame, keys: Sequence[str], n_bins_expr: Column
) -> DataFrame:
    """Compute histogram bin counts per key, weighting each ``value`` by ``n_rows``."""
    values = values.filter(F.col("value").isNotNull())
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds = (
        values.groupBy(*keys)
        .agg(
            (F.min("value") - margin).alias("low"),
            (F.max("value") + margin).alias("high"),
        )
        .withColumn("n_bins", n_bins_expr)
    )
    low = F.col("low")
    n_bins = F.col("n_bins")
    bin_no = F.col("bin_no")
    width = (F.col("high") - low) / n_bins
    bin_idx = F.floor(F.try_divide(F.col("value") - low, width) + EDGE_TOLERANCE)
    bin_counts = (
        values.join(F.broadcast(bounds), list(keys))
        .groupBy(*keys, F.least(bin_idx + 1, n_bins).cast("int").alias("bin_no"))
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    all_bins = bounds.withColumn("bin_no", F.explode(F.sequence(F.lit(1), n_bins)))
    return all_bins.join(bin_counts, [*keys, "bin_no"], "left").select(
        *keys,
        bin_no,
        (low + (bin_no - 1) * width).alias("bin_low"),
        F.when(bin_no == n_bins, F.col("high"))
        .otherwise(low + bin_no * width)
        .alias("bin_high"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
    )


def histograms(
    df: DataFrame, bins: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute equal-width histograms, given the number of bins for each column.

    Bins span each group's minimum to maximum, or 0.5 either side of a constant value. They are
    left-closed, and the last also includes its upper edge. Empty bins are included in the output.
    """
    values = unpivot_columns(df, list(bins), by).withColumn("n_rows", F.lit(1))
    counts = _count_bins(
        values, [*by, "position"], F.lit(list(bins.values()))[F.col("position")]
    )
    return counts.select(
        *by, column_name(list(bins)), "bin_no", "bin_low", "bin_high", "n_rows"
    )


def histograms_from_counts(
    counts: DataFrame, n_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute histograms from materialized numeric level counts, without rescanning the source."""
    values = counts.withColumnRenamed("number", "value")
    return _count_bins(values, [*by, "column_name"], F.lit(n_bins))


def kernel_density(
    df: DataFrame, column: str, by: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group, using Scott's rule for the bandwidth.

    The kernel is evaluated once per distinct value and grid point, not once per row. Groups with
    fewer than two distinct values are omitted.
    """
    values = df.select(*by, F.col(column).cast("double").alias("value")).dropna()
    bandwidth = F.col("bandwidth")
    group_stats = (
        values.groupBy(*by)
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (F.stddev_samp("value") * F.count("*") ** -0.2).alias("bandwidth"),
        )
        .filter(F.col("low") < F.col("high"))
    )
    start = F.col("low") - CURVE_MARGIN * bandwidth
    end = F.col("high") + CURVE_MARGIN * bandwidth
    distance = (F.col("grid_value") - F.col("value")) / bandwidth
    scale = F.first("n_values") * F.first(bandwidth) * math.sqrt(2 * math.pi)
    density = F.sum(F.col("count") * F.exp(-distance * distance / 2)) / scale
    return (
        values.groupBy(*by, "value")
        .count()
        .join(F.broadcast(group_stats), list(by))
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn(
            "grid_value", start + (end - start) * F.col("point_no") / (n_points - 1)
        )
        .groupBy(*by, "point_no")
        .agg(
            F.first("grid_value").alias("grid_value"),
            F.first(bandwidth).alias("bandwidth"),
            F.when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"),
        )
    )
