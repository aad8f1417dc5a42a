"""Exact percentiles and moments for any number of numeric columns.

Spark's ``percentile`` collects all distinct values of a column in one buffer. Here the values are
counted first and ranked by a distributed running total, so no task holds a whole column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted
from riskloom.operators.columns import (
    aggregate_slices,
    unpivot_columns,
    column_name,
    numeric_columns,
)
from riskloom.operators.levels import level_counts
from riskloom.operators.ordering import with_running_total


def number_counts(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``level_counts`` for the numeric columns, without the ``level`` string column."""
    return level_counts(df, numeric_columns(df, columns), by).drop("level")


def percentile_name(percent: int) -> str:
    """Return the column name for a percentile, such as ``p05`` or ``p50``."""
    return f"p{percent:02d}"


def _value_at(position: Column) -> Column:
    return F.max(F.when(F.col("total_before") <= position, F.col("number")))


def _percentile(percent: int) -> Column:
    scaled_position = (F.col("group_total") - 1) * percent
    position = F.call_function("div", scaled_position, F.lit(100))
    lower = _value_at(position)
    upper = _value_at(position + 1)
    return lower + (upper - lower) * (F.max(scaled_position % 100) / 100)


def _mean() -> Column:
    """Compute the count-weighted mean, avoiding rounding error for constant columns."""
    n_values = F.sum(F.when(F.col("is_present"), F.col("n_rows")))
    mean = F.sum(F.col("number") * F.col("n_rows")) / n_values
    return F.when(F.min("number") == F.max("number"), F.min("number")).otherwise(mean)


def percentiles(
    counts: DataFrame, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_values``, ``n_distinct``, mean, min, max and interpolated percentiles per column.

    ``counts`` must be materialized ``number_counts``. Percentile ``p`` of ``n`` sorted values is at
    zero-based position ``(n - 1) * p / 100``.
    """
    keys = [*by, "column_name"]
    weight = F.when(F.col("is_present"), F.col("n_rows")).otherwise(0)
    return (
        with_running_total(counts, ["number"], weight, by=keys)
        .groupBy(*keys)
        .agg(
            F.max("group_total").alias("n_values"),
            F.count("number").alias("n_distinct"),
            _mean().alias("mean_value"),
            F.min("number").alias("min_value"),
            *(
                _percentile(percent).alias(percentile_name(percent))
                for percent in percents
            ),
            F.max("number").alias("max_value"),
        )
    )


def sample_deviations(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each column's sample standard deviation ``std_value``; null if under two values.

    Uses the corrected two-pass algorithm to compensate for rounding error in the mean, which
    preserves precision for large values with low variance.
    """
    keys = [*by, "column_name"]
    means = counts.groupBy(*keys).agg(_mean().alias("mean_value"))
    weight = F.col("n_rows")
    deviation = F.col("number") - F.col("mean_value")
    n_values = F.sum(F.when(F.col("is_present"), weight))
    sum_of_squares = (
        F.sum(weight * deviation**2) - F.sum(weight * deviation) ** 2 / n_values
    )
    stddev = F.sqrt(F.try_divide(sum_of_squares, n_values - 1))
    return (
        counts.join(F.broadcast(means), keys)
        .groupBy(*keys)
        .agg(stddev.alias("std_value"))
    )


def describe(
    counts: DataFrame, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, percentiles and max of each column.

    ``by`` is intended for low-cardinality groupings, such as splits or classes.
    """
    keys = [*by, "column_name"]
    summary = percentiles(counts, percents, by).join(
        sample_deviations(counts, by), keys
    )
    percentile_columns = [percentile_name(percent) for percent in percents]
    return summary.select(
        *keys,
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *percentile_columns,
        "max_value",
    )


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    sql_type: str = "double",
    **aggregates: Column,
) -> DataFrame:
    """Return one row per column, applying ``aggregates`` to the unpivoted ``value`` column."""
    return (
        unpivot_columns(df, columns, sql_type=sql_type)
        .groupBy("position")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(column_name(columns), *aggregates)
    )


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, mean_value)`` for numeric or boolean columns in one scan."""
    mean_exprs = [f"avg(CAST({quoted(name)} AS double))" for name in columns]
    per_column = aggregate_slices(df, mean_exprs, "double")
    return per_column.select(column_name(columns), F.col("value").alias("mean_value"))
