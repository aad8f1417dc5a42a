"""Detect and cap outliers using percentile-based fences."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import DataQualityError
from riskloom.functions.sql_text import literal, literal_array, quoted
from riskloom.operators.columns import unpivot_columns, column_name, with_expressions
from riskloom.operators.levels import MIN_NUMERIC_LEVELS
from riskloom.operators.steps import FittedStep
from riskloom.operators.summaries import percentile_name, percentiles

# Tukey-style fences extend the interpercentile range by this multiple of its width on each side.
IQR_MULTIPLIER = 1.5

# Relative tolerance for fence comparisons, so rounding errors do not produce false outliers.
FENCE_TOLERANCE = 1e-10

Fences = Mapping[str, Sequence[float]]


def fence_columns(tail_percent: int) -> list[Column]:
    """Build ``low_fence`` and ``high_fence`` from a summary's lower and upper tail percentiles."""
    low = F.col(percentile_name(tail_percent))
    high = F.col(percentile_name(100 - tail_percent))
    margin = IQR_MULTIPLIER * (high - low)
    return [(low - margin).alias("low_fence"), (high + margin).alias("high_fence")]


def is_below(value: Column, tolerance: float = FENCE_TOLERANCE) -> Column:
    """Test whether a value is below ``low_fence`` by more than the relative tolerance."""
    return value < F.col("low_fence") - tolerance * F.abs("low_fence")


def is_above(value: Column, tolerance: float = FENCE_TOLERANCE) -> Column:
    """Test whether a value is above ``high_fence`` by more than the relative tolerance."""
    return value > F.col("high_fence") + tolerance * F.abs("high_fence")


def with_fences(summary: DataFrame, tail_percent: int) -> DataFrame:
    """Filter an exact or approximate percentile summary to numeric-role columns and add fences."""
    numeric_summary = summary.filter(F.col("n_distinct") >= MIN_NUMERIC_LEVELS)
    return numeric_summary.select("*", *fence_columns(tail_percent))


def exact_fences(counts: DataFrame, tail_percent: int) -> DataFrame:
    """Compute exact fences for numeric-role columns from materialized ``number_counts``."""
    return with_fences(
        percentiles(counts, [tail_percent, 100 - tail_percent]), tail_percent
    )


def collect_fences(fences: DataFrame) -> dict[str, list[float]]:
    """Collect a table of fences, one row per column, into ``{column: [low, high]}``."""
    rows = fences.select("column_name", "low_fence", "high_fence").collect()
    return {name: [low, high] for name, low, high in sorted(rows)}


def fence_report(
    counts: DataFrame, tail_percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Report the fences and whether outliers exist for each column and tail percentage."""
    percents = [percent for tail in tail_percents for percent in (tail, 100 - tail)]
    tail_fences = [
        F.struct(F.lit(tail).alias("tail_pct"), *fence_columns(tail))
        for tail in tail_percents
    ]
    has_outliers = is_below(F.col("min_value")) | is_above(F.col("max_value"))
    return (
        percentiles(counts, percents, by)
        .select(
            *by,
            "column_name",
            "min_value",
            "max_value",
            F.inline(F.array(*tail_fences)),
        )
        .withColumn("has_outliers", F.coalesce(has_outliers, F.lit(False)))
        .drop("min_value", "max_value")
    )


def with_outlier_share(fences: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_outliers`` and ``outlier_pct``, a percentage of all rows, to a table of fences."""
    is_outlier = is_below(F.col("number")) | is_above(F.col("number"))
    n_outliers = F.sum(F.when(is_outlier, F.col("n_rows")).otherwise(0))
    outlier_pct = 100.0 * n_outliers / F.sum("n_rows")
    return (
        counts.join(F.broadcast(fences), "column_name")
        .groupBy(*fences.columns)
        .agg(n_outliers.alias("n_outliers"), outlier_pct.alias("outlier_pct"))
    )


def outlier_cells(
    df: DataFrame,
    columns: Sequence[str],
    fences: Fences,
    keep: Sequence[str] = (),
    tolerance: float = FENCE_TOLERANCE,
) -> DataFrame:
    """Return ``(*keep, column_name, cell_value, side, fence)`` for each outlier."""
    target_columns = [name for name in columns if name in fences]
    low_fences, high_fences = (
        literal_array(fences[name][side] for name in target_columns).cast(
            "array<double>"
        )
        for side in (0, 1)
    )
    value = F.col("value")
    position = F.col("position")
    return (
        unpivot_columns(df, target_columns, keep)
        .withColumns(
            {"low_fence": low_fences[position], "high_fence": high_fences[position]}
        )
        .filter(is_below(value, tolerance) | is_above(value, tolerance))
        .select(
            *keep,
            column_name(target_columns),
            value.alias("cell_value"),
            F.when(is_below(value), "low").otherwise("high").alias("side"),
            F.greatest("low_fence", F.least("high_fence", value)).alias("fence"),
        )
    )


def count_outliers(
    df: DataFrame,
    columns: Sequence[str],
    fences: Fences,
    tolerance: float = FENCE_TOLERANCE,
) -> DataFrame:
    """Return ``(column_name, n_outliers)`` for each column that has outliers."""
    outliers = outlier_cells(df, columns, fences, tolerance=tolerance)
    return outliers.groupBy("column_name").agg(F.count("*").alias("n_outliers"))


def check_within_fences(table_name: str, df: DataFrame, fences: Fences) -> None:
    """Raise ``DataQualityError`` if any value lies outside its column's fences."""
    invalid = sorted(
        row.column_name for row in count_outliers(df, df.columns, fences).collect()
    )
    if invalid:
        raise DataQualityError(f"{table_name} still has outliers in {invalid}")


@dataclass(eq=False)
class CapOutliers(FittedStep):
    """Cap outliers at the nearest fence, preserving nulls.

    Fences are not rounded, so integer columns that have fences become doubles. Fences for columns
    absent from the input are ignored.
    """

    fences: dict[str, list[float]]
    tolerance: float = FENCE_TOLERANCE

    def _transform(self, dataset: DataFrame) -> DataFrame:
        target_columns = [name for name in dataset.columns if name in self.fences]
        return with_expressions(
            dataset, {name: self._capped(name) for name in target_columns}
        )

    def _capped(self, name: str) -> str:
        value, (low, high) = quoted(name), self.fences[name]
        low_limit = low - self.tolerance * abs(low)
        high_limit = high + self.tolerance * abs(high)
        return (
            f"IF({value} < {literal(low_limit)}, {literal(low)}, "
            f"IF({value} > {literal(high_limit)}, {literal(high)}, {value}))"
        )
