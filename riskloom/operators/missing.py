"""Count, report, flag and fill nulls. Empty and blank strings are not treated as missing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.errors import DataQualityError
from riskloom.functions.numbers import (
    SENTINEL,
    SENTINEL_TEXT,
    band,
    percent,
    rounded_quotient,
)
from riskloom.functions.sql_text import literal, quoted
from riskloom.operators.columns import (
    aggregate_slices,
    column_name,
    numeric_columns,
    create_literal_table,
    text_columns,
    with_expressions,
)
from riskloom.operators.steps import FittedStep

# Null percentage thresholds for dropping a sparse column and for flagging it in reports.
SPARSE_PERCENT = 85
NEARLY_EMPTY_PERCENT = 90

# Missing percentage bands; upper bounds are inclusive.
BAND_EDGES = [0, 25, 50, 75, 90, 100]
BAND_NAMES = ["0-25%", "25-50%", "50-75%", "75-90%", "90%+"]


def aggregate_missing_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive ``missing_counts`` from level counts or other counts with an ``is_present`` flag."""
    n_missing = F.sum(F.when(F.col("is_present"), 0).otherwise(F.col("n_rows")))
    return counts.groupBy(*by, "column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        n_missing.alias("n_missing"),
        percent(n_missing, F.sum("n_rows")).alias("missing_pct"),
    )


def missing_counts(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, column_name, n_rows, n_missing, missing_pct)`` per column in one scan."""
    columns = df.columns if columns is None else columns
    non_null = aggregate_slices(
        df, [f"count({quoted(name)})" for name in columns], "bigint", by
    )
    n_missing = F.col("n_rows") - F.col("value")
    return non_null.select(
        *by,
        column_name(columns),
        "n_rows",
        n_missing.alias("n_missing"),
        percent(n_missing, F.col("n_rows")).alias("missing_pct"),
    )


def is_missing_pct_above(threshold_pct: float) -> Column:
    """Test whether a ``missing_counts`` row strictly exceeds the threshold, without rounding."""
    return F.col("n_missing") * 100 > F.col("n_rows") * threshold_pct


def columns_above_missing_pct(counts: DataFrame, threshold_pct: float) -> list[str]:
    """Return the sorted names of columns whose null percentage exceeds the threshold."""
    rows = (
        counts.filter(is_missing_pct_above(threshold_pct))
        .select("column_name")
        .collect()
    )
    return sorted(row.column_name for row in rows)


def missing_ranking(counts: DataFrame) -> DataFrame:
    """Rank columns with nulls by descending null count, rounding percentages to two decimals."""
    rank_window = Window.orderBy(F.desc("n_missing"), "column_name")
    return counts.filter(is_missing_pct_above(0)).select(
        "column_name",
        "n_missing",
        rounded_quotient(F.col("n_missing") * 100, F.col("n_rows"), 2).alias(
            "missing_pct"
        ),
        F.row_number().over(rank_window).alias("missing_rank"),
        is_missing_pct_above(NEARLY_EMPTY_PERCENT).alias("over_90"),
    )


def least_missing(counts: DataFrame) -> DataFrame:
    """Return the column with the lowest nonzero null count, breaking ties by name."""
    lowest = (
        counts.filter(is_missing_pct_above(0))
        .orderBy("n_missing", "column_name")
        .limit(1)
    )
    return lowest.select("column_name", "n_missing", "missing_pct")


def missing_bands(counts: DataFrame) -> DataFrame:
    """Count the columns with nulls in each missing percentage band."""
    bands = create_literal_table(
        counts.sparkSession, list(enumerate(BAND_NAMES, 1)), "band_no int, band string"
    )
    banded = counts.withColumn(
        "band", band(F.col("missing_pct"), BAND_EDGES, BAND_NAMES)
    )
    total_columns = F.sum("n_columns").over(Window.partitionBy())
    return (
        bands.join(banded, "band", "left")
        .groupBy("band_no", "band")
        .agg(F.count("column_name").alias("n_columns"))
        .withColumn("pct_of_columns", percent(F.col("n_columns"), total_columns))
    )


def missing_vs_label(counts_by_label: DataFrame, label: str) -> DataFrame:
    """For each column with nulls, average a 0/1 label by null status (``na_flag`` 1 if null)."""
    n_present = F.col("n_rows") - F.col("n_missing")
    flag_stats = [
        F.struct(
            F.sum(count).alias("n_rows"),
            F.sum(count * F.col(label)).alias("n_positive"),
        )
        for count in (n_present, F.col("n_missing"))
    ]
    per_column = counts_by_label.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_missing").alias("n_missing"),
        F.array(*flag_stats).alias("sides"),
    )
    return (
        per_column.filter(is_missing_pct_above(0))
        .select("*", F.posexplode("sides").alias("na_flag", "side"))
        .filter(F.col("side.n_rows") > 0)
        .select(
            "column_name",
            "na_flag",
            "side.n_rows",
            (F.col("side.n_positive") / F.col("side.n_rows")).alias("positive_rate"),
            is_missing_pct_above(NEARLY_EMPTY_PERCENT).alias("over_90"),
        )
    )


def flag_name(column: str) -> str:
    """Return the name of a column's missing-value indicator."""
    return f"{column}_na_flag"


def with_missing_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append ``<column>_na_flag``, 1 where the column is null and 0 elsewhere."""
    flags = {
        flag_name(name): f"CAST({quoted(name)} IS NULL AS int)" for name in columns
    }
    return with_expressions(df, flags)


def check_no_nulls(table_name: str, df: DataFrame) -> None:
    """Raise ``DataQualityError`` if any column contains a null."""
    columns_with_nulls = columns_above_missing_pct(missing_counts(df), 0)
    if columns_with_nulls:
        raise DataQualityError(f"{table_name} still has nulls in {columns_with_nulls}")


def fill_sentinel(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill nulls with -9999 (numeric) or ``'-9999'`` (string) in ``columns``, by default all."""
    fills = dict.fromkeys(numeric_columns(df, columns), str(SENTINEL))
    fills |= dict.fromkeys(text_columns(df, columns), literal(SENTINEL_TEXT))
    return with_expressions(
        df, {name: f"coalesce({quoted(name)}, {fill})" for name, fill in fills.items()}
    )


@dataclass(eq=False)
class FillSentinel(FittedStep):
    """Pipeline step that applies ``fill_sentinel`` to all columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_sentinel(dataset)
