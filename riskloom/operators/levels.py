"""Per-column value counts and the profiling reports derived from them.

``level_counts`` scans a table once for all its columns. Roles, level frequencies, fraud rates and
exact percentiles are then computed from the counts, which are far smaller than the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from riskloom.functions.numbers import percent, plain_decimal, rounded_quotient
from riskloom.operators.columns import (
    unpivot_columns,
    column_name,
    columns_of_type,
    union_all,
    exclude_columns,
)

# Numeric columns with fewer levels than MIN_NUMERIC_LEVELS are treated as categorical. String
# columns with more than MAX_CATEGORY_LEVELS have too many levels for one-hot encoding.
MIN_NUMERIC_LEVELS = 10
MAX_CATEGORY_LEVELS = 20

NUMERIC = "numeric"
NUMERIC_CATEGORICAL = "numeric_categorical"
CATEGORICAL = "categorical"
HIGH_CARDINALITY = "high_cardinality"


def level_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    label: str | None = None,
) -> DataFrame:
    """Count rows per distinct value of each column, grouped by the ``by`` columns.

    Returns ``(*by, column_name, is_text, is_present, number, level, n_rows)``. ``level`` is the
    value as a string and ``number`` as a double. Nulls and NaN share one row, where ``is_present``
    is false. With a 0/1 ``label``, only labelled rows are counted and ``n_positive`` is added.
    """
    fractional = columns_of_type(df, FractionalType, columns)
    integral = columns_of_type(df, IntegralType, columns)
    by_type = {
        "double": fractional,
        "bigint": integral,
        "string": exclude_columns(columns, fractional + integral),
    }
    non_empty = {sql_type: names for sql_type, names in by_type.items() if names} or {
        "double": []
    }
    input_df = df.filter(F.col(label).isNotNull()) if label else df
    return union_all(
        _count_levels_by_type(input_df, names, sql_type, by, label)
        for sql_type, names in non_empty.items()
    )


def _count_levels_by_type(
    df: DataFrame,
    columns: Sequence[str],
    sql_type: str,
    by: Sequence[str],
    label: str | None,
) -> DataFrame:
    value = F.col("value")
    aggregates = [F.count("*").alias("n_rows")]
    if label:
        aggregates.append(F.sum(label).alias("n_positive"))
    if sql_type == "double":
        # Null keys bypass the fast first-level hash map in Spark's aggregation; NaN keys do not.
        key = F.coalesce(value, F.lit(float("nan")))
        is_present = ~F.isnan(value)
        level = plain_decimal(value)
    else:
        key = value
        is_present = value.isNotNull()
        level = value.cast("string")
    is_text = sql_type == "string"
    return (
        unpivot_columns(df, columns, [*by, label] if label else by, sql_type)
        .groupBy(*by, "position", key.alias("value"))
        .agg(*aggregates)
        .select(
            *by,
            column_name(columns),
            F.lit(is_text).alias("is_text"),
            is_present.alias("is_present"),
            F.when(is_present, None if is_text else value)
            .cast("double")
            .alias("number"),
            F.when(is_present, level).alias("level"),
            *(["n_rows", "n_positive"] if label else ["n_rows"]),
        )
    )


def role(
    is_text: Column,
    n_distinct: Column,
    min_numeric_levels: int = MIN_NUMERIC_LEVELS,
    max_category_levels: int = MAX_CATEGORY_LEVELS,
) -> Column:
    """Infer a column's role from its data type and cardinality."""
    return (
        F.when(is_text & (n_distinct > max_category_levels), HIGH_CARDINALITY)
        .when(is_text, CATEGORICAL)
        .when(n_distinct < min_numeric_levels, NUMERIC_CATEGORICAL)
        .otherwise(NUMERIC)
    )


def column_roles(counts: DataFrame, *extra: Column, **thresholds: int) -> DataFrame:
    """Return ``(column_name, n_distinct, role)`` and any ``extra`` aggregates from level counts.

    ``thresholds`` override the defaults of ``role``.
    """
    n_distinct = F.count_if("is_present")
    role_expr = role(F.bool_or("is_text"), n_distinct, **thresholds)
    return counts.groupBy("column_name").agg(
        n_distinct.alias("n_distinct"), role_expr.alias("role"), *extra
    )


def numeric_role_columns(counts: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns whose inferred role is ``NUMERIC``, preserving input order."""
    roles = dict(column_roles(counts).select("column_name", "role").collect())
    return [name for name in columns if roles.get(name) == NUMERIC]


def _filter_by_roles(counts: DataFrame, *roles: str) -> DataFrame:
    """Filter level counts to columns with the given roles, and add per-column totals."""
    column_stats = column_roles(
        counts,
        F.sum("n_rows").alias("all_rows"),
        F.sum(F.when(F.col("is_present"), F.col("n_rows"))).alias("present_rows"),
    )
    return counts.join(
        F.broadcast(column_stats.filter(F.col("role").isin(*roles))), "column_name"
    )


def category_summary(counts: DataFrame) -> DataFrame:
    """Return each categorical level's count and percentage, with null rows in the denominator."""
    levels = _filter_by_roles(counts, CATEGORICAL, NUMERIC_CATEGORICAL).filter(
        "is_present"
    )
    pct_of_rows = percent(F.col("n_rows"), F.col("all_rows"))
    return levels.select(
        "column_name", "level", "n_rows", pct_of_rows.alias("pct_of_rows")
    )


def rare_levels(counts: DataFrame, thresholds_bp: Sequence[int] = (1,)) -> DataFrame:
    """Count the levels below each frequency threshold, per categorical column.

    Thresholds are in basis points (0.01%) of the column's non-null rows.
    """
    is_rare = F.col("n_rows") * 10_000 < F.col("present_rows") * F.col("cut_bp")
    return (
        _filter_by_roles(counts, CATEGORICAL, NUMERIC_CATEGORICAL)
        .filter("is_present")
        .withColumn("cut_bp", F.explode(F.lit(list(thresholds_bp))))
        .groupBy("column_name", "cut_bp")
        .agg(F.count("*").alias("n_levels"), F.count_if(is_rare).alias("n_rare"))
        .withColumn(
            "rare_ratio", rounded_quotient(F.col("n_rare"), F.col("n_levels"), 1)
        )
        .withColumn("mostly_rare", F.col("rare_ratio") > 0.5)
    )


def means_by_class(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the non-null count and mean of each numeric column per class."""
    return (
        unpivot_columns(df.filter(F.col(label).isNotNull()), columns, [label])
        .groupBy("position", label)
        .agg(F.count("value").alias("n_values"), F.avg("value").alias("mean_value"))
        .select(column_name(columns), label, "n_values", "mean_value")
    )


def label_rates(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return ``(column_name, level, n_rows, n_positive, positive_rate)`` per non-null level."""
    rate = F.col("n_positive") / F.col("n_rows")
    return (
        level_counts(df, columns, label=label)
        .filter("is_present")
        .select(
            "column_name", "level", "n_rows", "n_positive", rate.alias("positive_rate")
        )
    )


def compare_levels(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each level's count and percentage of all rows between train and test."""
    counts = union_all(
        level_counts(df, columns).withColumn("in_train", F.lit(in_train))
        for df, in_train in ((train, True), (test, False))
    )
    pivoted_df = counts.groupBy("column_name", "level").agg(
        F.sum(F.when(F.col("in_train"), F.col("n_rows")).otherwise(0)).alias("n_train"),
        F.sum(F.when(F.col("in_train"), 0).otherwise(F.col("n_rows"))).alias("n_test"),
    )
    return pivoted_df.filter(F.col("level").isNotNull()).select(
        "*",
        percent(F.col("n_train"), train.agg(F.count("*")).scalar()).alias("pct_train"),
        percent(F.col("n_test"), test.agg(F.count("*")).scalar()).alias("pct_test"),
    )
