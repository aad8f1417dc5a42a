"""Approximate percentiles and distinct counts for tables too large for the exact reports.

Only fixed-size sketches are shuffled, regardless of cardinality. Columns are aggregated one slice
at a time because Spark falls back to sort-based aggregation once a task holds sketches for more
than 128 groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from riskloom.operators.columns import (
    SLICE_WIDTH,
    columns_of_type,
    numeric_columns,
    slice_columns,
    union_all,
    exclude_columns,
)
from riskloom.operators.levels import role
from riskloom.operators.summaries import aggregate_columns, percentile_name

# Approximate percentiles have a relative rank error of at most 1/2000.
PERCENTILE_ACCURACY = 2000

# A theta sketch of 2^14 hashes is exact up to that many distinct values, and has a standard error
# of 0.8% above that.
SKETCH_BITS = 14


def _sketch(
    df: DataFrame, columns: Sequence[str], sql_type: str, **aggregates: Column
) -> DataFrame:
    return union_all(
        aggregate_columns(df, names, sql_type, **aggregates)
        for names in slice_columns(columns, 2 * SLICE_WIDTH)
    )


def _distinct_estimate() -> Column:
    # Values are hashed first because the sketch would skip the empty string.
    hashed = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, SKETCH_BITS))


def estimate_roles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, distinct_estimate, role)``. Low counts are exact, so roles are too."""
    columns_by_type = {
        "double": columns_of_type(df, FractionalType, columns),
        "bigint": columns_of_type(df, IntegralType, columns),
        "string": exclude_columns(columns, numeric_columns(df)),
    }
    return union_all(
        _sketch(df, names, sql_type, distinct_estimate=_distinct_estimate()).withColumn(
            "role", role(F.lit(sql_type == "string"), F.col("distinct_estimate"))
        )
        for sql_type, names in columns_by_type.items()
        if names
    )


def columns_with_role(df: DataFrame, columns: Sequence[str], *roles: str) -> list[str]:
    """Return the columns with any of the given roles, in order. Only sketches are shuffled."""
    role_by_column = dict(
        estimate_roles(df, columns).select("column_name", "role").collect()
    )
    return [name for name in columns if role_by_column.get(name) in roles]


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles and ``n_distinct`` per numeric column. ``n_values`` is exact."""
    fractions = [percent / 100 for percent in percents]
    summary = _sketch(
        df,
        numeric_columns(df, columns),
        "double",
        n_values=F.count("value"),
        n_distinct=_distinct_estimate(),
        estimates=F.percentile_approx("value", fractions, PERCENTILE_ACCURACY),
    )
    estimates = (
        F.col("estimates")[i].alias(percentile_name(percent))
        for i, percent in enumerate(percents)
    )
    return summary.select("column_name", "n_values", "n_distinct", *estimates)
