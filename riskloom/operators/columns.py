"""Helpers for selecting, renaming and reshaping columns. None of them triggers a Spark job."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from riskloom.errors import SchemaError
from riskloom.functions.sql_text import literal_array, quoted
from riskloom.operators.steps import FittedStep

# Spark disables vectorised scans and whole-stage code generation above 100 fields, and the
# JVM stops JIT-compiling the generated methods somewhat below that limit.
SLICE_WIDTH = 48


def columns_of_type(
    df: DataFrame, dtype: type | tuple[type, ...], subset: Iterable[str] | None = None
) -> list[str]:
    """Return the names of columns of the given Spark type, optionally limited to ``subset``."""
    types = {field.name: field.dataType for field in df.schema}
    return [
        name
        for name in (types if subset is None else subset)
        if isinstance(types[name], dtype)
    ]


def numeric_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    """Return the names of numeric columns."""
    return columns_of_type(df, NumericType, subset)


def text_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    """Return the names of string columns."""
    return columns_of_type(df, StringType, subset)


def columns_matching(columns: Iterable[str], pattern: str) -> list[str]:
    """Return the column names that fully match a regular expression, preserving order."""
    return [name for name in columns if re.fullmatch(pattern, name)]


def exclude_columns(columns: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the column names not in ``excluded``, preserving order."""
    excluded = set(excluded)
    return [name for name in columns if name not in excluded]


def require_unique_names(names: Sequence[str]) -> None:
    """Raise ``SchemaError`` on duplicate column names, ignoring case as Spark does."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise SchemaError(f"column names collide: {duplicates}")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any of the named columns is missing."""
    missing = exclude_columns(names, df.columns)
    if missing:
        raise SchemaError(f"columns not found: {missing}")


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like ``withColumns``: replace columns in place and append new ones."""
    names = df.columns + exclude_columns(expressions, df.columns)
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in names
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns in the same order.

    Spark reanalyses the whole plan at every union, so the unions are built as a balanced tree.
    """
    dfs = list(dfs)
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).union(union_all(dfs[middle:])) if middle else dfs[0]


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a local relation of per-column or per-model values that needs no tasks to read."""
    struct = StructType.fromDDL(schema)
    values = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(values), struct)


def slice_columns(
    columns: Sequence[str], width: int = SLICE_WIDTH
) -> list[Sequence[str]]:
    """Split columns into consecutive slices. Empty input gives one empty slice to keep plans typed."""
    return [
        columns[start : start + width]
        for start in range(0, max(len(columns), 1), width)
    ]


def pack_slices(
    df: DataFrame, expressions: Sequence[str], keep: Sequence[str], sql_type: str
) -> DataFrame:
    """Evaluate SQL expressions as ``(*keep, slice_start, slice_values)``, one row per slice.

    On columnar files the slices are disjoint scans that run in parallel and stay within
    codegen limits, which is about twice as fast as one wide scan.
    """
    return union_all(
        df.selectExpr(
            *map(quoted, keep),
            f"{slice_idx * SLICE_WIDTH} AS slice_start",
            f"CAST(array({', '.join(exprs)}) AS array<{sql_type}>) AS slice_values",
        )
        for slice_idx, exprs in enumerate(slice_columns(expressions))
    )


def unpack_slices(packed_df: DataFrame) -> DataFrame:
    """Explode each slice into one row per expression, with its ``position`` and ``value``."""
    keep_cols = [
        quoted(name)
        for name in exclude_columns(packed_df.columns, ["slice_start", "slice_values"])
    ]
    exploded_df = packed_df.selectExpr(
        *keep_cols, "slice_start", "posexplode(slice_values)"
    )
    return exploded_df.selectExpr(
        *keep_cols, "slice_start + pos AS position", "col AS value"
    )


def aggregate_slices(
    df: DataFrame, aggregates: Sequence[str], sql_type: str, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate SQL aggregates as ``(*by, n_rows, position, value)``. Empty input gives no rows.

    Each slice is aggregated as it is scanned, so only the results are unpivoted, not the raw data.
    """
    packed_df = union_all(
        df.groupBy(*map(quoted, by)).agg(
            F.count("*").alias("n_rows"),
            F.lit(slice_idx * SLICE_WIDTH).alias("slice_start"),
            F.expr(f"CAST(array({', '.join(exprs)}) AS array<{sql_type}>)").alias(
                "slice_values"
            ),
        )
        for slice_idx, exprs in enumerate(slice_columns(aggregates))
    )
    return unpack_slices(packed_df.filter(F.col("n_rows") > 0))


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    sql_type: str = "double",
) -> DataFrame:
    """Unpivot to ``(*keep, position, value)``, where ``position`` indexes ``columns``."""
    casts = [f"CAST({quoted(name)} AS {sql_type})" for name in columns]
    return unpack_slices(pack_slices(df, casts, keep, sql_type))


def column_name(columns: Sequence[str]) -> Column:
    """Map ``position`` to its column name. Apply after aggregating, as integers group faster."""
    return (
        literal_array(columns)
        .cast("array<string>")[F.col("position")]
        .alias("column_name")
    )


def column_position(columns: Sequence[str]) -> Column:
    """Return the 1-based index of ``column_name`` in ``columns``, or null if it is not found."""
    names = literal_array(columns).cast("array<string>")
    return F.nullif(F.array_position(names, F.col("column_name")), F.lit(0)).cast("int")


@dataclass(eq=False)
class DropColumns(FittedStep):
    """Drop columns. Unlike ``DataFrame.drop``, this fails if a column does not exist."""

    columns: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns)
        return dataset.drop(*self.columns)
