"""Schema and data quality checks that fail a job before it publishes invalid data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.errors import DataQualityError, SchemaError
from riskloom.functions.sql_text import named, quoted
from riskloom.operators.columns import union_all, exclude_columns
from riskloom.operators.steps import FittedStep


def _find_type_mismatches(
    df: DataFrame, expected_types: Mapping[str, str]
) -> list[str]:
    actual_types = dict(df.dtypes)
    return [
        f"{name} is {actual_types.get(name, 'absent')}, expected {sql_type}"
        for name, sql_type in expected_types.items()
        if actual_types.get(name) != sql_type
    ]


def enforce_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate that columns and types match the schema exactly, and select them in schema order."""
    errors = _find_type_mismatches(
        df, {field.name: field.dataType.simpleString() for field in schema}
    )
    errors += [
        f"{name} is unexpected" for name in exclude_columns(df.columns, schema.names)
    ]
    if errors:
        raise SchemaError(f"{table_name} does not fit its schema: {'; '.join(errors)}")
    return (
        df if df.columns == schema.names else df.selectExpr(*map(quoted, schema.names))
    )


def check_unique_key(tables: Mapping[str, DataFrame], key: str) -> None:
    """Raise ``DataQualityError`` if any of the tables has a null or duplicate key."""
    keys_df = union_all(
        df.select(F.lit(name).alias("table_name"), named(key).alias("key"))
        for name, df in tables.items()
    )
    counts_df = keys_df.groupBy("table_name", "key").agg(F.count("*").alias("n_rows"))
    invalid = counts_df.filter((F.col("n_rows") > 1) | F.col("key").isNull()).first()
    if invalid:
        raise DataQualityError(
            f"{invalid.table_name} has {invalid.n_rows} row(s) with {key} = {invalid.key}"
        )


def check_same_row_count(
    source_df: DataFrame, result_df: DataFrame, table_name: str
) -> None:
    """Raise ``DataQualityError`` if ``source_df`` and ``result_df`` have different row counts."""
    expected = source_df.count()
    actual = result_df.count()
    if actual != expected:
        raise DataQualityError(f"{table_name} has {actual} rows, expected {expected}")


@dataclass(eq=False)
class RequireTypes(FittedStep):
    """Validate the required columns and their SQL types, returning the input unchanged."""

    types: dict[str, str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        errors = _find_type_mismatches(dataset, self.types)
        if errors:
            raise SchemaError(f"rows do not fit the saved schema: {'; '.join(errors)}")
        return dataset
