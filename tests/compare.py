"""Helpers to compare results ignoring row order, with a tolerance for floating-point values only."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

TABLES = [
    "train_transaction",
    "train_identity",
    "test_transaction",
    "test_identity",
    "transaction_feed",
    "identity_feed",
]


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table | pd.DataFrame, tolerance=1e-9
) -> None:
    """Assert that columns and rows match. A pandas DataFrame is cast to the types of ``actual``."""
    if isinstance(expected, pd.DataFrame):
        assert sorted(expected.columns) == sorted(actual.column_names)
        nullable_schema = pa.schema(
            [field.with_nullable(True) for field in actual.schema]
        )
        expected = pa.Table.from_pandas(expected, nullable_schema, preserve_index=False)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance / 100,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
