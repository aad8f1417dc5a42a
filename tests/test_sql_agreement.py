"""Check that queries with a SQL equivalent match DuckDB and have scalable physical plans."""

import importlib
import pkgutil

import pyarrow as pa
import pytest

from riskloom import queries
from riskloom.queries import nulls, nulls_sql, risk, risk_sql
from tests.compare import assert_same_rows, run_duckdb


def discover_sql_queries():
    for module in pkgutil.iter_modules(queries.__path__, "riskloom.queries."):
        if module.name.endswith("_sql") and not module.name.endswith("shared_sql"):
            statements = vars(importlib.import_module(module.name))
            query_module = module.name.removesuffix("_sql")
            for name, query in vars(importlib.import_module(query_module)).items():
                is_query = getattr(
                    query, "__module__", None
                ) == query_module and not name.startswith("_")
                if is_query and name.upper() in statements:
                    yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize("query, sql", list(discover_sql_queries()))
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, query, sql):
    result_df = query(spark, awkward_dir)
    assert_same_rows(result_df.toArrow(), run_duckdb(sql, awkward_dir))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def test_device_rank_slice_matches_sql_on_full_page(spark, small_dir):
    page = risk.device_rank_slice(spark, small_dir).toArrow()
    assert page.num_rows == 11
    assert_same_rows(page, run_duckdb(risk_sql.DEVICE_RANK_SLICE, small_dir))


def test_missing_bands_match_sql_at_band_boundaries(spark, small_dir):
    bands = nulls.missing_bands(spark, small_dir).toArrow()
    assert_same_rows(bands, run_duckdb(nulls_sql.MISSING_BANDS, small_dir))


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "b"], "value": [1.0, 2.00001]},
        {"key": ["a", "b"], "value": [1.0, None]},
        {"key": ["b", "a"], "value": [1.0, 2.0]},
        {"key": ["a", "B"], "value": [1.0, 2.0]},
        {"key": ["a", "b"], "value": [1, 2]},
        {"key": ["a"], "value": [1.0]},
    ],
)
def test_assert_same_rows_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": ["a", "b"], "value": [1.0, 2.0]}), pa.table(other)
        )
