"""Test the join strategies used to add derived features to a wide DataFrame."""

import pytest

from riskloom.operators import lookups
from riskloom.plans import derived
from riskloom.plans.derived import FEATURE_NAMES, GAP, DerivedFeatures
from tests.compare import assert_same_rows
from tests.query_plans import operators_with_column


@pytest.fixture(scope="module")
def payments(spark):
    """Return a DataFrame of synthetic payments."""
    return spark.range(150).selectExpr(
        "id AS transaction_id",
        "id * id AS transaction_dt",
        "id / 4 AS transaction_amt",
        "'W' AS product_cd",
        "int(id % 7) AS day",
        "int(id % 24) AS hour",
        "id % 50 AS card1",
        "string(id % 3) AS card4",
        "-id AS bystander",
    )


@pytest.fixture(scope="module")
def step(payments):
    return DerivedFeatures.fit(payments)


@pytest.fixture(scope="module")
def expected(payments, step):
    return step.transform(payments).toArrow()


def test_wide_rows_are_shuffled_once_and_never_sorted(
    configure, payments, step, expected
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(lookups.BROADCAST_BYTES_SETTING, 1000)
    features_df = step.transform(payments)
    wide_row_operators = operators_with_column("bystander", features_df)
    assert (
        wide_row_operators.count("Exchange") == 1 and "Sort" not in wide_row_operators
    )
    assert "Exchange" not in operators_with_column("new_addr_combined", features_df)
    actual = features_df.toArrow().sort_by("transaction_id")
    assert actual.column_names == payments.columns + FEATURE_NAMES
    assert actual[GAP].to_pylist() == [0, *range(1, 298, 2)]
    assert set(actual["new_card1_transaction_count"].to_pylist()) == {3}
    assert_same_rows(actual, expected)


def test_falls_back_to_sort_merge_join_above_hash_join_limit(
    payments, step, expected, monkeypatch
):
    monkeypatch.setattr(derived, "_MAX_HASHED_ROWS", 1)
    features_df = step.transform(payments)
    assert "SortMergeJoin" in operators_with_column("bystander", features_df)
    assert_same_rows(features_df.toArrow(), expected)
