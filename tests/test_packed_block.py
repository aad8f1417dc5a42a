"""Tests for passing the vN columns to PCA as a packed array."""

from riskloom.operators.components import PrincipalComponents
from riskloom.plans import scorer
from riskloom.plans.clean import CleaningSteps
from riskloom.plans.features import COMPONENT_NAMES
from riskloom.sources.inputs import Payments
from riskloom.sources.scratch import materialize_columnar
from tests.compare import assert_same_rows
from tests.query_plans import operators_with_column


def test_cleaned_v_columns_pass_through_joins_as_single_array(
    spark, configure, monkeypatch
):
    # Synthetic payments with nulls in v1 and an outlier in v2.
    transactions_df = spark.range(300).selectExpr(
        "id AS transaction_id",
        "int(id % 9 = 0) AS is_fraud",
        "id * 999 AS transaction_dt",
        "id / 4 AS transaction_amt",
        "'W' AS product_cd",
        "double(nullif(pmod(hash(id, 1), 20), 3)) AS v1",
        "double(if(id = 7, 1e6, pmod(hash(id, 2), 30))) AS v2",
    )
    identity_df = spark.range(99).selectExpr(
        "id * 3 AS transaction_id", "'mobile' AS device_type"
    )
    payments = Payments(materialize_columnar(transactions_df), identity_df)
    v2_operators = []

    def record_and_materialize(df):
        v2_operators.extend(operators_with_column("v2:", df))
        return materialize_columnar(df)

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(scorer, "materialize_columnar", record_and_materialize)
    steps, encoded_df = scorer.fit_payment_steps(payments, [])
    assert v2_operators and not [
        op for op in v2_operators if "Join" in op or op == "Exchange"
    ]
    cleaned_df = CleaningSteps(*steps[1:4]).transform(payments.joined())
    assert cleaned_df.selectExpr("min(v1)", "max(v2) < 100").first() == (-9999, True)
    (pca,) = (step for step in steps if isinstance(step, PrincipalComponents))
    results = encoded_df, pca.transform(cleaned_df)
    assert_same_rows(
        *(df.select("transaction_id", *COMPONENT_NAMES).toArrow() for df in results)
    )
