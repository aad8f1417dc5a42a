"""Holdout and fold assignment, and fraud metrics for single-column and rule-based baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import flag
from riskloom.models.learners import DEFAULT_SEED
from riskloom.operators import metrics
from riskloom.operators.columns import unpivot_columns, column_name
from riskloom.operators.sampling import with_folds, with_holdout
from riskloom.plans.derived import RISKY_PRODUCTS, RISKY_REGIONS
from riskloom.schema import AMOUNT, COUNT_COLUMNS, KEY, LABEL, PRODUCT
from riskloom.sources.inputs import read_transactions

SCORE_COLUMNS = [AMOUNT, *COUNT_COLUMNS]

# Thresholds for two baseline rules that any model should outperform.
LARGE_AMOUNT = 110
HIGH_C1 = 5


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled payment to a subset, holding out a random 25% for validation."""
    return with_holdout(
        read_transactions(spark, data_dir).select(KEY, LABEL), KEY, DEFAULT_SEED
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stratified 3-fold and 5-fold assignments for each labelled payment."""
    payments_df = read_transactions(spark, data_dir).select(KEY, LABEL)
    return with_folds(payments_df, KEY, LABEL, {"fold_of_3": 3, "fold_of_5": 5})


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of the amount and each count column when used as a fraud score."""
    scores_df = unpivot_columns(
        read_transactions(spark, data_dir), SCORE_COLUMNS, keep=[LABEL]
    )
    return metrics.roc_auc(scores_df, LABEL, "value", by=["position"]).select(
        column_name(SCORE_COLUMNS).alias("score_column"),
        F.col("n_positive").alias("n_fraud"),
        F.col("n_negative").alias("n_honest"),
        "auc",
    )


def hard_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and metrics for the product, region and amount baseline rules."""
    rules = {
        "product": flag(F.col(PRODUCT).isin(RISKY_PRODUCTS)),
        "address": flag(F.col("addr1").isin(RISKY_REGIONS)),
        "amount": flag(F.col(AMOUNT) >= LARGE_AMOUNT),
    }
    predictions_df = (
        read_transactions(spark, data_dir)
        .withColumns(rules)
        .unpivot(LABEL, list(rules), "rule_name", "prediction")
    )
    return metrics.label_metrics(
        predictions_df, LABEL, "prediction", by=["rule_name"]
    ).select(
        "rule_name",
        *metrics.CONFUSION_CELLS,
        "accuracy",
        F.col("f1_score").alias("f1"),
        "hard_label_auc",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for the rule that flags a high ``c1`` as fraud."""
    prediction = flag(F.col("c1") > HIGH_C1).alias("prediction")
    predictions_df = read_transactions(spark, data_dir).select(LABEL, prediction)
    return metrics.classification_report(
        metrics.label_metrics(predictions_df, LABEL, "prediction")
    )
