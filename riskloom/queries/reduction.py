"""Standardization and PCA queries for the anonymized V columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import l2_norm
from riskloom.operators.columns import columns_matching
from riskloom.operators.components import Standardize, explained_variance
from riskloom.operators.missing import fill_sentinel
from riskloom.plans.clean import fit_cleaning
from riskloom.plans.features import (
    COMPONENT_NAMES,
    N_COMPONENTS,
    V_COLUMN_PATTERN,
    fit_v_components,
)
from riskloom.plans.scorer import prepare_payments
from riskloom.schema import KEY, SPLIT, V_COLUMNS
from riskloom.sources.inputs import (
    read_payments,
    read_transaction_splits,
    read_transactions,
    spread,
)
from riskloom.sources.outputs import write_splits
from riskloom.sources.scratch import scratch_location

REPORTED_V_COLUMNS = ["v1", "v12", "v281", "v305"]


def _with_block_filled(transactions: DataFrame) -> DataFrame:
    return fill_sentinel(spread(transactions), V_COLUMNS)


def standardize_v_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both splits with V columns scaled by train statistics and return selected z-scores."""
    payments = read_transaction_splits(spark, data_dir)
    scaler = Standardize.fit(fill_sentinel(payments.train, V_COLUMNS), V_COLUMNS)
    scaled = payments.map(lambda df: scaler.transform(_with_block_filled(df)))
    written = write_splits(scaled, scratch_location(spark, "standardized"))
    z_scores = (F.col(name).alias(f"z_{name}") for name in REPORTED_V_COLUMNS)
    return written.stacked().select(
        SPLIT, KEY, *z_scores, l2_norm(V_COLUMNS).alias("z_norm")
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance explained by the leading principal components of the V columns."""
    return explained_variance(
        _with_block_filled(read_transactions(spark, data_dir)), V_COLUMNS
    )


def retained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative explained variance of the cleaned V columns; flag retained components."""
    prepared = prepare_payments(read_payments(spark, data_dir))
    cleaned = fit_cleaning(prepared).transform(prepared)
    v_columns = columns_matching(cleaned.columns, V_COLUMN_PATTERN)
    retained = (F.col("basis") == "standardized") & (F.col("component") <= N_COMPONENTS)
    n_columns = F.lit(len(v_columns)).alias("n_columns")
    curve = explained_variance(cleaned, v_columns)
    return curve.select(
        "basis", "component", n_columns, "cumulative_ratio", retained.alias("kept")
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both splits with the V columns replaced by 32 principal components fitted on train.

    Return each row's component scores and their L2 norm.
    """
    filled = read_transaction_splits(spark, data_dir).map(_with_block_filled)
    projected = filled.map(fit_v_components(filled.train).transform)
    written = write_splits(projected, scratch_location(spark, "projected"))
    pca_norm = l2_norm(COMPONENT_NAMES).alias("pca_norm")
    return written.stacked().select(SPLIT, KEY, *COMPONENT_NAMES, pca_norm)
