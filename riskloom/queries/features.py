"""Queries for each group of derived features and for the full feature engineering stage."""

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.numbers import l2_norm
from riskloom.operators.encoding import Frequencies
from riskloom.operators.group_features import (
    FirstSeenCodes,
    GroupFeature,
    GroupStatistics,
)
from riskloom.operators.missing import fill_sentinel
from riskloom.operators.ordering import with_lag_diff
from riskloom.plans import derived
from riskloom.plans.features import COMPONENT_NAMES
from riskloom.plans.prepare import with_day_and_hour
from riskloom.plans.workflow import run_stages
from riskloom.schema import (
    AMOUNT,
    DEVICE_COLUMNS,
    KEY,
    EMAIL_COLUMNS,
    PRODUCT,
    SPLIT,
    TIME,
)
from riskloom.session import run_concurrently
from riskloom.sources.inputs import read_payment_splits, read_transaction_splits
from riskloom.sources.outputs import read_splits
from riskloom.sources.scratch import scratch_location
from riskloom.splits import Splits

# Major email providers in the sample data, which the built-in queries treat as commercial.
SAMPLE_DOMAINS = ("postwren.example", "mailfern.example", "inkpost.example")


def _read_filled_splits(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> Splits:
    joined = Splits(
        *(payments.joined() for payments in read_payment_splits(spark, data_dir))
    )
    return joined.map(
        lambda df: fill_sentinel(df.select(KEY, AMOUNT, *columns), columns)
    )


def _group_statistics_transform(
    *groups: GroupFeature,
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: GroupStatistics.fit(df, groups, AMOUNT, KEY).transform(df)


def _first_seen_codes_transform(*columns: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: FirstSeenCodes.fit(df, columns, KEY).transform(df)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each payment's day of week, hour, weekend flag and time-of-day bucket."""
    payments_df = with_day_and_hour(
        read_transaction_splits(spark, data_dir, TIME).stacked()
    )
    return payments_df.withColumns(derived.time_features()).drop(TIME)


def product_address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each payment's product and billing region risk indicators and its address key."""
    input_columns = [PRODUCT, "addr1", "addr2"]
    payments_df = read_transaction_splits(spark, data_dir, *input_columns).stacked()
    return payments_df.withColumns(derived.product_address_features()).drop(
        *input_columns
    )


def email_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the provider and type of each payment's two email domains."""
    payments_df = read_transaction_splits(spark, data_dir, *EMAIL_COLUMNS).stacked()
    return payments_df.withColumns(derived.mail_features(SAMPLE_DOMAINS)).drop(
        *EMAIL_COLUMNS
    )


def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each payment's device family, desktop flag and device group transaction count."""
    splits = _read_filled_splits(spark, data_dir, DEVICE_COLUMNS)
    features = derived.device_features()
    features_df = (
        splits.map(_group_statistics_transform(derived.DEVICE_GROUP))
        .stacked()
        .withColumns(features)
    )
    return features_df.select(SPLIT, KEY, *features, derived.DEVICE_GROUP.count_name)


def amount_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratios of each payment's amount to its card code and card network code."""
    splits = read_transaction_splits(spark, data_dir, AMOUNT, "card1", "card4").map(
        fill_sentinel
    )
    ratios = derived.amount_ratios()
    encoded_df = splits.map(_first_seen_codes_transform("card4")).stacked()
    return encoded_df.withColumns(ratios).select(SPLIT, KEY, *ratios)


def group_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's group count and mean amount for nine card, email and device keys."""
    splits = _read_filled_splits(spark, data_dir, derived.AMOUNT_KEYS)
    features_df = splits.map(
        _group_statistics_transform(*derived.AMOUNT_GROUPS)
    ).stacked()
    return features_df.select(SPLIT, KEY, *derived.AMOUNT_GROUP_NAMES)


def card_email_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, count the payments with the same card and payer email domain."""
    group = derived.CARD_EMAIL_GROUP
    splits = read_transaction_splits(spark, data_dir, AMOUNT, *group.keys).map(
        fill_sentinel
    )
    return splits.map(_group_statistics_transform(group)).stacked().drop(AMOUNT)


def previous_row_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds since the previous payment in each split, ordered by transaction ID."""
    splits = read_transaction_splits(spark, data_dir, TIME)
    return splits.map(lambda df: with_lag_diff(df, TIME, KEY, derived.GAP)).stacked()


def first_seen_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode card networks and cards in order of first appearance in each split."""
    columns = ["card4", "card1"]
    splits = read_transaction_splits(spark, data_dir, *columns)
    return splits.map(_first_seen_codes_transform(*columns)).stacked().drop(*columns)


def apply_train_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save group statistics and encoders on train, then reload and apply them to test."""
    input_columns = [*derived.AMOUNT_KEYS, "device_info"]
    train_df, test_df = _read_filled_splits(spark, data_dir, input_columns)
    groups = [*derived.AMOUNT_GROUPS, derived.CARD_EMAIL_GROUP]
    stages = run_concurrently(
        spark,
        [
            lambda: GroupStatistics.fit(train_df, groups, AMOUNT, KEY),
            lambda: Frequencies.fit(train_df, ["device_info"], KEY),
            lambda: FirstSeenCodes.fit(train_df, ["card4"], KEY),
        ],
    )
    model_path = scratch_location(spark, "statistics")
    PipelineModel(stages).save(model_path)
    return (
        PipelineModel.load(model_path).transform(test_df).drop(AMOUNT, *input_columns)
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through feature engineering and read back the derived features."""
    work_dir = scratch_location(spark, "stages")
    path = run_stages(
        spark,
        data_dir,
        work_dir,
        commercial_domains=SAMPLE_DOMAINS,
        stop_after="features",
    )
    pca_norm = l2_norm(COMPONENT_NAMES).alias("pca_norm")
    return (
        read_splits(spark, path)
        .stacked()
        .select(SPLIT, KEY, pca_norm, *derived.FEATURE_NAMES)
    )
