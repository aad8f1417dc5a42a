"""Queries on the association between the fraud label and other columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import SENTINEL_TEXT
from riskloom.functions.time import cycle_hour, hour_group
from riskloom.operators.columns import numeric_columns
from riskloom.operators.distributions import histograms, kernel_density
from riskloom.operators.levels import NUMERIC, label_rates, means_by_class
from riskloom.operators.ordering import (
    first_rank_where,
    rank_slice,
    top_per_group,
    with_row_position,
)
from riskloom.operators.sketches import columns_with_role
from riskloom.plans import profile
from riskloom.plans.prepare import with_day_and_hour
from riskloom.queries.profiling import FLAG_COLUMNS
from riskloom.schema import LABEL, EMAIL_COLUMNS, PRODUCT, TIME
from riskloom.sources.inputs import read_payments, read_transactions
from riskloom.sources.scratch import materialize

RATE_COLUMNS = [PRODUCT, "card4", "card6", *EMAIL_COLUMNS, "device_info", *FLAG_COLUMNS]
CROSSTAB_COLUMNS = ["day", "hour", PRODUCT, "device_type"]

TOP_DOMAINS = 12
DEVICE_PAGE = (410, 420)
REGION_BINS = 50


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legitimate and fraudulent payments."""
    return profile.class_balance(read_transactions(spark, data_dir))


def mean_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each numeric-role column for legitimate and for fraudulent payments."""

    def compute_class_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        numeric_role_columns = columns_with_role(
            df, numeric_columns(df, columns), NUMERIC
        )
        return means_by_class(df, numeric_role_columns, LABEL)

    return read_payments(spark, data_dir).per_column(compute_class_means)


def _fraud_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    rates = label_rates(df.select(LABEL, *columns), columns, LABEL)
    return rates.drop("n_positive").withColumnRenamed("positive_rate", "fraud_rate")


def target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and payment count per product, card, email, device and flag level."""
    return _fraud_rates(read_payments(spark, data_dir).joined(), RATE_COLUMNS)


def target_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legitimate and fraudulent payments per weekday, hour, product and device type."""
    payments = with_day_and_hour(read_payments(spark, data_dir).joined())
    return label_rates(
        payments.select(LABEL, *CROSSTAB_COLUMNS), CROSSTAB_COLUMNS, LABEL
    ).select(
        "column_name",
        "level",
        (F.col("n_rows") - F.col("n_positive")).alias("n_honest"),
        F.col("n_positive").alias("n_fraud"),
    )


def _regions_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    train_group = F.when(F.col(LABEL) == 1, "train_fraud").otherwise("train_honest")
    train = read_transactions(spark, data_dir).select(
        train_group.alias("group_name"), "addr1"
    )
    test = read_transactions(spark, data_dir, "test").select(F.lit("test"), "addr1")
    return train.union(test)


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the billing region's kernel density for legitimate, fraudulent and test payments."""
    return kernel_density(_regions_by_group(spark, data_dir), "addr1", ["group_name"])


def region_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billing region histograms, with ``density`` on the same scale as the KDE curves."""
    bins = histograms(
        _regions_by_group(spark, data_dir), {"addr1": REGION_BINS}, ["group_name"]
    )
    bin_fraction = F.col("n_rows") / F.sum("n_rows").over(
        Window.partitionBy("group_name")
    )
    density = F.try_divide(bin_fraction, F.col("bin_high") - F.col("bin_low"))
    return bins.drop("column_name").withColumn("density", density)


def top_risk_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twelve payer and top twelve recipient email domains by fraud rate."""
    rates = _fraud_rates(read_transactions(spark, data_dir), EMAIL_COLUMNS)
    sort_order = [F.desc("fraud_rate"), F.col("level")]
    return top_per_group(rates, ["column_name"], sort_order, TOP_DOMAINS).select(
        "column_name",
        F.col("rank").alias("risk_rank"),
        F.col("level").alias("mail_domain"),
        "n_rows",
        "fraud_rate",
    )


def device_rank_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of devices ranked by fraud rate, plus the first with a 100% fraud rate."""
    rates = materialize(
        _fraud_rates(read_payments(spark, data_dir).joined(), ["device_info"])
    )
    sort_key = F.struct((-F.col("fraud_rate")).alias("safety"), "level")
    page = rank_slice(rates, [sort_key], *DEVICE_PAGE)
    first_all_fraud = first_rank_where(rates, sort_key, F.col("fraud_rate") == 1)
    output_columns = [
        "rank_position",
        F.col("level").alias("device_info"),
        "n_rows",
        "fraud_rate",
    ]
    return page.select(F.lit("slice").alias("selection"), *output_columns).union(
        first_all_fraud.select(F.lit("first_all_fraud"), *output_columns)
    )


def device_hour_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank combinations of device type and time-of-day bucket by fraud rate."""
    rates = (
        read_payments(spark, data_dir)
        .joined()
        .groupBy(
            F.coalesce("device_type", F.lit(SENTINEL_TEXT)).alias("device_type"),
            hour_group(cycle_hour(F.col(TIME))).alias("hour_group"),
        )
        .agg(F.count("*").alias("n_rows"), F.avg(LABEL).alias("fraud_rate"))
    )
    ranked = with_row_position(
        materialize(rates.withColumn("safety", -F.col("fraud_rate"))),
        ["safety", "device_type", "hour_group"],
    )
    return ranked.select(
        *rates.columns, (F.col("row_position") + 1).cast("int").alias("risk_rank")
    )
