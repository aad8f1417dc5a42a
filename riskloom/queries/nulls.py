"""Queries for profiling missing values, measuring their association with fraud and handling them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import SENTINEL, SENTINEL_TEXT
from riskloom.functions.sql_text import count_true
from riskloom.operators import missing
from riskloom.operators.columns import (
    DropColumns,
    column_position,
    columns_matching,
    numeric_columns,
    text_columns,
)
from riskloom.operators.missing import (
    SPARSE_PERCENT,
    flag_name,
    missing_counts,
    is_missing_pct_above,
)
from riskloom.operators.summaries import aggregate_columns
from riskloom.schema import KEY, LABEL
from riskloom.sources.inputs import joined_splits, read_payment_splits, read_payments
from riskloom.sources.outputs import write_splits, write_table
from riskloom.sources.scratch import materialize, scratch_location

TOP_MISSING = 12
REPORTED_FLAG_COLUMNS = ["addr1", "r_emaildomain", "v12", "device_info"]


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns with nulls by null count, flagging the top 12 and those over 90% null."""
    ranking_df = missing.missing_ranking(
        read_payments(spark, data_dir).per_column(missing_counts)
    )
    is_top = (F.col("missing_rank") <= TOP_MISSING).alias("in_top_12")
    return ranking_df.select(*ranking_df.drop("over_90").columns, is_top, "over_90")


def missing_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns with nulls in each of five null-percentage buckets."""
    return missing.missing_bands(
        read_payments(spark, data_dir).per_column(missing_counts)
    )


def missing_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column with nulls, compute the fraud rate of its null and non-null rows."""
    counts_df = read_payments(spark, data_dir).per_column(
        partial(missing_counts, by=[LABEL])
    )
    return missing.missing_vs_label(counts_df, LABEL).withColumnRenamed(
        "positive_rate", "fraud_rate"
    )


def least_missing_identity_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity column with the fewest nulls, as a measure of identity data coverage."""
    df = read_payments(spark, data_dir).joined()
    return missing.least_missing(
        missing_counts(df, columns_matching(df.columns, r"id_\d+"))
    )


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the joined train table with a flag for each column with nulls and summarise each row."""
    payments = read_payments(spark, data_dir)
    columns_with_nulls = set(
        missing.columns_above_missing_pct(payments.per_column(missing_counts), 0)
    )
    columns_to_flag = [name for name in payments.columns if name in columns_with_nulls]
    flagged_df = write_table(
        missing.with_missing_flags(payments.spread().joined(), columns_to_flag),
        scratch_location(spark, "flagged"),
    )
    output_columns = (
        (
            flag_name(name)
            if name in columns_with_nulls
            else F.lit(0).alias(flag_name(name))
        )
        for name in REPORTED_FLAG_COLUMNS
    )
    n_set = count_true(f"{flag_name(name)} = 1" for name in columns_to_flag)
    return flagged_df.select(
        KEY,
        *output_columns,
        F.lit(len(columns_to_flag)).alias("n_flags"),
        n_set.alias("n_flags_set"),
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both splits without the columns over 85% null in train and report which were dropped."""
    train, test = read_payment_splits(spark, data_dir)
    counts_df = materialize(train.per_column(missing_counts))
    column_dropper = DropColumns(
        missing.columns_above_missing_pct(counts_df, SPARSE_PERCENT)
    )
    pruned = joined_splits(train, test).map(column_dropper.transform)
    written = write_splits(pruned, scratch_location(spark, "dense"))
    return counts_df.select(
        "column_name",
        F.col("missing_pct").alias("train_missing_pct"),
        is_missing_pct_above(SPARSE_PERCENT).alias("dropped"),
        column_position(written.train.columns).alias("kept_position"),
    )


def _fill_summary(filled: DataFrame) -> DataFrame:
    value = F.col("value")
    n_null = F.count_if(value.isNull())
    numeric_stats_df = aggregate_columns(
        filled,
        numeric_columns(filled),
        n_null=n_null,
        n_sentinel=F.count_if(value == SENTINEL),
        mean_value=F.avg(value),
    )
    string_stats_df = aggregate_columns(
        filled,
        text_columns(filled),
        "string",
        n_null=n_null,
        n_sentinel=F.count_if(value == SENTINEL_TEXT),
    )
    return numeric_stats_df.unionByName(string_stats_df, allowMissingColumns=True)


def fill_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both splits with every null replaced by -9999, and summarise each written column."""
    filled = joined_splits(*read_payment_splits(spark, data_dir)).map(
        missing.fill_sentinel
    )
    written = write_splits(
        filled, scratch_location(spark, "filled"), missing.check_no_nulls
    )
    return written.map(_fill_summary).stacked()
