"""Data profiling reports, each computed from a single scan of the payments."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import percent
from riskloom.operators.columns import exclude_columns
from riskloom.operators.distributions import histograms_from_counts, kernel_density
from riskloom.operators.levels import (
    category_summary,
    column_roles,
    level_counts,
    rare_levels,
)
from riskloom.operators.outliers import with_fences, with_outlier_share
from riskloom.operators.summaries import (
    describe,
    number_counts,
    percentiles,
    sample_deviations,
)
from riskloom.schema import KEY, LABEL, SPLIT
from riskloom.sources.inputs import read_payments
from riskloom.sources.outputs import read_splits, write_tables
from riskloom.sources.scratch import materialize

PROFILE_PERCENTS = [1, 5, 25, 50, 75, 95, 99]
DISTRIBUTION_PERCENTS = [5, 10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90, 95, 99]
DISTRIBUTION_BINS = 20


def class_balance(df: DataFrame) -> DataFrame:
    """Return each class's row count and percentage of all labelled rows."""
    class_counts = (
        df.filter(F.col(LABEL).isNotNull())
        .groupBy(LABEL)
        .agg(F.count("*").alias("n_rows"))
    )
    total_rows = F.sum("n_rows").over(Window.partitionBy())
    return class_counts.withColumn("pct_of_rows", percent(F.col("n_rows"), total_rows))


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def _fraud_rate_where(condition: Column) -> Column:
    return F.try_divide(
        _sum_where(condition, "n_positive"), _sum_where(condition, "n_rows")
    )


def _column_profile(counts: DataFrame, summary: DataFrame) -> DataFrame:
    is_present = F.col("is_present")
    n_missing = _sum_where(~is_present, "n_rows")
    column_stats = column_roles(
        counts,
        n_missing.alias("n_missing"),
        percent(n_missing, F.sum("n_rows")).alias("missing_pct"),
        _fraud_rate_where(~is_present).alias("fraud_rate_missing"),
        _fraud_rate_where(is_present).alias("fraud_rate_present"),
    )
    numeric_stats = with_outlier_share(with_fences(summary, 1), counts).select(
        "column_name", "mean_value", F.col("p50").alias("median_value"), "outlier_pct"
    )
    report = column_stats.join(numeric_stats, "column_name", "left")
    return report.select(
        "column_name", "role", *report.drop("column_name", "role").columns
    )


def profile(spark: SparkSession, data_dir: str, output: str) -> dict[str, DataFrame]:
    """Publish four profiling reports on the joined train table.

    - ``columns``: each column's role, null counts, fraud rate by missingness and outlier rate.
    - ``class_balance``: row counts per label.
    - ``levels``: counts for the categorical columns.
    - ``percentiles``: percentiles and standard deviations of the numeric columns.
    """
    payments = read_payments(spark, data_dir)
    counts = materialize(payments.per_column(partial(level_counts, label=LABEL)))
    numeric_counts = counts.filter(~F.col("is_text"))
    summary = materialize(percentiles(numeric_counts, PROFILE_PERCENTS))
    reports = {
        "columns": _column_profile(counts, summary),
        "class_balance": class_balance(payments.transactions),
        "levels": category_summary(counts),
        "percentiles": summary.join(sample_deviations(numeric_counts), "column_name"),
    }
    return write_tables(reports, output)


def report_distributions(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Publish value distribution reports for the prepared tables at ``source``.

    ``summaries`` and ``histograms`` cover each split's numeric columns, excluding key and label.
    ``rare_ratio_summary`` and ``rare_ratio_density`` describe the distribution of the rare-level
    ratio across the categorical input columns of the train split.
    """
    split_counts = read_splits(spark, source).map(
        lambda df: level_counts(df, exclude_columns(df.columns, [KEY])).drop("level")
    )
    counts = materialize(split_counts.stacked())
    column_name = F.col("column_name")
    numeric_counts = counts.filter(~F.col("is_text") & (column_name != LABEL))
    train_input_counts = counts.filter(
        (F.col(SPLIT) == "train") & ~column_name.isin("day", "hour")
    )
    ratios = materialize(rare_levels(train_input_counts).select("cut_bp", "rare_ratio"))
    ratio_counts = materialize(number_counts(ratios, ["rare_ratio"]))
    reports = {
        "summaries": describe(numeric_counts, DISTRIBUTION_PERCENTS, by=[SPLIT]),
        "histograms": histograms_from_counts(
            numeric_counts, DISTRIBUTION_BINS, by=[SPLIT]
        ),
        "rare_ratio_summary": describe(ratio_counts, DISTRIBUTION_PERCENTS),
        "rare_ratio_density": kernel_density(ratios, "rare_ratio", ["cut_bp"]),
    }
    return write_tables(reports, output)
