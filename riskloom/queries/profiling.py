"""Column profiling queries: table shape, roles, levels, percentiles and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql_text import literal_array
from riskloom.operators import distributions, levels, sketches
from riskloom.operators.columns import column_position, exclude_columns
from riskloom.operators.drift import column_drift
from riskloom.operators.missing import missing_counts
from riskloom.operators.ordering import head_and_tail
from riskloom.operators.summaries import describe, number_counts, percentile_name
from riskloom.plans.prepare import prepare, with_day_and_hour
from riskloom.plans.profile import (
    DISTRIBUTION_BINS,
    PROFILE_PERCENTS,
    profile,
    report_distributions,
)
from riskloom.schema import (
    AMOUNT,
    DEVICE_COLUMNS,
    KEY,
    LABEL,
    EMAIL_COLUMNS,
    PRODUCT,
    SPLIT,
    TIME,
)
from riskloom.sources.inputs import (
    Payments,
    read_payment_splits,
    read_identity,
    read_payments,
    read_transaction_splits,
    read_transactions,
)
from riskloom.sources.scratch import materialize, scratch_location
from riskloom.splits import Splits

SUMMARY_PERCENTS = [5, 25, 50, 75, 95, 99]
AMOUNT_PERCENTS = [5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 95, 99]
QUARTILES = [25, 50, 75]

# Rare-level frequency thresholds in basis points: the standard one, and one for small tables.
RARE_CUTS_BP = [1, 50]

HISTOGRAM_BINS = {TIME: 60, AMOUNT: 50}
RARE_RATIO_BINS = 10

FLAG_COLUMNS = ["v12", "v36", "v53"]
DRIFT_COLUMNS = [
    PRODUCT,
    "card4",
    "card6",
    "addr1",
    "addr2",
    *EMAIL_COLUMNS,
    *DEVICE_COLUMNS,
    *FLAG_COLUMNS,
]


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profiling report and return its per-column summary."""
    return profile(spark, data_dir, scratch_location(spark, "profile"))["columns"]


def _overview(payments: Payments) -> DataFrame:
    position = column_position(payments.columns)
    data_types = literal_array(sql_type for _, sql_type in payments.joined().dtypes)
    return payments.per_column(missing_counts).select(
        "column_name",
        position.alias("column_position"),
        F.element_at(data_types, position).alias("data_type"),
        "n_rows",
        F.lit(len(payments.columns)).alias("n_columns"),
        "n_missing",
        (F.col("n_missing") > 0).alias("has_missing"),
        "missing_pct",
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, data types and null counts of both joined tables, one row per column."""
    return Splits(*map(_overview, read_payment_splits(spark, data_dir))).stacked()


def head_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five labelled payments by transaction ID."""
    output_columns = [KEY, LABEL, TIME, AMOUNT, PRODUCT, "card1", *DEVICE_COLUMNS]
    return head_and_tail(
        read_payments(spark, data_dir).joined().select(output_columns), KEY
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact percentiles for each numeric column of the joined train table."""
    counts = read_payments(spark, data_dir).per_column(number_counts)
    return describe(materialize(counts), SUMMARY_PERCENTS)


def describe_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and quartiles of the identity table, including rows matching no payment."""
    return describe(
        materialize(number_counts(read_identity(spark, data_dir))), QUARTILES
    )


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and twelve exact percentiles of the transaction amount for each split."""
    amounts = read_transaction_splits(spark, data_dir, AMOUNT).stacked()
    counts = materialize(number_counts(amounts, [AMOUNT], by=[SPLIT]))
    return describe(counts, AMOUNT_PERCENTS, by=[SPLIT]).drop("column_name")


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles, one row per numeric column and percentile."""
    summary = read_payments(spark, data_dir).per_column(
        lambda df, columns: sketches.estimate_percentiles(df, columns, PROFILE_PERCENTS)
    )
    percentile_structs = [
        F.struct(
            F.lit(percent).alias("percentile_no"),
            "n_values",
            F.col(percentile_name(percent)).alias("estimate"),
        )
        for percent in PROFILE_PERCENTS
    ]
    return summary.select("column_name", F.inline(F.array(*percentile_structs)))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's exact distinct count and role, independently for each split."""
    splits = read_payment_splits(spark, data_dir)
    counts = Splits(*(payments.per_column(levels.level_counts) for payments in splits))
    return counts.map(levels.column_roles).stacked()


def approx_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train column's exact role, approximating only large distinct counts."""
    return read_payments(spark, data_dir).per_column(sketches.estimate_roles)


def _category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        roles = (levels.CATEGORICAL, levels.NUMERIC_CATEGORICAL)
        return levels.level_counts(df, sketches.columns_with_role(df, columns, *roles))

    return materialize(read_payments(spark, data_dir).per_column(count_levels))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage for each level of every categorical column."""
    return levels.category_summary(_category_counts(spark, data_dir))


def rare_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rare levels in each categorical column at each frequency threshold."""
    return levels.rare_levels(_category_counts(spark, data_dir), RARE_CUTS_BP)


def rare_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the categorical columns' rare-level ratios for each threshold."""
    report = materialize(
        rare_level_report(spark, data_dir).select("cut_bp", "rare_ratio")
    )
    bins = distributions.histograms(
        report, {"rare_ratio": RARE_RATIO_BINS}, by=["cut_bp"]
    )
    return bins.drop("column_name").withColumnRenamed("n_rows", "n_columns")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct billing country codes of the labelled payments, including null."""
    return read_transactions(spark, data_dir).select("addr2").distinct()


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of transaction time and amount for each split."""
    payments = read_transaction_splits(spark, data_dir, *HISTOGRAM_BINS).stacked()
    return distributions.histograms(payments, HISTOGRAM_BINS, by=[SPLIT])


def compare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare level frequencies between train and test to show drift."""
    train, test = read_payment_splits(spark, data_dir)
    split_dfs = (payments.joined().select(DRIFT_COLUMNS) for payments in (train, test))
    return levels.compare_levels(*split_dfs, DRIFT_COLUMNS)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all prepared feature columns by distribution drift from train to test."""

    def count_levels(payments: Payments) -> DataFrame:
        prepared = payments._replace(
            transactions=with_day_and_hour(payments.transactions)
        )
        return prepared.per_column(
            lambda df, columns: levels.level_counts(
                df, exclude_columns(columns, [KEY, LABEL])
            )
        )

    return column_drift(
        Splits(*map(count_levels, read_payment_splits(spark, data_dir))).stacked()
    )


def distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distribution report and return each numeric column's summary and bin counts."""
    work_dir = scratch_location(spark, "distributions")
    keys = [SPLIT, "column_name"]
    prepare(spark, data_dir, f"{work_dir}/prepared")
    reports = report_distributions(spark, f"{work_dir}/prepared", f"{work_dir}/report")
    counts = {
        f"bin_{bin_no}": F.sum(F.when(F.col("bin_no") == bin_no, F.col("n_rows")))
        for bin_no in range(1, DISTRIBUTION_BINS + 1)
    }
    bins = (
        reports["histograms"]
        .groupBy(*keys)
        .agg(*(n.alias(name) for name, n in counts.items()))
    )
    return reports["summaries"].join(bins, keys, "left").fillna(0, list(counts))
