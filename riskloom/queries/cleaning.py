"""Queries for outlier handling, correlated column pruning, and the full cleaning pipeline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import outliers
from riskloom.operators.columns import (
    DropColumns,
    column_position,
    numeric_columns,
    create_literal_table,
)
from riskloom.operators.correlation import correlations
from riskloom.operators.levels import NUMERIC, column_roles
from riskloom.operators.missing import check_no_nulls, missing_counts
from riskloom.operators.outliers import (
    CapOutliers,
    collect_fences,
    exact_fences,
    outlier_cells,
)
from riskloom.operators.sketches import estimate_percentiles, estimate_roles
from riskloom.operators.summaries import column_means, number_counts
from riskloom.plans import clean
from riskloom.plans.prepare import prepare
from riskloom.schema import KEY, SPLIT
from riskloom.session import run_concurrently
from riskloom.sources.inputs import (
    Payments,
    joined_splits,
    read_payment_splits,
    read_payments,
)
from riskloom.sources.outputs import write_splits, write_table
from riskloom.sources.scratch import materialize, scratch_location
from riskloom.splits import SPLIT_NAMES, Splits

# Fences from the 5th and 95th percentiles are narrower than those used for capping.
REVIEW_TAIL_PERCENT = 5
TOP_OUTLIER_COLUMNS = 20


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's capping and review fences, and whether any values fall outside them.

    Only columns with a numeric role in train are included.
    """
    splits = read_payment_splits(spark, data_dir)
    counts = materialize(
        Splits(*(payments.per_column(number_counts) for payments in splits)).stacked()
    )
    roles = column_roles(counts.filter(F.col(SPLIT) == "train"))
    report = outliers.fence_report(
        counts, [clean.CAP_TAIL_PERCENT, REVIEW_TAIL_PERCENT], [SPLIT]
    )
    numeric_roles = roles.filter(F.col("role") == NUMERIC)
    return report.join(numeric_roles, "column_name", "left_semi").select(report.columns)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in the train split that falls outside its column's review fences."""
    payments = read_payments(spark, data_dir)
    counts = materialize(payments.per_column(number_counts))
    fences = collect_fences(exact_fences(counts, REVIEW_TAIL_PERCENT))
    return payments.per_column(partial(outlier_cells, fences=fences, keep=[KEY]))


def outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric-role columns by outlier rate and flag the top 20."""
    payments = read_payments(spark, data_dir)
    counts = materialize(payments.per_column(number_counts))
    rates = outliers.with_outlier_share(
        exact_fences(counts, clean.CAP_TAIL_PERCENT), counts
    )
    rank_window = Window.orderBy(
        F.desc("n_outliers"), column_position(payments.columns)
    )
    return (
        rates.select("column_name", "n_outliers", "outlier_pct")
        .withColumn("outlier_rank", F.row_number().over(rank_window))
        .withColumn("in_top_20", F.col("outlier_rank") <= TOP_OUTLIER_COLUMNS)
    )


def _fit_split_capping(payments: Payments) -> CapOutliers:
    return clean.fit_capping(materialize(payments.per_column(number_counts)))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each split at its own fences, write both, and return every changed cell."""
    splits = read_payment_splits(spark, data_dir)
    capping_steps = run_concurrently(
        spark, [partial(_fit_split_capping, payments) for payments in splits]
    )
    fences = {
        split: capping.fences for split, capping in zip(SPLIT_NAMES, capping_steps)
    }
    capped = Splits(*map(CapOutliers.transform, capping_steps, joined_splits(*splits)))
    write_splits(
        clean.align_column_types(capped),
        scratch_location(spark, "capped"),
        lambda split, written: outliers.check_within_fences(
            split, written, fences[split]
        ),
    )
    changed_cells = (
        payments.per_column(partial(outlier_cells, fences=fences[split], keep=[KEY]))
        for split, payments in zip(SPLIT_NAMES, splits)
    )
    column_renames = {"cell_value": "old_value", "fence": "new_value"}
    return (
        Splits(*changed_cells).stacked().drop("side").withColumnsRenamed(column_renames)
    )


def approx_cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train table capped at approximate fences, and count capped values per column."""
    payments = read_payments(spark, data_dir)
    tail_pct = clean.CAP_TAIL_PERCENT
    estimates = payments.per_column(
        partial(estimate_percentiles, percents=[tail_pct, 100 - tail_pct])
    )
    cappable = estimates.filter(~F.col("column_name").isin(clean.UNCAPPED_COLUMNS))
    fences = materialize(outliers.with_fences(cappable, tail_pct).drop("n_distinct"))
    capping = CapOutliers(collect_fences(fences), tolerance=0.0)
    write_table(
        capping.transform(payments.spread().joined()), scratch_location(spark, "capped")
    )
    outlier_counts = payments.per_column(
        partial(
            outliers.count_outliers, fences=capping.fences, tolerance=capping.tolerance
        )
    )
    n_capped = F.coalesce("n_outliers", F.lit(0)).alias("n_capped")
    return fences.join(outlier_counts, "column_name", "left").select(
        *fences.columns, n_capped
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson's r for every pair of numeric-role columns, using pairwise-complete rows."""
    payments = read_payments(spark, data_dir)
    estimates = payments.per_column(
        lambda df, columns: estimate_roles(df, numeric_columns(df, columns))
    )
    roles = dict(estimates.select("column_name", "role").collect())
    columns = [name for name in payments.columns if roles.get(name) == NUMERIC]
    return correlations(payments.spread().joined(), columns)


def prune_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both splits without the columns that are highly correlated with earlier ones.

    Returns each column's screening result and whether it was dropped.
    """
    train, test = read_payment_splits(spark, data_dir)
    joined = joined_splits(train, test)
    counts = materialize(train.per_column(number_counts))
    _, screening_results = clean.screen_columns(joined.train, counts)
    pruning = DropColumns(clean.columns_to_prune(screening_results))
    write_splits(joined.map(pruning.transform), scratch_location(spark, "pruned"))
    return create_literal_table(
        spark,
        [
            (*result, result.column_name in pruning.columns)
            for result in screening_results
        ],
        "column_name string, n_earlier_partners int, picked boolean, dropped boolean",
    )


def _cleaning_summary(
    before: DataFrame, cleaning: clean.CleaningSteps, after: DataFrame
) -> DataFrame:
    outlier_counts = outliers.count_outliers(
        before, after.columns, cleaning.capping.fences
    )
    means = column_means(after, numeric_columns(after))
    return (
        missing_counts(before, after.columns)
        .join(outlier_counts, "column_name", "left")
        .join(means, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("n_outliers", F.lit(0)).alias("n_capped"),
            F.col("n_missing").alias("n_filled"),
            "mean_value",
        )
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both cleaned splits, and report the capped and imputed value counts per column."""
    prepared = prepare(spark, data_dir, scratch_location(spark, "prepared"))
    cleaning_steps = clean.fit_split_cleanings(prepared)
    cleaned = clean.clean(prepared, cleaning_steps)
    written = write_splits(cleaned, scratch_location(spark, "cleaned"), check_no_nulls)
    return Splits(*map(_cleaning_summary, prepared, cleaning_steps, written)).stacked()
