"""Exact per-column distribution drift between the train and test splits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import percent
from riskloom.operators.ordering import with_running_totals
from riskloom.schema import SPLIT
from riskloom.sources.scratch import materialize
from riskloom.splits import SPLIT_NAMES

# At or above this magnitude, distinct integers can round to the same double.
_MAX_EXACT_DOUBLE_INT = 2**53


def column_drift(counts: DataFrame) -> DataFrame:
    """Compute each column's null rates, ``distance`` and ``drift_rank`` from level counts by split.

    Numeric columns use the Kolmogorov-Smirnov statistic (the maximum difference between the CDFs).
    String columns use total variation distance (half the sum of absolute differences in level
    proportions). The distance is null if either split has no non-null values.
    """
    is_text = F.col("is_text")
    is_present = F.col("is_present")
    level = F.when(
        is_text | (F.abs("number") >= _MAX_EXACT_DOUBLE_INT), F.col("level")
    ).alias("level")
    count_exprs = (
        F.sum(F.when(F.col(SPLIT) == split, F.col("n_rows")).otherwise(0)).alias(split)
        for split in SPLIT_NAMES
    )
    pivoted_df = counts.groupBy(
        "column_name", is_text, is_present, "number", level
    ).agg(*count_exprs)
    # Order is irrelevant for strings, so sort by hash to spread levels across range partitions.
    sort_keys = {
        "place": F.when(is_text, F.hash("level")).otherwise(F.col("number")),
        "whole": F.when(~is_text, F.col("level").try_cast("long")),
    }
    weights = {
        split: F.when(is_present, F.col(split)).otherwise(0) for split in SPLIT_NAMES
    }
    keyed_df = materialize(pivoted_df.withColumns(sort_keys).drop("number", "level"))
    cumulative_df = with_running_totals(
        keyed_df, list(sort_keys), weights, by=["column_name"]
    )

    def compute_proportion(split: str) -> Column:
        n_preceding = F.when(is_text, 0).otherwise(F.col(f"{split}_before"))
        return F.try_divide(n_preceding + weights[split], F.col(f"{split}_total"))

    def compute_missing_pct(split: str) -> Column:
        return percent(F.sum(split) - F.max(f"{split}_total"), F.sum(split))

    abs_diff = F.abs(compute_proportion("train") - compute_proportion("test"))
    tv_distance = F.when(F.sum(abs_diff) > 2, 1.0).otherwise(F.sum(abs_diff) / 2)
    rank_window = Window.orderBy(
        F.round("distance", 9).desc_nulls_last(), "column_name"
    )
    return (
        cumulative_df.groupBy("column_name")
        .agg(
            F.when(F.bool_or(is_text), "level_gap")
            .otherwise("cumulative_gap")
            .alias("measure"),
            *(
                compute_missing_pct(split).alias(f"{split}_missing_pct")
                for split in SPLIT_NAMES
            ),
            F.when(F.bool_or(is_text), tv_distance)
            .otherwise(F.max(abs_diff))
            .alias("distance"),
        )
        .withColumn("drift_rank", F.row_number().over(rank_window))
    )
