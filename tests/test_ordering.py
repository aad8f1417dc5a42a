"""Tests that range-partitioned ranks, samples and metrics match a global sort."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import ordering
from riskloom.operators.sampling import with_folds, with_holdout
from riskloom.queries.evaluation import holdout_split
from tests import brute_force


@pytest.fixture(scope="module")
def rows():
    """Return rows with keys clustered near zero and both int64 limits, mostly in one group."""
    rng = np.random.default_rng(1)
    keys = np.concatenate(
        [np.arange(-300, 300), 2**62 + np.arange(300), [-(2**63), 2**63 - 1]]
    )
    return pd.DataFrame(
        {
            "key": rng.permutation(keys),
            "label": (rng.random(len(keys)) < 0.1).astype("int32"),
            "value": rng.integers(0, 6, len(keys)),
        }
    )


def collect_sorted_by_key(df):
    return df.toPandas().sort_values("key", ignore_index=True)


@pytest.mark.parametrize("partitions", [1, 50])
def test_running_totals_match_global_sort(spark, configure, rows, partitions):
    configure("spark.sql.shuffle.partitions", partitions)
    df = spark.createDataFrame(rows)
    result = collect_sorted_by_key(
        ordering.with_running_total(df, ["key"], F.col("value"), by=["label"])
    )
    values_by_label = result.groupby("label")["value"]
    assert len(result) == len(rows)
    assert list(result.total_before) == list(values_by_label.cumsum() - result.value)
    assert list(result.group_total) == list(values_by_label.transform("sum"))


def test_single_group_is_ranked_across_multiple_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked_df = ordering.with_row_position(spark.range(20_000), ["id"])
    partition_sizes = (
        ranked_df.groupBy(F.spark_partition_id()).agg(F.count("row_position")).collect()
    )
    assert max(count for _, count in partition_sizes) < 20_000 / 3


def test_lag_diff_crosses_partition_boundaries(spark, rows):
    result = collect_sorted_by_key(
        ordering.with_lag_diff(spark.createDataFrame(rows), "value", "key", "gap")
    )
    assert list(result.gap) == [0, *np.diff(result.value)]


@pytest.mark.parametrize("n_rows", [0, 1])
def test_ordering_handles_empty_and_single_row_inputs(spark, n_rows):
    df = spark.range(n_rows)
    assert ordering.with_lag_diff(df, "id", "id", "gap").collect() == [(0, 0)] * n_rows
    assert ordering.with_row_position(df, ["id"]).collect() == [(0, 0, 1)] * n_rows


def test_first_rank_counts_rows_before_first_match(spark):
    df, descending = spark.range(10), -F.col("id")
    assert ordering.first_rank_where(df, descending, F.col("id") < 4).collect() == [
        (3, 6)
    ]
    assert ordering.first_rank_where(df, descending, F.col("id") < 0).collect() == []


def test_holdout_depends_on_seed_but_not_partitioning(spark, rows):
    df = spark.createDataFrame(rows)
    baseline = collect_sorted_by_key(with_holdout(df, "key", seed=1))
    assert (baseline.subset == "valid").sum() == math.ceil(len(rows) / 4)
    assert baseline.equals(
        collect_sorted_by_key(with_holdout(df.repartition(3, "value"), "key", seed=1))
    )
    assert not baseline.equals(collect_sorted_by_key(with_holdout(df, "key", seed=2)))


def test_holdout_is_independent_of_label_product_and_time(spark, small_dir):
    payments = brute_force.joined(small_dir, "train")[["transaction_id", "product_cd"]]
    assignments = payments.merge(holdout_split(spark, small_dir).toPandas())
    is_validation = assignments.subset == "valid"
    assert is_validation.sum() == 1000
    for group_keys in (
        assignments.is_fraud,
        assignments.product_cd,
        assignments.index < 2000,
    ):
        for _, group in is_validation.groupby(group_keys):
            assert abs(group.mean() - 0.25) <= 2.2 / math.sqrt(len(group))


def test_shuffled_folds_are_stratified_by_class(spark, rows):
    result = collect_sorted_by_key(
        with_folds(spark.createDataFrame(rows), "key", "label", {"fold": 5}, seed=3)
    )
    fold_sizes = pd.crosstab(result.label, result.fold)
    assert list(fold_sizes.columns) == [0, 1, 2, 3, 4]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    assert not result[result.label == 0].fold.is_monotonic_increasing


def test_class_with_fewer_rows_than_folds_is_assigned_to_first_folds(spark):
    df = spark.range(9).selectExpr("id AS key", "int(id >= 7) AS label")
    result = collect_sorted_by_key(with_folds(df, "key", "label", {"fold": 5}))
    assert list(result.fold) == [0, 0, 1, 1, 2, 3, 4, 0, 1]
