"""Tests for group features and encoders: skewed keys, unseen categories and persistence."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskloom.operators import lookups
from riskloom.operators.columns import create_literal_table
from riskloom.operators.encoding import Frequencies, OneHot
from riskloom.operators.group_features import (
    FirstSeenCodes,
    GroupFeature,
    GroupStatistics,
)
from riskloom.sources import inputs
from riskloom.sources.inputs import Payments
from tests.compare import assert_same_rows

GROUPS = [GroupFeature(["card"], "n", "mean"), GroupFeature(["card", "mail"], "n_pair")]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one card accounts for half of the rows."""
    return spark.range(6000).selectExpr(
        "id",
        "if(id % 2 = 0, -1, id % 701) AS card",
        "string(id % 3) AS mail",
        "id / 8 AS amount",
    )


def payments(spark, *cards):
    rows = [(i, card, 10.0 * (i + 1)) for i, card in enumerate(cards)]
    return create_literal_table(spark, rows, "id bigint, card string, amount double")


def test_salted_lookup_matches_broadcast_lookup(configure, skewed):
    statistics = GroupStatistics.fit(skewed, GROUPS, "amount", "id")
    broadcast_result = statistics.transform(skewed).toArrow()
    configure(lookups.BROADCAST_BYTES_SETTING, 0)
    configure(lookups.ROWS_PER_SALT_SETTING, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    salted_df = statistics.transform(skewed)
    assert "_salt" in salted_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(salted_df.toArrow(), broadcast_result)


def test_salting_distributes_hot_key_across_partitions(configure, skewed):
    configure(lookups.ROWS_PER_SALT_SETTING, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    counts_df = skewed.groupBy("card").count()
    hot_keys_df = lookups.frequent_keys(skewed, ["card"])
    joined_df = lookups.salted_left_join(skewed, counts_df, ["card"], "id", hot_keys_df)
    partition_sizes = dict(
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("count")).collect()
    )
    assert hot_keys_df.count() == 1
    assert sum(partition_sizes.values()) == 6000
    assert max(partition_sizes.values()) < 6000 / 4


def test_reloaded_pipeline_uses_defaults_for_unseen_and_null_keys(spark, tmp_path):
    train_df = payments(spark, "b", "a", "b", None)
    test_df = payments(spark, "a", "b", "B", None)
    steps = [
        GroupStatistics.fit(train_df, GROUPS[:1], "amount", "id"),
        FirstSeenCodes.fit(train_df, ["card"], "id"),
        Frequencies.fit(train_df, ["card"], "id"),
    ]
    PipelineModel(steps).save(str(tmp_path / "steps"))
    result_df = (
        PipelineModel.load(str(tmp_path / "steps")).transform(test_df).orderBy("id")
    )
    assert result_df.select("n", "mean", "card_code", "card_freq").collect() == [
        (1, 20.0, 1, 0.25),
        (2, 20.0, 0, 0.5),
        (0, 25.0, -1, 0.0),
        (0, 25.0, -1, None),
    ]


def test_one_hot_categories_differing_by_case_round_trip_through_parquet(
    spark, tmp_path
):
    one_hot = OneHot.fit(payments(spark, "-9999", "Visa", "visa", "v2.0 `x`"))
    encoded_df = one_hot.transform(
        payments(spark, "visa", "Visa", "VISA", "-9999", None)
    )
    encoded_df.write.parquet(str(tmp_path / "table"))
    stored_df = (
        spark.read.parquet(str(tmp_path / "table")).orderBy("id").drop("id", "amount")
    )
    assert stored_df.columns == ["card_Visa", "card_v2.0 `x`", "card_visa__2"]
    assert (
        stored_df.collect()
        == [(False, False, True), (True, False, False)] + [(False,) * 3] * 3
    )


def test_one_hot_skips_columns_with_more_than_twenty_categories(spark):
    df = spark.range(100).selectExpr(
        "string(id % 20) AS few", "string(id % 21) AS many"
    )
    one_hot = OneHot.fit(df, drop_first=False)
    assert (one_hot.columns, len(one_hot.dummies)) == (["few"], 20)


def test_encoders_are_noop_without_string_columns(spark):
    df = spark.range(3)
    encoded_df = Frequencies.fit(df, [], "id").transform(OneHot.fit(df).transform(df))
    assert encoded_df.collect() == df.collect()


def test_broadcast_joins_run_after_salted_joins(configure, skewed):
    statistics = GroupStatistics.fit(skewed, GROUPS, "amount", "id")
    broadcast_result = statistics.transform(skewed).toArrow()
    configure(lookups.BROADCAST_BYTES_SETTING, statistics.sizes[0])
    mixed_df = statistics.transform(skewed)
    plan = mixed_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    last_join, *earlier_joins = (line for line in plan if "Join LeftOuter" in line)
    assert "_salt" not in last_join and "_salt" in earlier_joins[0]
    assert mixed_df.columns == broadcast_result.column_names
    assert_same_rows(mixed_df.toArrow(), broadcast_result)


def test_large_identity_table_is_not_broadcast_after_column_pruning(spark, tmp_path):
    keys_df = spark.range(100_000).toDF("transaction_id")
    identity_df = keys_df.filter("transaction_id % 2 = 0").selectExpr(
        "*",
        "sha2(string(transaction_id), 256) AS session",
        "transaction_id % 5 AS device",
    )
    identity_df.write.parquet(str(tmp_path / "identity"))
    joined_df = Payments(
        keys_df, spark.read.parquet(str(tmp_path / "identity"))
    ).joined()
    devices_df = joined_df.select("transaction_id", "device")
    assert "Broadcast" not in devices_df._jdf.queryExecution().executedPlan().toString()
    assert devices_df.agg(F.count("*"), F.count("device")).first() == (100_000, 50_000)


def test_sort_merge_join_is_used_only_when_identity_exceeds_hash_join_limit(
    spark, monkeypatch
):
    keys_df = spark.range(600).toDF("transaction_id")
    wide_df = keys_df.selectExpr(
        "*", "transaction_id / 8 AS amount", "transaction_id % 7 AS card"
    )
    identity_df = keys_df.selectExpr(
        "nullif(transaction_id DIV 2, 9) AS transaction_id", "1 AS device"
    )
    monkeypatch.setattr(inputs, "_MAX_BROADCAST_BYTES", 0)
    hash_join_df = Payments(wide_df, identity_df).joined()
    assert "Sort" not in hash_join_df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(inputs, "_MAX_HASHED_BYTES", 0)
    sort_merge_df = Payments(wide_df, identity_df).joined()
    assert (
        "SortMergeJoin" in sort_merge_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(hash_join_df.toArrow(), sort_merge_df.toArrow())


def test_lookups_on_wide_rows_use_whole_stage_codegen_and_preserve_values(
    skewed, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    dtypes = ["double", "bigint", "boolean", "string"] * 30
    exprs = (
        f"{dtype}(nullif((id + {i}) % 7, 3)) AS `x.{i}`"
        for i, dtype in enumerate(dtypes)
    )
    wide_df = skewed.filter("id < 60").selectExpr("*", *exprs).localCheckpoint()
    encoded_df = Frequencies.fit(wide_df, ["card", "mail"], "id").transform(wide_df)
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count(") BroadcastHashJoin") == plan.count("BroadcastHashJoin") == 2
    actual_df = encoded_df.drop("card_freq", "mail_freq")
    expected_df = wide_df.drop("card", "mail")
    assert actual_df.dtypes == expected_df.dtypes
    assert actual_df.sort("id").collect() == expected_df.sort("id").collect()
