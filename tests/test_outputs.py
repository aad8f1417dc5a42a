"""Tests for output publishing, scratch storage, input validation and upserts."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.errors import DataQualityError, SchemaError
from riskloom.operators.checks import (
    check_same_row_count,
    check_unique_key,
    enforce_schema,
)
from riskloom.operators.columns import DropColumns, create_literal_table
from riskloom.operators.missing import check_no_nulls
from riskloom.operators.outliers import check_within_fences
from riskloom.plans.merge import merge_feed
from riskloom.sources import outputs, scratch

FEED_SCHEMA = (
    "delivery_id bigint, received_dt bigint, transaction_id bigint, note string"
)


def test_rerun_overwrites_output_only_on_success(spark, tmp_path):
    output_dir = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("kept")
    for n_rows in (3, 2):
        outputs.write_tables({"table": spark.range(n_rows)}, output_dir)
    with pytest.raises(DataQualityError, match="has 5 rows, expected 1"):
        outputs.write_tables(
            {"table": spark.range(5)},
            output_dir,
            lambda name, written_df: check_same_row_count(
                spark.range(1), written_df, name
            ),
        )
    assert outputs.read_table(spark, output_dir, "table").count() == 2
    assert unrelated_file.exists()


def test_unpublished_output_cannot_be_read(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "v000001"))
    with pytest.raises(FileNotFoundError):
        outputs.read_table(spark, str(tmp_path))


def test_scratch_location_is_under_checkpoint_dir(spark):
    scratch_dir = scratch.scratch_location(spark, "trial").removeprefix("file:")
    assert Path(scratch_dir).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_validation_checks_raise_descriptive_errors(spark):
    df = spark.range(3).selectExpr("id % 2 AS key", "nullif(id, 0) AS gappy")
    with pytest.raises(DataQualityError, match="2 row.* key = 0"):
        check_unique_key({"payments": df}, "key")
    with pytest.raises(DataQualityError, match="gappy = None"):
        check_unique_key({"payments": df}, "gappy")
    with pytest.raises(DataQualityError, match="nulls in .'gappy'"):
        check_no_nulls("payments", df)
    with pytest.raises(DataQualityError, match="outliers in .'gappy'"):
        check_within_fences("payments", df, {"key": [0, 1], "gappy": [0, 1]})
    with pytest.raises(
        SchemaError, match="key is bigint, expected int; gappy is unexpected"
    ):
        enforce_schema(df, StructType.fromDDL("key int"), "payments")
    with pytest.raises(SchemaError, match="absent"):
        DropColumns(["absent"]).transform(df)


def test_merge_keeps_latest_delivery_for_out_of_order_and_replayed_feeds(
    spark, tmp_path
):
    initial_df = create_literal_table(
        spark, [(1, "one"), (2, "two")], "transaction_id bigint, note string"
    )
    newer_df = create_literal_table(
        spark, [(20, 0, 2, None), (21, 0, 3, "new"), (21, 0, 3, "new")], FEED_SCHEMA
    )
    older_df = create_literal_table(
        spark, [(10, 9, 2, "stale"), (11, 9, 3, "stale"), (12, 9, 4, "x")], FEED_SCHEMA
    )
    correction_df = create_literal_table(spark, [(30, 9, 4, "four")], FEED_SCHEMA)
    for feed_df in (newer_df, older_df, correction_df, newer_df):
        merged_df = merge_feed(initial_df, feed_df, str(tmp_path))
    assert sorted(merged_df.collect()) == [
        (1, "one", None, "kept"),
        (2, None, 20, "updated"),
        (3, "new", 21, "inserted"),
        (4, "four", 30, "inserted"),
    ]
    with pytest.raises(SchemaError, match="note is int"):
        merge_feed(initial_df, newer_df.withColumn("note", F.lit(1)), str(tmp_path))
    assert outputs.read_table(spark, str(tmp_path)).count() == 4
