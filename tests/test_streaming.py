"""Check that streaming results are independent of arrival order, batching and crash recovery."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom.operators.columns import create_literal_table
from riskloom.operators.versions import deduplicate_within_partitions
from riskloom.queries import streams_sql
from riskloom.schema import IDENTITY_FEED, TRANSACTION_FEED
from riskloom.sources import files
from riskloom.sources.inputs import read_transactions
from riskloom.streaming import joined, levels, statistics
from riskloom.streaming.feeds import read_feed
from riskloom.streaming.tables import LiveTable
from tests.compare import assert_same_rows, run_duckdb

JOBS = {
    "joined": (
        lambda txn_df, identity_df, train_df, path: joined.start_joining(
            txn_df, identity_df, path
        ),
        joined.read_joined,
        streams_sql.STREAM_PREPARE,
    ),
    "statistics": (
        lambda txn_df, identity_df, train_df, path: statistics.start_group_statistics(
            txn_df, path
        ),
        statistics.read_group_statistics,
        streams_sql.STREAM_GROUP_STATISTICS,
    ),
    "levels": (
        lambda txn_df, identity_df, train_df, path: levels.start_level_counts(
            txn_df, train_df, path
        ),
        levels.read_level_counts,
        streams_sql.STREAM_LEVEL_COUNTS,
    ),
}


def write_feed_batch(data_dir, landing_dir, part):
    """Write every other row of both feeds, plus duplicates, so corrections can be out of order."""
    for name in ("transaction_feed", "identity_feed"):
        feed = pq.read_table(f"{data_dir}/{name}.parquet")
        row_indices = [*range(part, feed.num_rows, 2), *range(10)]
        (landing_dir / name).mkdir(exist_ok=True)
        pq.write_table(
            feed.take(row_indices), landing_dir / name / f"part-{part}.parquet"
        )


@pytest.mark.parametrize("job", JOBS)
def test_batch_replay_after_crash_is_idempotent(
    spark, small_dir, tmp_path, monkeypatch, job
):
    start_job, read_output, sql = JOBS[job]
    location = str(tmp_path / "table")
    write_batch = LiveTable.write_batch

    def run_stream():
        txn_df = read_feed(spark, str(tmp_path / "transaction_feed"), TRANSACTION_FEED)
        identity_df = read_feed(spark, str(tmp_path / "identity_feed"), IDENTITY_FEED)
        start_job(
            txn_df, identity_df, read_transactions(spark, small_dir), location
        ).awaitTermination()

    def write_then_crash(table, df, batch_id):
        write_batch(table, df, batch_id)
        if table.location == location:
            raise RuntimeError("stopped before the commit")

    write_feed_batch(small_dir, tmp_path, 0)
    run_stream()
    write_feed_batch(small_dir, tmp_path, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(LiveTable, "write_batch", write_then_crash)
        run_stream()
    run_stream()
    expected = run_duckdb(sql, small_dir)
    assert_same_rows(
        read_output(spark, location).select(expected.column_names).toArrow(), expected
    )


def test_extreme_amounts_are_aggregated_and_retracted_without_precision_loss(
    spark, tmp_path
):
    schema = (
        "delivery_id long, transaction_id long, transaction_amt double, card4 string"
    )
    landing_dir = str(tmp_path / "arrivals")
    location = str(tmp_path / "table")

    def ingest_and_get_stats(*rows):
        create_literal_table(spark, rows, schema).write.mode("append").parquet(
            landing_dir
        )
        feed_df = read_feed(spark, landing_dir, schema)
        query = statistics.start_group_statistics(feed_df, location, ["card4"])
        query.awaitTermination()
        (state,) = query.lastProgress.stateOperators
        assert (
            state.operatorName == "stateStoreSave"
            and "rocksdbGetCount" in state.customMetrics
        )
        stats_df = statistics.read_group_statistics(spark, location)
        return {row.level: row[2:] for row in stats_df.collect()}

    tiny_amount = 1.23456789e-12
    first_batch = [
        (1, 1, tiny_amount, "a"),
        (5, 2, 1e24, "a"),
        (3, 3, 5e-324, "b"),
        (4, 4, -1.7e308, "c"),
    ]
    assert ingest_and_get_stats(*first_batch) == {
        "a": (2, 5e23),
        "b": (1, 5e-324),
        "c": (1, -1.7e308),
    }
    expected = {"a": (1, tiny_amount), "b": (1, 5e-324), "-9999": (2, 0.05)}
    assert (
        ingest_and_get_stats((6, 2, 0.1, None), (7, 4, 0.0, None), first_batch[0])
        == expected
    )
    assert (
        ingest_and_get_stats((2, 2, 9.0, "late")) == ingest_and_get_stats() == expected
    )


def test_compaction_limits_directories_read_and_listed(spark, tmp_path, monkeypatch):
    table = LiveTable(str(tmp_path), fan_in=3)
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    for batch_id in [*range(9), *range(8, 31)]:
        table.write_batch(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        if batch_id < 5:
            assert table.read(spark).count() == batch_id + 1
    spark.range(5).write.parquet(str(tmp_path / "batches" / f"{31:012d}" / "v000001"))
    listed_dirs, list_names = [], files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: listed_dirs.append(args[1]) or list_names(*args),
    )
    df = table.read(spark)
    assert sorted(row.id for row in df.collect()) == list(range(31))
    assert {int(path.split("/")[-3]) for path in df.inputFiles()} == {26, 29, 30}
    assert len(listed_dirs) < 16 and str(tmp_path / "batches") not in listed_dirs


def test_compacted_batches_are_stored_aggregated(spark, tmp_path):
    table = LiveTable(
        str(tmp_path), lambda df: df.agg(F.sum("id").alias("id")), fan_in=2
    )
    for batch_id in (0, 1, 1, 2):
        table.write_batch(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    assert table.read(spark).collect() == [(111,)]
    assert sorted(table.changes(spark, 0, 3).collect()) == [(11,), (100,)]


def test_hot_key_is_deduplicated_before_shuffle(spark):
    feed_df = spark.range(0, 9000, 1, 3).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id AS sequence"
    )
    deduplicated_df = deduplicate_within_partitions(feed_df, "key", "sequence")
    assert deduplicated_df.filter("key = -1").collect() == [
        (-1, 2997),
        (-1, 5997),
        (-1, 8997),
    ]
    assert deduplicated_df.filter("key = sequence").count() == 6000
