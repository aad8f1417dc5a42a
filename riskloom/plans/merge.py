"""Upsert a feed of new and corrected payments into the table of payments to score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.checks import enforce_schema
from riskloom.operators.versions import get_latest_records
from riskloom.schema import DELIVERY, KEY, RECEIVED
from riskloom.sources.outputs import find_version, read_table, write_table
from riskloom.sources.scratch import materialize_columnar

ACTION = "merge_action"
UNCHANGED = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def upsert(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Insert new payments and update those with a later delivery in the feed than in the target.

    The target stores each row's ``delivery_id``, so the merge is idempotent and feeds may arrive
    out of order. Changes are detected from keys alone; the wide target rows only go through an
    anti-join.
    """
    schema = StructType([field for field in target.schema if field.name != ACTION])
    feed = enforce_schema(feed.drop(RECEIVED), schema, "the feed")
    target_versions = target.select(
        KEY, F.col(DELIVERY).alias("known_delivery"), ACTION
    )
    is_newer = F.col("known_delivery").isNull() | (
        F.col(DELIVERY) > F.col("known_delivery")
    )
    action = F.when(F.col(ACTION).isin(UNCHANGED, UPDATED), UPDATED).otherwise(INSERTED)
    changed_keys = materialize_columnar(
        feed.groupBy(KEY)
        .agg(F.max(DELIVERY).alias(DELIVERY))
        .join(target_versions, KEY, "left")
        .filter(is_newer)
        .select(KEY, action.alias(ACTION))
    )
    changed_rows = get_latest_records(feed, [KEY], DELIVERY).join(changed_keys, KEY)
    return target.join(changed_keys, KEY, "left_anti").unionByName(changed_rows)


def merge_feed(initial: DataFrame, feed: DataFrame, location: str) -> DataFrame:
    """Merge a feed into the table at ``location``, initializing it from ``initial`` if needed.

    ``merge_action`` marks each row as unchanged, updated or inserted relative to ``initial``.
    """
    spark = feed.sparkSession
    if find_version(spark, location):
        target = read_table(spark, location)
    else:
        target = initial.withColumns(
            {DELIVERY: F.lit(None).cast("long"), ACTION: F.lit(UNCHANGED)}
        )
    return write_table(upsert(target, feed), location)
