"""Streaming file sources for feeds: directories where deliveries arrive as Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.versions import deduplicate_within_partitions
from riskloom.schema import DELIVERY

DEFAULT_FILES_PER_BATCH = 200

_MAX_ROWS_PER_FILE = 500_000


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream files from a directory. ``files_per_batch`` bounds the batch size after a backlog."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``delivery_id``.

    Deliveries can arrive arbitrarily late, so there is no watermark and state is never evicted.
    """
    return deduplicate_within_partitions(deliveries, DELIVERY, DELIVERY).dropDuplicates(
        [DELIVERY]
    )


def replay(feed: DataFrame, folder: str, n_batches: int = 3) -> DataFrame:
    """Replay a static feed as a stream, e.g. for a backfill, in ``n_batches`` (more if large).

    The rows are copied unchanged to files in ``folder``, which must not exist yet.
    """
    spark = feed.sparkSession
    rows_per_batch = max(1, math.ceil(feed.count() / n_batches))
    feed.write.option(
        "maxRecordsPerFile", min(rows_per_batch, _MAX_ROWS_PER_FILE)
    ).parquet(folder)
    n_files = len(spark.read.schema(feed.schema).parquet(folder).inputFiles())
    files_per_batch = min(math.ceil(n_files / n_batches), DEFAULT_FILES_PER_BATCH)
    return read_feed(spark, folder, feed.schema, files_per_batch)
