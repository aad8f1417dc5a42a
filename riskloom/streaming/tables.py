"""A merge-on-read Parquet table that a streaming query updates incrementally."""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.outputs import current_version, find_version, write_table

# Deliveries can be arbitrarily late, so state never expires. RocksDB keeps it on disk, off-heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a started query retains them."""
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class LiveTable:
    """A table that stores each micro-batch under its ID and merges them on read with ``combine``.

    Writes are idempotent: a batch that is retried after a failure replaces its first attempt.
    With a ``fan_in`` of 8, every 8th batch is compacted with the previous 7, every 64th with the
    previous 63, and so on. The number of directories read and the number of times a row is
    rewritten both grow logarithmically with the batch count, and batches are never listed in full.
    """

    location: str
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    fan_in: int = 8

    def _batch(self, batch_id: int) -> str:
        return f"{self.location}/batches/{batch_id:012d}"

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by this batch's directory."""
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _n_batches(self, spark: SparkSession) -> int:
        def is_unpublished(batch_id: int) -> bool:
            return find_version(spark, self._batch(batch_id)) is None

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, upper_bound // 2, key=is_unpublished
        )

    def changes(self, spark: SparkSession, start: int, stop: int) -> DataFrame:
        """Read the stored rows of batches in ``[start, stop)`` without applying ``combine``."""
        folders = []
        while stop > start:
            folders.append(current_version(spark, self._batch(stop - 1)))
            stop -= self._span(stop - 1)
        if not folders:
            raise FileNotFoundError(f"no batch has been published at {self.location}")
        return spark.read.parquet(*folders)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last published batch."""
        return self.combine(self.changes(spark, 0, self._n_batches(spark)))

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Publish one batch, compacting it with previous batches when compaction is due."""
        if (span := self._span(batch_id)) > 1:
            previous_batches = self.changes(
                df.sparkSession, batch_id + 1 - span, batch_id
            )
            df = self.combine(previous_batches.unionByName(df))
        write_table(df, self._batch(batch_id))

    def follow(
        self,
        stream: DataFrame,
        output_mode: str,
        transform_batch: Callable[[DataFrame, int], DataFrame],
        interval: str | None = None,
        cache: bool = False,
    ) -> StreamingQuery:
        """Start or resume a query that writes ``transform_batch(df, batch_id)`` to the table.

        With a trigger ``interval`` such as ``"1 minute"`` the query runs until stopped; without
        one it processes the available data and terminates. Set ``cache`` if a batch is read twice.
        """

        def publish_batch(df: DataFrame, batch_id: int) -> None:
            try:
                self.write_batch(
                    transform_batch(df.persist() if cache else df, batch_id), batch_id
                )
            finally:
                df.unpersist()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _state_store_defaults(stream.sparkSession):
            return (
                stream.writeStream.outputMode(output_mode)
                .option("checkpointLocation", f"{self.location}/checkpoint")
                .trigger(**trigger)
                .foreachBatch(publish_batch)
                .start()
            )
