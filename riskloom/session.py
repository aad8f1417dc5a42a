"""Spark session setup and concurrent submission of independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Query plans over hundreds of columns are expensive to explain and compile. These settings let
# equivalent column batches share one generated class and keep classes cached across jobs. They do
# not affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("riskloom").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master)
    return builder.config(map=conf or {}).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run functions that submit Spark jobs in parallel, and return their results in order.

    This overlaps the short final stages of one job with the scans of another. If a function fails,
    those that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        results = {future: future.result() for future in as_completed(futures)}
        return [results[future] for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
