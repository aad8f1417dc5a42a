"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that goes when Python exits. On a
    cluster the setting is required, since no other folder is known to be shared.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        current = sc.getCheckpointDir() or ""
        if configured_dir and not current.startswith(
            f"{files.qualified(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current:
            folder = _local_folder(sc.master)
            sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()


def _local_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="riskloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_location(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it recursively on exit."""
    location = scratch_location(spark, "temporary")
    file_system, path = files.resolve(spark, location)
    try:
        yield location
    finally:
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame for reuse, preserving its partitions and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_columnar(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, so that downstream reads can prune columns."""
    location = scratch_location(df.sparkSession, "table")
    df.write.parquet(location, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_vectors(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with a feature vector column as zstd-compressed Parquet.

    All features share one Parquet column whose cardinality is too high for dictionary encoding,
    so it needs a strong compression codec.
    """
    return materialize_columnar(df, "zstd")
