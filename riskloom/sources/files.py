"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, so that equivalent paths compare equal."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    file_system, path = resolve(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
