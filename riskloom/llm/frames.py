"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.lookups import frequent_keys, salted_left_join
from riskloom.sources.scratch import materialize_columnar, temporary_location

IDENTITY_COLUMNS = ["doc_order", "doc_hash"]

_MAX_ID = 2**63 - 1
_REPEATS_PER_ARRAY = 4096
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, aliased to ``text``."""
    return text_or_empty().cast("binary").alias("text")


def identity(*extra_cols: Column) -> list[Column]:
    """Return two non-null columns that identify and order documents.

    Rows are the same document if they match on ``doc_id``, text and ``extra_cols``. Documents
    sort by ID with nulls last, and ties are broken by hash.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [
        order.alias("doc_order"),
        F.xxhash64("doc_id", text_or_empty(), *extra_cols).alias("doc_hash"),
    ]


def row_struct() -> Column:
    """Wrap all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def first_row_per_key(df: DataFrame, keys: Sequence[str], *order: Column) -> DataFrame:
    """Keep the first row per key. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order or keys))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def repeated(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its ``count_col`` value, adding a zero-based ``repeat_no`` index."""
    last_idx = F.col(count_col).cast("long") - 1
    chunk_start = F.col("_first")
    chunk_starts = F.sequence(F.lit(0), last_idx, F.lit(_REPEATS_PER_ARRAY))
    indices = F.sequence(
        chunk_start, F.least(chunk_start + _REPEATS_PER_ARRAY - 1, last_idx)
    )
    chunks_df = df.filter(last_idx >= 0).withColumn("_first", F.explode(chunk_starts))
    return chunks_df.withColumn("repeat_no", F.explode(indices)).drop(
        "_first", count_col
    )


def attach(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting skewed keys by ``salt_col``.

    ``df`` is read twice, so pass a table scan or a checkpointed DataFrame.
    """
    return salted_left_join(
        df, lookup_df, [join_key], salt_col, frequent_keys(df, [join_key])
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each action ends instead of waiting for garbage collection.

    Applies to writes, and to ``collect()`` on DataFrames created inside the block.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss."""
    with releasing_shuffles(df.sparkSession):
        return materialize_columnar(df)


@contextmanager
def stored_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a DataFrame to a temporary table that is deleted when the block exits.

    Call ``checkpoint_to_storage`` on any derived DataFrame that is needed afterwards.
    """
    spark = df.sparkSession
    with temporary_location(spark) as location:
        with releasing_shuffles(spark):
            df.write.parquet(location)
        yield spark.read.schema(df.schema).parquet(location)


def sample_per_class(df: DataFrame, label: str, n: int) -> DataFrame:
    """Sample up to ``n`` distinct rows per non-null label by hash, numbered by ``draw_no``.

    Each class is downsampled to about ``2 * n`` rows before the shuffle.
    """
    sample_key = F.pmod(F.xxhash64(*df.columns), F.lit(2**53)) / 2**53
    class_counts = df.groupBy(label).agg(F.count("*").alias("_class_rows"))
    sampled_df = df.join(checkpoint_to_storage(class_counts), label).filter(
        sample_key * F.col("_class_rows") < 2 * n
    )
    row_number = F.row_number().over(Window.partitionBy(label).orderBy(sample_key))
    ranked_df = (
        sampled_df.select(*df.columns).distinct().withColumn("draw_no", row_number)
    )
    return ranked_df.filter(F.col("draw_no") <= n)
