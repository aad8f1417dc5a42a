"""Drift monitoring: daily counts per categorical level, with each level's training set share."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import FractionalType

from riskloom.functions.numbers import SENTINEL_TEXT, plain_decimal
from riskloom.functions.time import elapsed_day
from riskloom.operators.columns import columns_of_type
from riskloom.operators.versions import get_latest_records
from riskloom.schema import DELIVERY, EMAIL_COLUMNS, PRODUCT, TIME
from riskloom.sources.scratch import materialize_columnar
from riskloom.streaming.feeds import deduplicate_deliveries
from riskloom.streaming.tables import LiveTable

MONITORED_COLUMNS = (PRODUCT, "card4", "card6", *EMAIL_COLUMNS)

_LEVEL = ["column_name", "level"]
_DAY_LEVEL = ["elapsed_day", *_LEVEL]


def explode_levels(df: DataFrame, columns: Sequence[str]) -> Column:
    """Unpivot ``columns`` into ``(column_name, level)`` rows, mapping null to the sentinel."""
    float_cols = columns_of_type(df, FractionalType, columns)

    def build_level_struct(name: str) -> Column:
        text = (
            plain_decimal(F.col(name))
            if name in float_cols
            else F.col(name).cast("string")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(text, F.lit(SENTINEL_TEXT)).alias("level"),
        )

    return F.inline(F.array(*map(build_level_struct, columns)))


def _level_counts_table(location: str) -> LiveTable:
    """Return the counts table. Counts only increase, so the highest per day and level is latest."""
    return LiveTable(
        location, lambda df: get_latest_records(df, _DAY_LEVEL, "n_deliveries")
    )


def start_level_counts(
    deliveries: DataFrame,
    train: DataFrame,
    location: str,
    columns: Sequence[str] = MONITORED_COLUMNS,
    interval: str | None = None,
) -> StreamingQuery:
    """Count deliveries per payment day and level, deduplicated by ``delivery_id``."""
    share = (F.count("*") / train.count()).alias("train_share")
    train_shares = materialize_columnar(
        train.select(explode_levels(train, columns)).groupBy(*_LEVEL).agg(share)
    )
    counts = (
        deduplicate_deliveries(deliveries.select(DELIVERY, TIME, *columns))
        .select(
            elapsed_day(F.col(TIME)).alias("elapsed_day"),
            explode_levels(deliveries, columns),
        )
        .groupBy(*_DAY_LEVEL)
        .agg(F.count("*").alias("n_deliveries"))
    )

    def with_train_share(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        return batch_df.join(train_shares, _LEVEL, "left").select(
            *batch_df.columns,
            F.coalesce("train_share", F.lit(0.0)).alias("train_share"),
            F.col("train_share").isNull().alias("unseen"),
        )

    return _level_counts_table(location).follow(
        counts, "update", with_train_share, interval
    )


def read_level_counts(spark: SparkSession, location: str) -> DataFrame:
    """Read the current ``(elapsed_day, column_name, level, n_deliveries, train_share, unseen)``."""
    return _level_counts_table(location).read(spark)
