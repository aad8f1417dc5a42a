"""Incremental count and mean amount per card and email key, with support for corrections.

A streaming aggregate can only add, but a correction must retract the old amount from its old
groups. The stream's state therefore provides the latest version of each payment updated in a
batch, and a narrow history table provides the previous one. The old version yields a negative
delta and the new one a positive delta, and the statistics are the sum of those deltas.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.versions import get_latest_records
from riskloom.schema import AMOUNT, CARD_COLUMNS, DELIVERY, KEY, EMAIL_COLUMNS
from riskloom.streaming.levels import explode_levels
from riskloom.streaming.tables import LiveTable

KEY_COLUMNS = (*CARD_COLUMNS, *EMAIL_COLUMNS)

# A double has 53 significant bits, and its smallest positive value is 2 ** -1074.
_SIGNIFICANT_BITS = 53
_LEAST_EXPONENT = -1074


def _decompose_amount(amount: Column) -> list[Column]:
    """Decompose the amount exactly into ``units * 2 ** exponent``, with exponents in steps of 8.

    Units are summed as integers per exponent, so retracting any amount leaves no rounding error.
    """
    magnitude = 8 * F.floor(F.log2(F.abs(amount)) / 8)
    exponent = F.greatest(magnitude - _SIGNIFICANT_BITS, F.lit(_LEAST_EXPONENT))
    units = (amount / F.pow(2.0, exponent)).cast("long").cast("decimal(38, 0)")
    return [exponent.alias("exponent"), units.alias("units")]


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    totals = changes.groupBy("column_name", "level", "exponent").agg(
        F.sum("n_payments").alias("n_payments"), F.sum("units").alias("units")
    )
    return totals.filter((F.col("n_payments") != 0) | (F.col("units") != 0))


def _latest_payments(versions: DataFrame) -> DataFrame:
    return get_latest_records(versions, [KEY], DELIVERY)


def start_group_statistics(
    deliveries: DataFrame,
    location: str,
    keys: Sequence[str] = KEY_COLUMNS,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each batch's per-group deltas to the table at ``location``."""
    history = LiveTable(f"{location}/versions", _latest_payments)

    def get_previous_versions(batch_df: DataFrame, batch_id: int) -> DataFrame:
        # IDs increase over time, so a range filter lets the scan skip row groups of older payments.
        in_range = F.col(KEY).between(*batch_df.agg(F.min(KEY), F.max(KEY)).first())
        prior_versions = history.changes(batch_df.sparkSession, 0, batch_id).filter(
            in_range
        )
        return _latest_payments(prior_versions.join(batch_df, KEY, "left_semi"))

    def compute_group_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        history.write_batch(batch_df, batch_id)
        deltas = batch_df.withColumn("n_payments", F.lit(1))
        if batch_id:
            previous = get_previous_versions(batch_df, batch_id).withColumn(
                "n_payments", F.lit(-1)
            )
            deltas = deltas.unionByName(previous)
        amount = _decompose_amount(F.col("n_payments") * F.col(AMOUNT))
        return _aggregate_changes(
            deltas.select(explode_levels(deltas, keys), "n_payments", *amount)
        )

    versions = _latest_payments(deliveries.select(KEY, DELIVERY, AMOUNT, *keys))
    table = LiveTable(location, _aggregate_changes)
    return table.follow(versions, "update", compute_group_deltas, interval, cache=True)


def read_group_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Read the group statistics over the latest version of each payment.

    The columns are ``(key_column, level, transaction_count, transaction_mean)``.
    """
    count = F.sum("n_payments")
    total = F.sum(F.col("units").cast("double") * F.pow(2.0, "exponent"))
    return (
        LiveTable(location, _aggregate_changes)
        .read(spark)
        .groupBy(F.col("column_name").alias("key_column"), "level")
        .agg(
            count.alias("transaction_count"), (total / count).alias("transaction_mean")
        )
    )
