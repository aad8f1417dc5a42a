"""Incremental join of the payment and identity streams, which arrive independently.

Either side may arrive first, be corrected, or be days late. A stream-stream join would need a
watermark and would emit every pair of versions. Instead the two streams are unioned and aggregated
by payment, so the state holds only the latest version of each side.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.sql_text import quoted
from riskloom.operators.columns import exclude_columns
from riskloom.operators.versions import get_latest_records
from riskloom.plans.prepare import with_day_and_hour
from riskloom.schema import DELIVERY, KEY, RECEIVED
from riskloom.streaming.tables import LiveTable

IDENTITY_DELIVERY = "identity_delivery_id"

_BATCH = "batch_id"


def _joined_table(location: str) -> LiveTable:
    return LiveTable(location, lambda df: get_latest_records(df, [KEY], _BATCH))


def _pack_into_struct(feed: DataFrame, name: str) -> DataFrame:
    fields = ", ".join(map(quoted, exclude_columns(feed.columns, [KEY, RECEIVED])))
    return feed.selectExpr(KEY, f"struct({fields}) AS {name}")


def start_joining(
    transactions: DataFrame,
    identity: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each payment's joined row into the table at ``location`` when either side changes."""
    unioned = _pack_into_struct(transactions, "payment").unionByName(
        _pack_into_struct(
            identity.withColumnRenamed(DELIVERY, IDENTITY_DELIVERY), "identity"
        ),
        allowMissingColumns=True,
    )
    latest = unioned.groupBy(KEY).agg(
        F.max_by("payment", f"payment.{DELIVERY}").alias("payment"),
        F.max_by("identity", f"identity.{IDENTITY_DELIVERY}").alias("identity"),
    )

    def build_joined_rows(batch_df: DataFrame, batch_id: int) -> DataFrame:
        payments = batch_df.filter(F.col("payment").isNotNull())
        batch_id_col = F.lit(batch_id).cast("long").alias(_BATCH)
        return with_day_and_hour(
            payments.select(KEY, "payment.*", "identity.*", batch_id_col)
        )

    return _joined_table(location).follow(latest, "update", build_joined_rows, interval)


def read_joined(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest version of each payment with its latest identity version, if any."""
    return _joined_table(location).read(spark).drop(_BATCH)
