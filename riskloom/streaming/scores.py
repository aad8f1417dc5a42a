"""Streaming inference on incoming payments with a saved scorer."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.training import score
from riskloom.operators.versions import get_latest_records
from riskloom.plans.prepare import with_day_and_hour
from riskloom.plans.scorer import uses_previous_row
from riskloom.schema import AMOUNT, DELIVERY, KEY, RECEIVED
from riskloom.sources.scratch import materialize_columnar
from riskloom.streaming.feeds import deduplicate_deliveries
from riskloom.streaming.tables import LiveTable


def score_deliveries(
    scorer: PipelineModel, deliveries: DataFrame, identity: DataFrame
) -> DataFrame:
    """Score deduplicated deliveries. ``identity`` must have at most one row per payment.

    The scorer needs a unique key, but a payment can be delivered several times. The key is not a
    feature, so the delivery ID is used as the key during scoring.
    """
    scorer_input = with_day_and_hour(
        deliveries.join(identity, KEY, "left")
    ).withColumns(
        {
            "payment_id": F.col(KEY),
            "delivered_amount": F.col(AMOUNT),
            KEY: F.col(DELIVERY),
        }
    )
    scores = score(scorer, scorer_input, [DELIVERY, "payment_id", "delivered_amount"])
    return scores.withColumnsRenamed({"payment_id": KEY, "delivered_amount": AMOUNT})


def start_scoring(
    scorer: PipelineModel,
    deliveries: DataFrame,
    identity_feed: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a score for each new ``delivery_id`` to the table at ``location``.

    ``identity_feed`` is a static table; only its latest delivery for each payment is used.
    """
    if uses_previous_row(scorer):
        raise ValueError(
            "a stream has no previous row; fit the scorer with with_gap=False"
        )
    identity = get_latest_records(identity_feed, [KEY], DELIVERY).drop(
        DELIVERY, RECEIVED
    )
    identity = materialize_columnar(identity)

    def score_batch(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        # For a small batch, the semi-join filters the identity table before it is shuffled.
        batch_identity = identity.join(
            batch_df.select(KEY).distinct(), KEY, "left_semi"
        )
        return score_deliveries(scorer, batch_df, batch_identity)

    deduplicated = deduplicate_deliveries(deliveries)
    return LiveTable(location).follow(
        deduplicated, "append", score_batch, interval, cache=True
    )


def read_stream_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read the scores published so far.

    The columns are ``(delivery_id, transaction_id, transaction_amt, probability, prediction)``.
    """
    return LiveTable(location).read(spark)
