"""Streaming jobs run as backfills: each replays stored feeds and returns the final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.checks import enforce_schema
from riskloom.plans.scorer import fit_scorer, load_scorer, save_scorer
from riskloom.queries.features import SAMPLE_DOMAINS
from riskloom.schema import (
    AMOUNT,
    DELIVERY,
    DEVICE_COLUMNS,
    IDENTITY_FEED,
    KEY,
    TIME,
    TRANSACTION_FEED,
)
from riskloom.sources.inputs import read_input, read_payments, read_transactions
from riskloom.sources.scratch import scratch_location
from riskloom.streaming import joined, levels, scores, statistics
from riskloom.streaming.feeds import replay


def _read_feed(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return enforce_schema(read_input(spark, data_dir, name), schema, name)


def _replay_payments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    feed = _read_feed(spark, data_dir, "transaction_feed", TRANSACTION_FEED)
    return replay(
        feed.select(*columns) if columns else feed, scratch_location(spark, "arrivals")
    )


def stream_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment and identity feeds and return selected columns of the joined table."""
    location = scratch_location(spark, "joined")
    identity = _read_feed(spark, data_dir, "identity_feed", IDENTITY_FEED)
    joined.start_joining(
        _replay_payments(spark, data_dir),
        replay(identity, scratch_location(spark, "arrivals")),
        location,
    ).awaitTermination()
    columns = [
        TIME,
        AMOUNT,
        "card1",
        "p_emaildomain",
        "id_01",
        *DEVICE_COLUMNS,
        "day",
        "hour",
    ]
    joined_df = joined.read_joined(spark, location)
    return joined_df.select(KEY, DELIVERY, joined.IDENTITY_DELIVERY, *columns)


def stream_group_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment feed and return the count and mean amount per card and email key."""
    location = scratch_location(spark, "statistics")
    deliveries = _replay_payments(
        spark, data_dir, DELIVERY, KEY, AMOUNT, *statistics.KEY_COLUMNS
    )
    statistics.start_group_statistics(deliveries, location).awaitTermination()
    return statistics.read_group_statistics(spark, location)


def stream_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment feed and return daily level counts with their proportions in train."""
    location = scratch_location(spark, "levels")
    train = read_transactions(spark, data_dir)
    deliveries = _replay_payments(
        spark, data_dir, DELIVERY, TIME, *levels.MONITORED_COLUMNS
    )
    levels.start_level_counts(deliveries, train, location).awaitTermination()
    return levels.read_level_counts(spark, location)


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scorer on train, save and reload it, then score every delivery in the feed."""
    scorer_dir = scratch_location(spark, "scorer")
    location = scratch_location(spark, "scores")
    train = read_payments(spark, data_dir)
    save_scorer(
        spark,
        fit_scorer(train, commercial_domains=SAMPLE_DOMAINS, with_gap=False),
        scorer_dir,
    )
    scores.start_scoring(
        load_scorer(spark, scorer_dir),
        _replay_payments(spark, data_dir),
        _read_feed(spark, data_dir, "identity_feed", IDENTITY_FEED),
        location,
    ).awaitTermination()
    return scores.read_stream_scores(spark, location)
