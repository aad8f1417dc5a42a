"""Tests for batch and streaming inference with saved scorers."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom.errors import SchemaError
from riskloom.models.learners import BoostingParams
from riskloom.operators import lookups
from riskloom.operators.versions import get_latest_records
from riskloom.plans import scorer as scoring
from riskloom.queries.features import SAMPLE_DOMAINS
from riskloom.sources.csv_tables import read_scores
from riskloom.sources.inputs import Payments, read_input, read_payments
from riskloom.sources.outputs import read_splits
from riskloom.sources.scratch import materialize_columnar, shared_folder
from riskloom.streaming.feeds import replay
from riskloom.streaming.scores import read_stream_scores, start_scoring
from riskloom.streaming.tables import LiveTable
from tests.compare import assert_same_rows
from tests.query_plans import operators_with_column


@pytest.fixture(scope="module")
def fitted(spark, awkward_dir):
    learner = BoostingParams(n_rounds=4)
    return scoring.fit_scorer(
        read_payments(spark, awkward_dir), learner, with_gap=False
    )


@pytest.fixture(scope="module")
def reloaded(spark, fitted, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("scorer"))
    scoring.save_scorer(spark, fitted, model_dir)
    return scoring.load_scorer(spark, model_dir)


def test_scorer_training_data_matches_staged_pipeline_output(
    spark, awkward_dir, stages_dir
):
    prepared_df = scoring.prepare_payments(read_payments(spark, awkward_dir))
    _, encoded_df = scoring.fit_encoding_steps(prepared_df, SAMPLE_DOMAINS)
    staged_df = read_splits(spark, f"{stages_dir}/encoded").train
    assert_same_rows(encoded_df.toArrow(), staged_df.toArrow())


def test_fit_payment_steps_shuffles_wide_rows_once_without_materializing_join(
    spark, awkward_dir, stages_dir, configure, monkeypatch
):
    materializations = []

    def record_and_materialize(df):
        materializations.append((df.columns, operators_with_column("c1:", df)))
        return materialize_columnar(df)

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(lookups.BROADCAST_BYTES_SETTING, 8000)
    monkeypatch.setattr(scoring, "materialize_columnar", record_and_materialize)
    _, encoded_df = scoring.fit_payment_steps(
        read_payments(spark, awkward_dir), SAMPLE_DOMAINS
    )
    assert not any("v1" in columns for columns, _ in materializations)
    assert sum(operators.count("Exchange") for _, operators in materializations) == 1
    staged_df = read_splits(spark, f"{stages_dir}/encoded").train
    assert encoded_df.dtypes == staged_df.dtypes
    assert_same_rows(encoded_df.toArrow(), staged_df.toArrow())


def test_scores_are_unaffected_by_model_reload_or_other_rows(
    spark, awkward_dir, fitted, reloaded, tmp_path
):
    payments = read_payments(spark, awkward_dir, "test")
    subset = payments._replace(
        transactions=payments.transactions.filter("product_cd <> 'W'")
    )
    all_scores = set(scoring.score_payments(fitted, payments, str(tmp_path)).collect())
    subset_scores = set(
        scoring.score_payments(reloaded, subset, str(tmp_path)).collect()
    )
    assert len({row.probability for row in subset_scores}) > 1
    assert subset_scores < all_scores
    assert set(read_scores(spark, str(tmp_path)).collect()) == {
        row[:2] for row in subset_scores
    }


def test_scoring_rejects_schema_mismatch(spark, awkward_dir, reloaded, tmp_path):
    payments = read_payments(spark, awkward_dir, "test")
    invalid_df = payments.transactions.drop("v7").withColumn(
        "card1", F.col("card1").cast("string")
    )
    with pytest.raises(SchemaError, match="card1 is string.*v7 is absent"):
        scoring.score_payments(
            reloaded, payments._replace(transactions=invalid_df), str(tmp_path)
        )


def test_stream_scoring_recovers_from_crash_cleans_up_scratch_and_matches_batch(
    spark, awkward_dir, reloaded, tmp_path, monkeypatch
):
    feeds = [
        read_input(spark, awkward_dir, f"{kind}_feed")
        for kind in ("transaction", "identity")
    ]
    stream = replay(feeds[0], str(tmp_path / "arrivals"), 3)
    output_dir = str(tmp_path / "scores")
    original_write_batch = LiveTable.write_batch
    resource_counts = []

    def write_and_crash_once(table, batch_df, batch_id):
        original_write_batch(table, batch_df, batch_id)
        scratch_paths = list(Path(shared_folder(spark).removeprefix("file:")).iterdir())
        resource_counts.append(
            (len(scratch_paths), spark.sparkContext._jsc.getPersistentRDDs().size())
        )
        if len(resource_counts) == 1:
            raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(LiveTable, "write_batch", write_and_crash_once)
    with pytest.raises(StreamingQueryException, match="stopped"):
        start_scoring(reloaded, stream, feeds[1], output_dir).awaitTermination()
    start_scoring(reloaded, stream, feeds[1], output_dir).awaitTermination()
    assert (
        len(resource_counts) == 4
        and resource_counts[1] >= resource_counts[2] >= resource_counts[3]
    )
    stream_scores_df = read_stream_scores(spark, output_dir)
    deliveries_df = (
        feeds[0].select("delivery_id", "transaction_id", "transaction_amt").distinct()
    )
    assert_same_rows(
        stream_scores_df.select(deliveries_df.columns).toArrow(),
        deliveries_df.toArrow(),
    )

    def deduplicate(feed_df):
        latest_df = get_latest_records(feed_df, ["transaction_id"], "delivery_id")
        return latest_df.drop("delivery_id", "received_dt")

    batch_scores_df = scoring.score_payments(
        reloaded, Payments(*map(deduplicate, feeds)), str(tmp_path / "file")
    )
    latest_scores_df = deduplicate(stream_scores_df).select(batch_scores_df.columns)
    assert_same_rows(latest_scores_df.toArrow(), batch_scores_df.toArrow(), tolerance=0)
