"""Test gradient boosting over blocks of binned rows against MLlib's implementation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import functions as F

from riskloom.models import block_boosting, training
from riskloom.models.learners import BoostingParams
from riskloom.models.training import AssembleFeatures, fit, score

FEATURE_NAMES = list("abcde")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(0, [30, 20, 9, 2, 1], (9_000, 5)), columns=FEATURE_NAMES
    )
    fraud_prob = (pdf.a / 30) ** 3 * (pdf.b > 6) + 0.1 * pdf.d
    pdf = pdf.assign(
        transaction_id=range(9_000), is_fraud=(rng.random(9_000) < fraud_prob) * 1
    )
    return (
        AssembleFeatures(FEATURE_NAMES)
        .transform(spark.createDataFrame(pdf))
        .coalesce(2)
        .cache()
    )


@pytest.fixture
def in_blocks(configure, monkeypatch):
    """Wrap ``fit`` to force the large-table code path, with multiple tasks and blocks per task."""

    def fit_in_blocks(params, df, rows_per_task=3_000, chunks_per_block=2):
        configure(training.BLOCK_ROWS_SETTING, 1)
        monkeypatch.setattr(GBTClassifier, "fit", None)
        monkeypatch.setattr(block_boosting, "_MIN_ROWS_PER_TASK", rows_per_task)
        monkeypatch.setattr(block_boosting, "_PIECES_PER_BLOCK", chunks_per_block)
        monkeypatch.setattr(block_boosting, "_ROUNDS_PER_CHECKPOINT", 2)
        monkeypatch.setattr(block_boosting, "_MAX_COLLECTED_HISTOGRAMS", 20)
        return fit(params, df, seed=1)

    return fit_in_blocks


def probabilities(model, df):
    scores = score(model, df, ["transaction_id"]).toPandas()
    return scores.sort_values("transaction_id").probability.tolist()


def test_subsampled_trees_are_independent_of_partitioning(rows, in_blocks):
    params = BoostingParams(3, 3, 0.2, row_share=0.8, feature_share=0.6)
    multi_task_model = in_blocks(params, rows)
    single_task_model = in_blocks(params, rows.repartition(3), 9_000, 99)
    assert probabilities(multi_task_model, rows) == probabilities(
        single_task_model, rows
    )


def test_saved_model_records_separate_subsample_per_round(
    spark, rows, in_blocks, tmp_path
):
    model = in_blocks(BoostingParams(3, 1, row_share=0.6), rows)
    model_dir = str(tmp_path / "model")
    model.save(model_dir)
    roots_df = spark.read.parquet(f"{model_dir}/data").where("nodeData.id = 0")
    sample_sizes = {row.nodeData.rawCount for row in roots_df.collect()}
    assert sorted(sample_sizes) == pytest.approx([5_400] * 3, abs=200)
    assert probabilities(GBTClassificationModel.load(model_dir), rows) == probabilities(
        model, rows
    )


def test_fit_raises_on_null_label(rows, in_blocks):
    null_label_df = rows.withColumn(
        "is_fraud", F.expr("if(transaction_id = 7, NULL, is_fraud)")
    )
    with pytest.raises(Exception, match="is_fraud must be 0 or 1"):
        in_blocks(BoostingParams(1, 1), null_label_df)


def test_deep_tree_scores_match_mllib(rows, in_blocks):
    mllib_model = fit(BoostingParams(3, 6), rows, seed=1)
    block_model = in_blocks(BoostingParams(3, 6), rows)
    assert probabilities(block_model, rows) == pytest.approx(
        probabilities(mllib_model, rows), abs=1e-9
    )
    assert [tree.depth for tree in block_model.trees] == [6] * 3


def test_min_leaf_rows_is_enforced_across_blocks(rows, in_blocks):
    params = BoostingParams(2, 4, 0.1, min_leaf_rows=400)
    mllib_model = fit(params, rows, seed=1)
    block_model = in_blocks(params, rows)
    assert probabilities(block_model, rows) == pytest.approx(
        probabilities(mllib_model, rows), abs=1e-9
    )
    leaves = np.array(
        [
            row.leaves
            for row in block_model.setLeafCol("leaves").transform(rows).collect()
        ]
    )
    assert (
        min(np.unique(leaf_ids, return_counts=True)[1].min() for leaf_ids in leaves.T)
        >= 400
    )


def test_histogram_passes_prefer_executor_with_cached_block(
    spark, rows, in_blocks, monkeypatch
):
    compute_histograms = block_boosting._histograms
    preferred_locations = []
    storage_levels = []

    def spy_on_histograms(blocks, *args):
        histograms = compute_histograms(blocks, *args)
        jvm_rdd = blocks._jrdd.rdd()
        preferred_locations.append(
            spark.sparkContext._jsc.sc().getPreferredLocs(jvm_rdd, 0).mkString()
        )
        storage_levels.append(jvm_rdd.dependencies().head().rdd().getStorageLevel())
        return histograms

    monkeypatch.setattr(block_boosting, "_histograms", spy_on_histograms)
    in_blocks(BoostingParams(4, 2), rows)
    assert [location.startswith("executor_") for location in preferred_locations] == [
        True
    ] * 8
    assert all(level.deserialized() and level.useDisk() for level in storage_levels)
