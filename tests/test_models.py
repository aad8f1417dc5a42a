"""Tests for training, validation and hyperparameter search on data with a known signal."""

import weakref
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.models import training, validation
from riskloom.models.learners import BoostingParams, ForestParams
from riskloom.models.training import fit, score
from riskloom.operators.sampling import sample_rows
from riskloom.plans.train import (
    Holdout,
    compare_on_holdout,
    read_best_settings,
    report_baselines,
    tune_train_and_score,
)
from riskloom.queries import modelling
from riskloom.sources.outputs import read_table, write_splits
from riskloom.sources.scratch import shared_folder
from riskloom.splits import Splits
from tests import brute_force

FAST_LEARNER = BoostingParams(n_rounds=3, max_depth=3)
STUMP_LEARNER = BoostingParams(n_rounds=1, max_depth=1)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic rows labelled as fraud when ``a`` and ``b`` are high, with slight noise."""
    features_df = spark.range(1201).selectExpr(
        "id AS transaction_id",
        "pmod(hash(id, 1), 100) AS a",
        "pmod(hash(id, 2), 100) / 100 AS b",
        "nullif(pmod(hash(id, 3), 7), 0) AS gappy",
        "false AS `never.set`",
    )
    is_fraud = F.expr("a > 60 AND b > 0.6 OR transaction_id % 199 = 0")
    return features_df.withColumn("is_fraud", is_fraud.cast("int"))


@pytest.fixture(scope="module")
def holdout(planted):
    return Holdout.of(planted)


@pytest.fixture(scope="module")
def model(holdout):
    return holdout.fit(FAST_LEARNER)


def test_scores_are_independent_of_validation_labels_and_partitioning(holdout):
    params = BoostingParams(n_rounds=3, max_depth=3, row_share=0.6, feature_share=0.6)
    flipped_label = F.expr("if(subset = 'valid', 1 - is_fraud, is_fraud)")
    modified = holdout._replace(
        rows=holdout.rows.withColumn("is_fraud", flipped_label).repartition(5)
    )
    original_scores, modified_scores = (
        sorted(dataset.scores(dataset.fit(params)).drop("is_fraud").collect())
        for dataset in (holdout, modified)
    )
    assert original_scores == modified_scores


@pytest.mark.parametrize("learner", [STUMP_LEARNER, ForestParams(n_trees=2)])
def test_model_trained_without_positive_labels_predicts_no_fraud(holdout, learner):
    non_fraud_df = holdout.rows.where("is_fraud = 0")
    scores_df = score(fit(learner, non_fraud_df, seed=1), holdout.rows, [])
    assert scores_df.agg(F.max("prediction"), F.count("probability")).first() == (
        0,
        1201,
    )


def test_cross_validation_metrics_match_out_of_fold_scores(holdout):
    scores = validation.out_of_fold_scores(
        [FAST_LEARNER], holdout.fit_rows, 5, seed=1
    ).toPandas()
    report = (
        validation.cross_validate(FAST_LEARNER, holdout.fit_rows, seed=1)
        .toPandas()
        .set_index("fold")
    )
    for fold, rows in scores.groupby("fold"):
        fold_metrics = report.loc[str(fold)]
        assert fold_metrics.auc == pytest.approx(
            brute_force.auc(rows.is_fraud, rows.probability)
        )
        assert fold_metrics.accuracy == pytest.approx(
            (rows.is_fraud == rows.prediction).mean()
        )
    overall_metrics = report.loc["mean"]
    assert overall_metrics.auc == pytest.approx(report.auc.drop("mean").mean())
    assert (
        overall_metrics[["tp", "fp", "fn", "tn"]].sum() == overall_metrics.n_fit == 900
    )


def test_decision_stump_ranks_last_among_baselines(spark, planted, tmp_path):
    learners = {
        "stump": STUMP_LEARNER,
        "boosting": FAST_LEARNER,
        "forest": ForestParams(n_trees=5, max_depth=6),
    }
    input_dir = str(tmp_path / "encoded")
    output_dir = str(tmp_path / "baselines")
    write_splits(Splits(planted, planted.drop("is_fraud")), input_dir)
    reports = report_baselines(
        spark, input_dir, output_dir, learners, FAST_LEARNER, seed=1
    )
    assert reports["loss_curve"].count() == 3
    best, _, worst = reports["ranking"].orderBy("model_rank").collect()
    assert (worst.model_name, worst.model_rank, worst.n_rows) == ("stump", 3, 1201)
    assert best.mean_auc == round(np.mean(best[2:5]), 4) > 0.9


def test_candidates_are_unique_reproducible_and_within_search_grid():
    candidates = validation.draw_candidates(seed=1)
    assert (
        candidates
        == validation.draw_candidates(seed=1)
        != validation.draw_candidates(seed=2)
    )
    assert len(set(candidates)) == 20
    for name, values in validation.SEARCH_GRID.items():
        assert all(
            getattr(params, name) in values
            for params in [*candidates, modelling.TUNED_BOOSTING]
        )


def test_forest_trains_on_max_fit_rows_and_scores_all_rows(holdout):
    sample_df = sample_rows(holdout.fit_rows, "transaction_id", 50, seed=1)
    assert sample_df.count() == 50
    forest = fit(
        ForestParams(n_trees=3, max_fit_rows=50),
        holdout.fit_rows.repartition(3),
        seed=1,
    )
    scores = sorted(holdout.scores(forest).collect())
    assert scores == sorted(
        holdout.scores(fit(ForestParams(n_trees=3), sample_df, seed=1)).collect()
    )
    assert len(scores) == 1201


def test_holdout_comparison_computes_metrics_per_model(holdout, tmp_path):
    reports = compare_on_holdout(
        holdout, {"stump": STUMP_LEARNER, "deeper": FAST_LEARNER}, str(tmp_path)
    )
    aucs = (
        reports["metrics"].toPandas().set_index(["model_name", "subset"]).hard_label_auc
    )
    assert aucs["deeper", "valid"] > 0.9 > aucs["stump", "valid"]
    assert "max_depth=1" in dict(reports["settings"].collect())["stump"]
    assert reports["classes"].count() == 20


def test_tuning_selects_best_candidate_and_publishes_reports(spark, planted, tmp_path):
    input_dir = str(tmp_path / "encoded")
    output_dir = str(tmp_path / "tuned")
    write_splits(Splits(planted, planted.drop("is_fraud")), input_dir)
    scores = tune_train_and_score(
        spark, input_dir, output_dir, [STUMP_LEARNER, FAST_LEARNER, FAST_LEARNER]
    )
    search_df = read_table(spark, f"{output_dir}/reports", "search").orderBy(
        "candidate_no"
    )
    assert search_df.select("n_fit", "max_depth", "is_best").collect() == [
        (900, 1, False),
        (900, 3, True),
        (900, 3, False),
    ]
    assert read_best_settings(spark, output_dir) == FAST_LEARNER
    row_counts = {
        "cross_validation": 6,
        "holdout_metrics": 2,
        "holdout_classes": 10,
        "top_features": 4,
    }
    assert {
        name: read_table(spark, f"{output_dir}/reports", name).count()
        for name in row_counts
    } == row_counts
    test_scores = scores.test.join(planted, "transaction_id").toPandas()
    assert len(test_scores) == scores.train.count() == 1201
    assert brute_force.auc(test_scores.is_fraud, test_scores.probability) > 0.9
    headers = {
        path.read_text().partition("\n")[0] for path in tmp_path.glob("tuned/**/*.csv")
    }
    assert headers == {"TransactionID,isFraud"}


def test_random_search_reports_fold_aucs_per_candidate(spark, holdout, monkeypatch):
    monkeypatch.setattr(modelling, "_holdout", lambda spark, data_dir: holdout)
    monkeypatch.setattr(
        validation, "draw_candidates", lambda seed: [FAST_LEARNER, STUMP_LEARNER]
    )
    best, other = (
        modelling.random_search(spark, "unused").orderBy("candidate_no").collect()
    )
    assert best[:7] == (1, 900, 3, 3, 0.3, 1.0, 1.0)
    assert best.mean_auc == pytest.approx(np.mean(best[7:10]))
    assert (best.is_best, other.is_best) == (True, False)


def test_out_of_fold_scoring_keeps_one_forest_in_memory_at_a_time(holdout, monkeypatch):
    live_models, live_model_counts = [], []

    def fit_and_track(learner, df, seed):
        live_models.append(learner)
        live_model_counts.append(len(live_models))
        forest = fit(learner, df, seed)
        weakref.finalize(forest, live_models.pop)
        return forest

    monkeypatch.setattr(validation, "fit", fit_and_track)
    scores_df = validation.out_of_fold_scores(
        [ForestParams(2, 2)], holdout.rows, 3, seed=1
    )
    assert (live_model_counts, scores_df.count()) == ([1, 1, 1], 1201)


def test_training_partitions_are_capped_by_cores_and_preserve_rows(
    spark, holdout, configure
):
    configure(training.ROWS_PER_TASK_SETTING, 2)
    max_partitions = max(spark.sparkContext.defaultParallelism, 12)
    assert (
        training.prepare_training_set(holdout.rows).rdd.getNumPartitions()
        == max_partitions
    )
    configure(training.MAX_TASKS_SETTING, 6)
    train_df = training.prepare_training_set(holdout.rows, core_share=0.5)
    assert (train_df.rdd.getNumPartitions(), train_df.count()) == (3, 1201)


def test_training_rows_are_stored_in_single_precision_without_loss(spark):
    feature_cols = [f"x{i}" for i in range(80)]
    exprs = (f"hash(id, {i}) / 7 AS {name}" for i, name in enumerate(feature_cols))
    df = spark.range(500).selectExpr(
        "id AS transaction_id", "int(id % 2) AS is_fraud", *exprs
    )
    features_df = training.AssembleFeatures(feature_cols).transform(df)
    checkpoint_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_files = set(checkpoint_dir.glob("rdd-*/part-*"))
    train_df = training.prepare_training_set(features_df)
    n_bytes = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.glob("rdd-*/part-*")) - existing_files
    )
    assert 0 < n_bytes < 6 * 500 * len(feature_cols)
    assert (
        train_df.collect()
        == features_df.sort("transaction_id").select("is_fraud", "features").collect()
    )


def test_holdout_is_stored_with_zstd_compression(holdout):
    footers = [
        pq.read_metadata(path.removeprefix("file://"))
        for path in holdout.rows.inputFiles()
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert sum(footer.num_rows for footer in footers) == 1201
