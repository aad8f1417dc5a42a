"""Queries that train, compare, tune and apply fraud models, each starting from the input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import diagnostics, learners, validation
from riskloom.models.learners import (
    DEEP_BOOSTING,
    DEFAULT_SEED,
    BoostingParams,
    Learner,
)
from riskloom.models.training import AssembleFeatures, feature_names
from riskloom.operators import metrics
from riskloom.operators.metrics import CLASS_SCORES, CONFUSION_CELLS
from riskloom.operators.sampling import SUBSET, VALID
from riskloom.plans import scorer, train
from riskloom.plans.backtest import backtest
from riskloom.plans.train import Holdout
from riskloom.plans.workflow import run_stages
from riskloom.queries.features import SAMPLE_DOMAINS
from riskloom.schema import KEY, LABEL, SPLIT
from riskloom.sources.csv_tables import read_scores
from riskloom.sources.inputs import read_payments
from riskloom.sources.scratch import materialize_vectors, scratch_location

# Hyperparameters from the search grid, used by the holdout report unless a search result is passed.
TUNED_BOOSTING = BoostingParams(
    n_rounds=200, max_depth=3, learning_rate=0.2, row_share=0.8, feature_share=0.6
)

_run_stages = partial(run_stages, commercial_domains=SAMPLE_DOMAINS)


def _encoded_train(spark: SparkSession, data_dir: str) -> DataFrame:
    _, encoded_df = scorer.fit_payment_steps(
        read_payments(spark, data_dir), SAMPLE_DOMAINS
    )
    return encoded_df


def _holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return Holdout.of(_encoded_train(spark, data_dir))


def _holdout_scores(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    holdout = _holdout(spark, data_dir)
    return holdout.scores(holdout.fit(learner))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score training and holdout payments with a random forest."""
    return _holdout_scores(spark, data_dir, learners.RANDOM_FOREST)


def boosted_trees_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score training and holdout payments with boosted trees of depth 3."""
    return _holdout_scores(spark, data_dir, learners.SHALLOW_BOOSTING)


def boosted_trees_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score training and holdout payments with the untuned model (boosted trees of depth 6)."""
    return _holdout_scores(spark, data_dir, DEEP_BOOSTING)


def boosted_trees_leaf_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score training and holdout payments with boosted trees limited to fewer, larger leaves."""
    return _holdout_scores(spark, data_dir, learners.LEAF_LIMITED_BOOSTING)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four base learners by cross-validated AUC on the same three folds."""
    encoded_df = _encoded_train(spark, data_dir)
    train_df = materialize_vectors(
        AssembleFeatures(feature_names(encoded_df)).transform(encoded_df)
    )
    return validation.compare_learners(learners.BASE_LEARNERS, train_df, DEFAULT_SEED)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the untuned model's 5-fold accuracy, F1 and AUC, excluding the holdout set."""
    train_df = _holdout(spark, data_dir).fit_rows
    return validation.cross_validate(DEEP_BOOSTING, train_df, DEFAULT_SEED)


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 3-fold AUC for 20 random boosting configurations, excluding the holdout set."""
    candidates = validation.draw_candidates(DEFAULT_SEED)
    results_df, _ = validation.search(
        candidates, _holdout(spark, data_dir).fit_rows, DEFAULT_SEED
    )
    return results_df


def holdout_report(
    spark: SparkSession, data_dir: str, tuned: BoostingParams = TUNED_BOOSTING
) -> DataFrame:
    """Evaluate the untuned and tuned models on the training and holdout sets."""
    reports = train.compare_on_holdout(
        _holdout(spark, data_dir),
        {"untuned": DEEP_BOOSTING, "tuned": tuned},
        scratch_location(spark, "holdout"),
    )
    metric_columns = [
        "n_rows",
        *CONFUSION_CELLS,
        *CLASS_SCORES,
        "hard_label_auc",
        "auc",
    ]
    return reports["metrics"].select("model_name", SUBSET, *metric_columns)


def tuning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare parameters, 5-fold and holdout metrics and top features before and after tuning."""
    output_path = scratch_location(spark, "gain")
    return train.report_tuning_gain(_holdout(spark, data_dir), output_path)["gain"]


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untuned model's true and false positives on the holdout set at each threshold."""
    holdout_df = boosted_trees_deep(spark, data_dir).filter(F.col(SUBSET) == VALID)
    curve_df = metrics.threshold_curve(holdout_df, LABEL, "probability")
    return curve_df.withColumnRenamed("n_rows", "n_valid")


def backtest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each of the last three quarters of the train period, training only on earlier data."""
    output_path = scratch_location(spark, "backtest")
    return backtest(spark, data_dir, output_path, commercial_domains=SAMPLE_DOMAINS)[
        "scores"
    ]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untuned model's 15 most important features."""
    holdout = _holdout(spark, data_dir)
    return diagnostics.top_features(
        spark, holdout.fit(DEEP_BOOSTING), holdout.feature_names
    )


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the untuned model's training and holdout log loss after each boosting round."""
    holdout = _holdout(spark, data_dir)
    return diagnostics.loss_curve(
        holdout.fit(DEEP_BOOSTING), holdout.fit_rows, holdout.valid_rows
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scorer on train and save it, then reload it and score the test payments."""
    model_path = scratch_location(spark, "scorer")
    model = scorer.fit_scorer(
        read_payments(spark, data_dir), commercial_domains=SAMPLE_DOMAINS
    )
    scorer.save_scorer(spark, model, model_path)
    return scorer.score_payments(
        scorer.load_scorer(spark, model_path),
        read_payments(spark, data_dir, "test"),
        scratch_location(spark, "scores"),
    )


def raw_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through feature engineering, resume to completion and read the scores."""
    work_dir = scratch_location(spark, "stages")
    _run_stages(spark, data_dir, work_dir, stop_after="features")
    return read_scores(spark, _run_stages(spark, data_dir, work_dir))


def tune_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages with hyperparameter tuning and return every payment's score."""
    work_dir = scratch_location(spark, "stages")
    encoded_path = _run_stages(spark, data_dir, work_dir, stop_after="encoded")
    scores_df = train.tune_train_and_score(
        spark, encoded_path, f"{work_dir}/tuned"
    ).stacked()
    return scores_df.select(
        SPLIT, KEY, LABEL, F.coalesce(SUBSET, SPLIT).alias(SUBSET), "probability"
    )
