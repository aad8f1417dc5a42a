"""Tests for the model queries with production hyperparameters on 4,000 labelled payments.

The encoded table, the hyperparameter search and fits on identical rows are cached across tests.
"""

from functools import cache

import numpy as np
import pytest

from riskloom.models import learners, training, validation
from riskloom.plans import scorer, train
from riskloom.queries import modelling, streams
from riskloom.sources.inputs import read_input
from riskloom.sources.outputs import read_table
from tests import brute_force

AUC_FLOOR = 0.6
SCORE_COLUMNS = "transaction_id bigint, probability double, prediction int"


@pytest.fixture(scope="module", autouse=True)
def stages(tmp_path_factory):
    """Cache results across queries and yield the working directory for their pipeline stages."""
    stages_dir = str(tmp_path_factory.mktemp("stages"))
    cached_results = {}
    original_scratch_location = modelling.scratch_location

    def memoize(func):
        def wrapper(params, df, seed):
            key = (repr(params), df.count(), str(df.schema["features"].metadata), seed)
            if key not in cached_results:
                cached_results[key] = func(params, df, seed)
            return cached_results[key]

        return wrapper

    def get_scratch_location(spark, purpose):
        return (
            stages_dir
            if purpose == "stages"
            else original_scratch_location(spark, purpose)
        )

    with pytest.MonkeyPatch.context() as patch:
        for name in ("_encoded_train", "_holdout"):
            patch.setattr(modelling, name, cache(getattr(modelling, name)))
        patch.setattr(modelling, "scratch_location", get_scratch_location)
        patch.setattr(train, "fit", memoize(training.fit))
        patch.setattr(scorer, "fit", train.fit)
        patch.setattr(train, "search", memoize(validation.search))
        patch.setattr(validation, "search", train.search)
        yield stages_dir


@pytest.fixture
def run(spark, small_dir):
    def run_query(query, expected_schema):
        result_df = query(spark, small_dir)
        assert (
            ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes)
            == expected_schema
        )
        return result_df.toPandas()

    return run_query


@pytest.mark.parametrize(
    "name, depths, most_leaves",
    [
        ("random_forest", range(15, 31), None),
        ("boosted_trees_shallow", [3], 8),
        ("boosted_trees_deep", [6], 64),
        ("boosted_trees_leaf_limited", [4], 31),
    ],
)
def test_base_learners(spark, small_dir, run, name, depths, most_leaves):
    schema = SCORE_COLUMNS.replace("bigint,", "bigint, is_fraud int, subset string,")
    scores = run(getattr(modelling, name), schema)
    valid_scores = scores[scores.subset == "valid"]
    assert (scores.transaction_id.nunique(), len(valid_scores)) == (4000, 1000)
    assert scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    assert brute_force.auc(valid_scores.is_fraud, valid_scores.probability) > 0.7
    trees = modelling._holdout(spark, small_dir).fit(learners.BASE_LEARNERS[name]).trees
    assert len(trees) == 100 and max(tree.depth for tree in trees) in depths
    if most_leaves:
        assert (
            most_leaves / 2
            < max(tree.numNodes + 1 for tree in trees) / 2
            <= most_leaves
        )


def test_leaf_limited_boosting_has_at_least_twenty_training_rows_per_leaf(
    spark, small_dir
):
    holdout = modelling._holdout(spark, small_dir)
    model = holdout.fit(learners.LEAF_LIMITED_BOOSTING).copy().setLeafCol("leaves")
    leaves = np.array(
        [row.leaves for row in model.transform(holdout.fit_rows).collect()]
    )
    assert (
        min(np.unique(leaf_ids, return_counts=True)[1].min() for leaf_ids in leaves.T)
        >= 20
    )


def test_compare_models(run):
    fold_fields = "auc_fold_0 double, auc_fold_1 double, auc_fold_2 double"
    schema = f"model_name string, n_rows bigint, {fold_fields}, mean_auc double, model_rank int"
    ranking = run(modelling.compare_models, schema).sort_values("model_rank")
    assert set(ranking.model_name) == set(learners.BASE_LEARNERS) and set(
        ranking.n_rows
    ) == {4000}
    assert (
        ranking.mean_auc.is_monotonic_decreasing and ranking.mean_auc.min() >= AUC_FLOOR
    )


def test_cross_validate(run):
    count_fields = "tp bigint, fp bigint, fn bigint, tn bigint"
    schema = f"fold string, n_fit bigint, {count_fields}, accuracy double, f1 double, auc double"
    report = run(modelling.cross_validate, schema).set_index("fold")
    assert sorted(report.index) == [*"01234", "mean"]
    assert (
        report.loc["mean", "tp":"tn"].sum() == 3000 and report.auc["mean"] >= AUC_FLOOR
    )


def test_holdout_report(spark, small_dir):
    report = modelling.holdout_report(spark, small_dir).toPandas()
    by_subset = report.pivot(index="model_name", columns="subset")
    assert by_subset.n_rows.to_numpy().tolist() == [[3000, 1000]] * 2
    assert (
        by_subset.auc.fit > by_subset.auc.valid
    ).all() and report.auc.min() >= AUC_FLOOR


def test_feature_importance(run):
    schema = "importance_rank int, feature_name string, importance double"
    ranking = run(modelling.feature_importance, schema).sort_values("importance_rank")
    assert (
        list(ranking.importance_rank) == list(range(1, 16))
        and ranking.feature_name.is_unique
    )
    assert (
        ranking.importance.is_monotonic_decreasing and 0 < ranking.importance.sum() <= 1
    )


def test_loss_curve(run):
    schema = (
        "round_no int, n_fit bigint, n_valid bigint, fit_loss double, valid_loss double"
    )
    curve = run(modelling.loss_curve, schema).set_index("round_no")
    assert sorted(curve.index) == list(range(1, 101))
    assert curve.fit_loss[100] < min(curve.fit_loss[1], curve.valid_loss[100])


def test_area_under_threshold_curve_matches_auc(spark, small_dir):
    curve = modelling.threshold_curve(spark, small_dir).orderBy("point_no").toPandas()
    scores = (
        modelling.boosted_trees_deep(spark, small_dir)
        .where("subset = 'valid'")
        .toPandas()
    )
    assert list(curve.threshold) == sorted(set(scores.probability), reverse=True)
    area = np.trapezoid([0, *curve.recall_score], [0, *curve.false_positive_rate])
    assert area == pytest.approx(brute_force.auc(scores.is_fraud, scores.probability))
    assert set(curve.n_valid) == {1000}


def test_saved_model_and_restarted_stages_score_every_test_payment(run):
    saved_model_scores = run(modelling.score_with_saved_model, SCORE_COLUMNS)
    staged_scores = run(
        modelling.raw_to_scores, "transaction_id bigint, probability double"
    )
    assert sorted(saved_model_scores.transaction_id) == sorted(
        set(staged_scores.transaction_id)
    )
    for scores in (saved_model_scores, staged_scores):
        assert len(scores) == 2400 and 0.005 < scores.probability.mean() < 0.15


def test_stream_score(spark, small_dir, run):
    score_fields = SCORE_COLUMNS.replace("bigint,", "bigint, transaction_amt double,")
    scores = run(streams.stream_score, f"delivery_id bigint, {score_fields}")
    deliveries = (
        read_input(spark, small_dir, "transaction_feed")
        .select("delivery_id")
        .toPandas()
    )
    assert sorted(scores.delivery_id) == sorted(set(deliveries.delivery_id))
    assert scores.probability.between(0, 1).all()


def test_random_search_and_tuning_gain_report_best_candidate(spark, small_dir, run):
    results = (
        modelling.random_search(spark, small_dir).orderBy("candidate_no").toPandas()
    )
    param_names = list(validation.SEARCH_GRID)
    assert len(results[param_names].drop_duplicates()) == 20 and set(results.n_fit) == {
        3000
    }
    assert list(results.index[results.is_best]) == [results.mean_auc.idxmax()]
    schema = "model_name string, section string, item_no int, item string, value double"
    gain = run(modelling.tuning_gain, schema).sort_values("item_no")
    params = gain[gain.section == "setting"].groupby("model_name").value.agg(list)
    assert params.tuned == list(results[results.is_best][param_names].iloc[0])
    assert params.untuned == [100, 6, 0.3, 1, 1]
    assert len(gain) == 52 and gain[gain["item"] == "auc"].value.min() >= AUC_FLOOR


def test_tune_train_and_score(spark, run, stages):
    base_fields = (
        "split_name string, transaction_id bigint, is_fraud int, subset string"
    )
    scores = run(modelling.tune_train_and_score, f"{base_fields}, probability double")
    assert dict(scores.subset.value_counts()) == {
        "fit": 3000,
        "test": 2400,
        "valid": 1000,
    }
    valid_scores = scores[scores.subset == "valid"]
    assert brute_force.auc(valid_scores.is_fraud, valid_scores.probability) >= AUC_FLOOR
    row_counts = {
        "search": 20,
        "cross_validation": 6,
        "holdout_classes": 10,
        "top_features": 15,
    }
    reports_dir = f"{stages}/tuned/reports"
    assert {
        name: read_table(spark, reports_dir, name).count() for name in row_counts
    } == row_counts
