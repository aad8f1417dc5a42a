"""Test single-task histogram boosting against MLlib, and its use in Spark cross-validation."""

import tracemalloc
from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest

from riskloom.models import validation
from riskloom.models.histogram_trees import BinnedRows, boost, compute_cut_points
from riskloom.models.learners import BoostingParams
from riskloom.models.training import AssembleFeatures, fit, score
from riskloom.operators.sampling import with_folds

FEATURE_NAMES = list("abcde")


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(0, [30, 20, 9, 2, 1], (900, 5)), columns=FEATURE_NAMES
    )
    fraud_prob = (pdf.a / 30) ** 3 * (pdf.b > 6) + 0.1 * pdf.d
    return pdf.assign(
        transaction_id=range(900), is_fraud=(rng.random(900) < fraud_prob) * 1
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    return (
        AssembleFeatures(FEATURE_NAMES).transform(spark.createDataFrame(table)).cache()
    )


def fit_trees(table, params, seed=1):
    cut_points = [
        compute_cut_points(table[name].to_numpy(), params.max_bins)
        for name in FEATURE_NAMES
    ]
    bins = np.column_stack(
        [
            np.searchsorted(edges, table[name])
            for name, edges in zip(FEATURE_NAMES, cut_points)
        ]
    )
    return boost(bins, cut_points, table.is_fraud.to_numpy(), asdict(params), seed)


@pytest.mark.parametrize(
    "learner",
    [
        BoostingParams(8, 3),
        BoostingParams(4, 6, 0.1, min_leaf_rows=20),
        BoostingParams(3, 1),
    ],
)
def test_scores_match_mllib(table, rows, learner):
    expected_df = score(fit(learner, rows, 1), rows, ["transaction_id"]).sort(
        "transaction_id"
    )
    actual = fit_trees(table, learner).probabilities(table[FEATURE_NAMES].to_numpy())
    np.testing.assert_allclose(actual, expected_df.toPandas().probability, atol=1e-9)


def test_cut_points_use_all_bins_for_skewed_values():
    values = np.append(np.zeros(9_000), np.arange(1, 1_001))
    cut_points = compute_cut_points(values, 11)
    assert (
        np.bincount(np.searchsorted(cut_points, values)).tolist()
        == [9_000] + [100] * 10
    )
    assert compute_cut_points(np.array([3, 1, 1]), 32).tolist() == [2]
    assert not len(compute_cut_points(np.array([]), 32))


def test_row_and_feature_subsampling_is_deterministic_per_seed(table):
    full_params = BoostingParams(30, 1, 0.01)
    sampled_params = BoostingParams(30, 1, 0.01, row_share=0.5, feature_share=0.4)
    model, same_seed_model, other_seed_model = (
        fit_trees(table, sampled_params, seed) for seed in (1, 1, 2)
    )
    assert (
        model.value.tolist()
        == same_seed_model.value.tolist()
        != other_seed_model.value.tolist()
    )
    full_model = fit_trees(table, full_params)
    assert set(full_model.feature[full_model.roots]) < set(model.feature[model.roots])


def test_each_fold_is_scored_by_model_trained_on_other_folds(table, rows):
    param_grid = [BoostingParams(3, 2, max_bins=8), BoostingParams(5, 4, row_share=0.7)]
    folds_df = with_folds(rows, "transaction_id", "is_fraud", {"fold": 3}, seed=1)
    table = table.merge(folds_df.select("transaction_id", "fold").toPandas())
    actual = validation.out_of_fold_scores(
        param_grid, rows.repartition(4), 3, seed=1
    ).toPandas()
    assert len(actual) == 2 * len(table)
    for (learner_no, fold), scores in actual.groupby(["learner_no", "fold"]):
        model = fit_trees(table[table.fold != fold], param_grid[learner_no])
        expected = model.probabilities(
            table[table.fold == fold][FEATURE_NAMES].to_numpy()
        )
        np.testing.assert_allclose(np.sort(scores.probability), np.sort(expected))


def test_all_rows_are_scored_when_training_rows_are_capped(rows, configure):
    configure(validation.FOLD_FIT_ROWS_SETTING, 1)
    scores = validation.out_of_fold_scores(
        [BoostingParams(2, 2)], rows, 3, seed=1
    ).toPandas()
    assert len(scores) == 900
    assert sorted(scores.groupby("fold").probability.max() == 0.5) == [
        False,
        False,
        True,
    ]


def test_boost_counts_all_rows_with_bounded_peak_memory():
    bins = np.random.default_rng(0).integers(0, 8, (9_000, 100), np.uint16)
    cut_points = [np.arange(7) + 0.5] * 100
    labels = (bins[:, 99] > 4) & (bins[:, 0] > 0)
    tracemalloc.start()
    try:
        stump = boost(bins, cut_points, labels, asdict(BoostingParams(1, 1)), seed=1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (stump.feature[0], stump.threshold[0]) == (99, 4.5)
    assert stump.value[1:] == pytest.approx(
        [-1, 2 * labels[bins[:, 99] > 4].mean() - 1]
    )
    assert peak_bytes < 4 * bins.nbytes


def test_vectorized_scoring_matches_per_row_traversal(table):
    trees = fit_trees(table, BoostingParams(4, 7))
    features = table[FEATURE_NAMES].to_numpy()[:100]

    def get_leaf_value(row, node):
        while trees.left[node] != node:
            node = trees.left[node] + (row[trees.feature[node]] > trees.threshold[node])
        return trees.value[node]

    margins = np.array(
        [sum(get_leaf_value(row, root) for root in trees.roots) for row in features]
    )
    assert trees.depth() == 7
    np.testing.assert_allclose(
        trees.probabilities(features), 1 / (1 + np.exp(-2 * margins))
    )


@pytest.mark.parametrize("n_counted", [0, 300, 2_000, 6_000])
def test_bundled_histograms_match_per_feature_histograms(n_counted):
    rng = np.random.default_rng(0)
    bins_per_feature = [32, 32, 1, *[2] * 10, 2_000, 5, 7]
    columns = np.array([rng.integers(0, n_bins, 6_000) for n_bins in bins_per_feature])
    targets = rng.normal(size=6_000)
    row_indices = np.sort(rng.permutation(6_000)[:n_counted])
    binned = BinnedRows.of(columns, bins_per_feature)
    expected = [
        np.bincount(bins[row_indices], None, n_bins)
        + 1j * np.bincount(bins[row_indices], targets[row_indices], n_bins)
        for bins, n_bins in zip(columns, bins_per_feature)
    ]
    assert len(binned.codes) == 4
    np.testing.assert_allclose(
        binned.histogram(row_indices, targets), np.concatenate(expected)
    )
    assert (
        binned.split(row_indices, 1, 32 + 9)[0].tolist()
        == row_indices[columns[1, row_indices] <= 9].tolist()
    )
