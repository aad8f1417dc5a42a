"""Tests for reports against hand-computed values and NumPy results on the edge-case dataset."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import encoding, levels, missing
from riskloom.operators.columns import create_literal_table
from riskloom.operators.distributions import kernel_density
from riskloom.operators.drift import column_drift
from riskloom.plans.profile import DISTRIBUTION_PERCENTS
from riskloom.queries import profiling, reduction, risk
from riskloom.sources.outputs import read_table
from riskloom.splits import Splits
from tests import brute_force
from tests.compare import assert_same_rows


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def prepared(awkward_dir):
    tables = {
        split: brute_force.prepared(awkward_dir, split) for split in ("train", "test")
    }
    drop_cols = ["transaction_id", "is_fraud"]
    return {
        split: pdf.drop(columns=drop_cols, errors="ignore")
        for split, pdf in tables.items()
    }


@pytest.fixture(scope="module")
def train(spark):
    rows = [(0, 1.0, "a"), (0, 3.0, "a"), (0, None, "b"), (1, None, None)]
    return create_literal_table(spark, rows, "is_fraud int, x double, t string")


@pytest.fixture(scope="module")
def later(spark):
    return create_literal_table(spark, [(2.0, "a"), (3.0, "c")], "x double, t string")


def test_category_exactly_at_threshold_is_not_rare(spark):
    values = ["common"] * 395 + ["at the cut"] * 2 + ["x", "y", "z"] + [None] * 50
    counts_df = levels.level_counts(
        create_literal_table(spark, list(zip(values)), "t string"), ["t"]
    )
    assert collect_sorted_rows(levels.rare_levels(counts_df, [1, 50])) == [
        ("t", 1, 5, 0, 0.0, False),
        ("t", 50, 5, 3, 0.6, True),
    ]


def test_class_mean_is_null_when_all_values_are_null(train):
    means_df = levels.means_by_class(train, ["x"], "is_fraud")
    assert collect_sorted_rows(means_df) == [("x", 0, 2, 2.0), ("x", 1, 0, None)]


def test_fraud_rates_for_null_and_non_null_values(train):
    report_df = missing.missing_vs_label(
        missing.missing_counts(train, by=["is_fraud"]), "is_fraud"
    )
    assert collect_sorted_rows(report_df.drop("over_90")) == [
        ("t", 0, 3, 0.0),
        ("t", 1, 1, 1.0),
        ("x", 0, 2, 0.0),
        ("x", 1, 2, 0.5),
    ]


def test_reports_category_and_column_differences_between_splits(train, later):
    assert collect_sorted_rows(levels.compare_levels(train, later, ["t"])) == [
        ("t", "a", 2, 1, 50.0, 50.0),
        ("t", "b", 1, 0, 25.0, 0.0),
        ("t", "c", 0, 1, 0.0, 50.0),
    ]
    assert collect_sorted_rows(encoding.schema_difference(train, later)) == [
        ("column", "is_fraud", "", "train"),
        ("level", "t", "b", "train"),
        ("level", "t", "c", "test"),
    ]


def test_kernel_density_of_two_values(train):
    curve = (
        kernel_density(train, "x", ["is_fraud"], n_points=3)
        .orderBy("point_no")
        .collect()
    )
    bandwidth = math.sqrt(2) * 2**-0.2
    assert [row.grid_value for row in curve] == pytest.approx(
        [1 - 3 * bandwidth, 2, 3 + 3 * bandwidth]
    )
    midpoint_density = math.exp(-0.5 / bandwidth**2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    assert (curve[1].bandwidth, curve[1].density) == pytest.approx(
        (bandwidth, midpoint_density)
    )


def test_drift_handles_large_integers_and_all_null_columns(spark):
    schema = "big bigint, empty double, t string"
    train_df = create_literal_table(
        spark, [(2**60, None, "a"), (2**60 + 2, None, "b")], schema
    )
    test_df = create_literal_table(
        spark, [(2**60 + 1, 1.0, "A"), (2**60 + 3, None, "b ")], schema
    )
    counts = Splits(train_df, test_df).map(
        lambda df: levels.level_counts(df, df.columns)
    )
    assert collect_sorted_rows(column_drift(counts.stacked())) == [
        ("big", "cumulative_gap", 0.0, 0.0, 0.5, 2),
        ("empty", "cumulative_gap", 100.0, 50.0, None, 3),
        ("t", "level_gap", 0.0, 0.0, 1.0, 1),
    ]


def test_feature_drift_matches_pandas(spark, awkward_dir, prepared):
    expected_rows = []
    for name in prepared["train"]:
        columns = [pdf[name] for pdf in prepared.values()]
        train_freq, test_freq = (
            column.value_counts(normalize=True) for column in columns
        )
        diffs = train_freq.sub(test_freq, fill_value=0).sort_index()
        is_string = columns[0].dtype == object
        distance = diffs.abs().sum() / 2 if is_string else diffs.cumsum().abs().max()
        metric = "level_gap" if is_string else "cumulative_gap"
        null_pcts = [100 * column.isna().mean() for column in columns]
        expected_rows.append(
            (name, metric, *null_pcts, distance if max(null_pcts) < 100 else None)
        )
    actual_df = profiling.feature_drift(spark, awkward_dir)
    expected_rows.sort(
        key=lambda row: (1 if row[4] is None else -round(row[4], 9), row[0])
    )
    ranked_rows = [(*row, rank) for rank, row in enumerate(expected_rows, 1)]
    assert_same_rows(
        actual_df.toArrow(), pd.DataFrame(ranked_rows, columns=actual_df.columns)
    )


def bin_counts(values, n_bins):
    low, high = values.min(), values.max()
    low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
    bin_indices = np.floor((values - low) / ((high - low) / n_bins) + 1e-10).clip(
        upper=n_bins - 1
    )
    return np.bincount(bin_indices.astype(int), minlength=n_bins).tolist()


def test_distribution_report(spark, awkward_dir, prepared, tmp_path, monkeypatch):
    monkeypatch.setattr(
        profiling, "scratch_location", lambda spark, purpose: str(tmp_path)
    )
    expected_rows = []
    quantiles = [0, *(percent / 100 for percent in DISTRIBUTION_PERCENTS), 1]
    for split, pdf in prepared.items():
        for name, column in pdf.select_dtypes("number").items():
            values = column.dropna().astype(float)
            summary = (
                len(values),
                values.mean(),
                values.std(),
                *values.quantile(quantiles),
            )
            expected_rows.append((split, name, *summary, *bin_counts(values, 20)))
    actual_df = profiling.distribution_report(spark, awkward_dir)
    assert_same_rows(
        actual_df.toArrow(), pd.DataFrame(expected_rows, columns=actual_df.columns)
    )
    (ratio_summary,) = read_table(
        spark, f"{tmp_path}/report", "rare_ratio_summary"
    ).collect()
    assert (
        2 * ratio_summary.n_values
        == profiling.rare_level_report(spark, awkward_dir).count()
    )


def test_rare_ratio_histogram(spark, awkward_dir):
    ratios = []
    for _, column in brute_force.joined(awkward_dir, "train").items():
        counts = column.value_counts()
        if 0 < len(counts) <= (20 if column.dtype == object else 9):
            ratios.append(
                round(10 * (200 * counts < counts.sum()).sum() / len(counts)) / 10
            )
    bins_df = (
        profiling.rare_ratio_histogram(spark, awkward_dir)
        .where("cut_bp = 50")
        .sort("bin_no")
    )
    assert [row.n_columns for row in bins_df.collect()] == bin_counts(
        pd.Series(ratios), 10
    )


def test_region_histogram_density_integrates_to_one(spark, awkward_dir, prepared):
    bins = risk.region_histogram_by_class(spark, awkward_dir).sort("bin_no").toPandas()
    areas = (
        (bins.density * (bins.bin_high - bins.bin_low)).groupby(bins.group_name).sum()
    )
    assert list(areas) == pytest.approx([1, 1, 1])
    regions = prepared["test"].addr1.dropna()
    assert list(bins[bins.group_name == "test"].n_rows) == bin_counts(regions, 50)


def test_identity_summary(spark, awkward_dir):
    actual_df = profiling.describe_identity(spark, awkward_dir)
    numeric_pdf = pd.read_parquet(
        f"{awkward_dir}/train_identity.parquet"
    ).select_dtypes("number")
    stddevs = (numeric_pdf.astype(float) - numeric_pdf.min()).std()
    expected = numeric_pdf.describe().T.assign(std=stddevs).reset_index()
    assert_same_rows(actual_df.toArrow(), expected.set_axis(actual_df.columns, axis=1))


def test_retained_variance_matches_selected_principal_components(spark, awkward_dir):
    pdf = brute_force.prepared(awkward_dir, "train")
    pdf = pdf.drop(columns=brute_force.dropped_columns(pdf))
    pdf = brute_force.filled(brute_force.capped(pdf))
    standardized = brute_force.standardized(pdf, pdf)
    components = brute_force.principal_components(pdf, pdf)
    curve = reduction.retained_variance(spark, awkward_dir).toPandas()
    assert set(curve.n_columns) == {len(curve) / 2} == {standardized.shape[1]}
    explained_variance_ratio = (components**2).sum() / (standardized**2).sum()
    assert curve.kept.sum() == 32
    assert curve[curve.kept].cumulative_ratio.max() == pytest.approx(
        explained_variance_ratio
    )
