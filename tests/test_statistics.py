"""Test percentiles, sketches, outlier capping, correlations and PCA against NumPy."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.operators import (
    components,
    correlation,
    levels,
    missing,
    outliers,
    sketches,
)
from riskloom.operators.columns import create_literal_table
from riskloom.operators.distributions import histograms, kernel_density
from riskloom.operators.summaries import describe, number_counts
from riskloom.queries import cleaning, profiling, profiling_sql, reduction
from tests import brute_force
from tests.compare import assert_same_rows, run_duckdb


def to_spark(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


def pairwise_correlations(pdf):
    rows = []
    for (a, x), (b, y) in combinations(zip(pdf, pdf.to_numpy(float).T), 2):
        valid_mask = ~np.isnan(x + y)
        x, y = x[valid_mask], y[valid_mask]
        has_variance = valid_mask.any() and np.ptp(x) > 0 and np.ptp(y) > 0
        rows.append(
            (
                a,
                b,
                len(x),
                np.corrcoef(x - x[0], y - y[0])[0, 1] if has_variance else None,
            )
        )
    return pd.DataFrame(rows, columns=["column_a", "column_b", "n_rows", "correlation"])


def assert_within_rank_error(estimate, values, percentile):
    sorted_values = np.sort(values.dropna().to_numpy(float))
    quantile = percentile / 100
    min_rank = max(math.floor((quantile - 0.001) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + 0.001) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_describe_handles_constant_single_value_empty_and_offset_columns(spark):
    df = spark.range(7).selectExpr(
        "0.1D AS constant",
        "if(id = 0, 5, NULL) AS single",
        "if(id = 0, double('nan'), NULL) AS empty",
        "1e12 + id AS offset",
    )
    summary_df = describe(number_counts(df), [50]).drop("min_value", "max_value")
    assert {name: stats for name, *stats in summary_df.collect()} == {
        "constant": [7, 0.1, 0.0, 0.1],
        "single": [1, 5.0, None, 5.0],
        "empty": [0, None, None, None],
        "offset": [7, 1e12 + 3, pytest.approx(np.std(range(7), ddof=1)), 1e12 + 3],
    }


def test_column_roles_change_at_cardinality_thresholds(spark):
    df = spark.range(100).selectExpr(
        "id % 9 AS n9",
        "id % 10 AS n10",
        "string(id % 20) AS t20",
        "string(id % 21) AS t21",
    )
    expected = ["numeric_categorical", "numeric", "categorical", "high_cardinality"]
    exact_roles_df = levels.column_roles(levels.level_counts(df, df.columns))
    for roles_df in (exact_roles_df, sketches.estimate_roles(df, df.columns)):
        actual = dict(roles_df.select("column_name", "role").collect())
        assert [actual[name] for name in df.columns] == expected


def test_exactly_85_percent_missing_is_not_sparse(spark):
    df = spark.range(20).selectExpr(
        "if(id < 3, 1, NULL) AS kept", "if(id < 2, 1, NULL) AS gone"
    )
    assert missing.columns_above_missing_pct(missing.missing_counts(df), 85) == ["gone"]


def test_capping_clips_to_unrounded_fences_and_preserves_nulls(spark):
    df = create_literal_table(
        spark, [(n,) for n in [*range(1, 101), 10_000, None]], "x bigint"
    )
    fences = outliers.collect_fences(outliers.exact_fences(number_counts(df), 1))
    assert fences == {"x": [-145.0, 247.0]}
    capped_df = outliers.CapOutliers({"x": [1.5, 100 - 1e-12]}).transform(df)
    assert [row.x for row in capped_df.collect()] == [
        1.5,
        *range(2, 101),
        100 - 1e-12,
        None,
    ]


def test_constant_column_has_unit_width_histogram_and_no_density(spark):
    df = spark.range(3).selectExpr("'all' AS part", "7.0D AS x")
    bins_df = (
        histograms(df, {"x": 2})
        .orderBy("bin_no")
        .select("bin_low", "bin_high", "n_rows")
    )
    assert bins_df.collect() == [(6.5, 7.0, 0), (7.0, 7.5, 3)]
    assert kernel_density(df, "x", ["part"]).count() == 0


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr("pow(id, 2) AS square")
    estimates = sketches.estimate_percentiles(df, ["square"], [1, 99]).first()
    assert estimates.n_distinct == pytest.approx(300_000, rel=0.05)
    assert_within_rank_error(estimates.p01, pd.Series(np.arange(300_000.0) ** 2), 1)
    assert_within_rank_error(estimates.p99, pd.Series(np.arange(300_000.0) ** 2), 99)


def test_approx_percentiles_stay_within_rank_error(spark, awkward_dir):
    train_pdf = brute_force.joined(awkward_dir, "train")
    rows = profiling.approx_percentiles(spark, awkward_dir).collect()
    assert len(rows) == 7 * train_pdf.select_dtypes("number").shape[1]
    for name, percentile, n_values, estimate in rows:
        assert n_values == train_pdf[name].count()
        if n_values:
            assert_within_rank_error(estimate, train_pdf[name], percentile)
        else:
            assert estimate is None


def test_approx_column_roles_are_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = f"""SELECT column_name, n_distinct AS distinct_estimate, role
        FROM ({profiling_sql.COLUMN_ROLES}) WHERE split_name = 'train'"""
    actual = profiling.approx_column_roles(spark, awkward_dir).toArrow()
    assert_same_rows(actual, run_duckdb(exact_sql, awkward_dir))


def test_approx_cap_outliers_reports_exact_capped_counts(spark, awkward_dir):
    train_pdf = brute_force.joined(awkward_dir, "train")
    rows = cleaning.approx_cap_outliers(spark, awkward_dir).collect()
    assert len(rows) == len(brute_force.numeric_columns(train_pdf)) - 3
    for row in rows:
        values = train_pdf[row.column_name].dropna()
        assert_within_rank_error(row.p01, values, 1)
        assert_within_rank_error(row.p99, values, 99)
        assert row.high_fence == row.p99 + 1.5 * (row.p99 - row.p01)
        assert row.n_capped == (~values.between(row.low_fence, row.high_fence)).sum()


def test_correlation_is_stable_across_batches_offsets_and_partial_constants(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    x, noise = np.random.default_rng(5).normal(size=(2, 300))
    rare_mask = np.arange(300) % 10 == 0
    pdf = pd.DataFrame(
        {
            "x": x,
            "offset": 1e9 + np.round(100 * (x + noise)),
            "rare": np.where(rare_mask, noise, np.nan),
            "constant_where_rare": np.where(rare_mask, 0.1, x),
            "far_where_rare": np.where(rare_mask, 1e7 + np.round(10 * noise), x),
            "never_with_rare": np.where(rare_mask, np.nan, -x),
            "empty": np.nan,
        }
    )
    actual_df = correlation.correlations(to_spark(spark, pdf).repartition(5), list(pdf))
    assert_same_rows(actual_df.toArrow(), pairwise_correlations(pdf), tolerance=1e-7)


def test_correlation_matrix_matches_numpy(spark, tiny_dir):
    train_pdf = brute_force.joined(tiny_dir, "train")
    expected = pairwise_correlations(train_pdf[brute_force.numeric_columns(train_pdf)])
    assert_same_rows(cleaning.correlation_matrix(spark, tiny_dir).toArrow(), expected)


def test_only_second_of_three_correlated_columns_is_flagged_redundant(spark):
    df = spark.range(10).selectExpr("id AS a", "2 * id AS b", "-id AS c", "id % 2 AS d")
    actual = correlation.find_redundant_columns(df, df.columns)
    assert actual == [("a", 0, False), ("b", 1, True), ("c", 2, False), ("d", 0, False)]


def test_prune_correlated_matches_reference(spark, awkward_dir):
    expected = brute_force.redundancy(brute_force.joined(awkward_dir, "train"))
    rows = {
        row.column_name: row
        for row in cleaning.prune_correlated(spark, awkward_dir).collect()
    }
    assert {
        name: (row.n_earlier_partners, row.picked) for name, row in rows.items()
    } == expected
    assert rows["transaction_dt"].picked and not rows["transaction_dt"].dropped
    assert all(
        row.dropped == row.picked for name, row in rows.items() if name.startswith("v")
    )


def test_explained_variance_matches_singular_values(spark, awkward_dir):
    v_pdf = brute_force.filled(brute_force.joined(awkward_dir, "train")).filter(
        regex=r"^v\d+$"
    )
    matrices = {
        "raw": v_pdf - v_pdf.mean(),
        "standardized": brute_force.standardized(v_pdf, v_pdf),
    }
    actual = (
        reduction.pca_variance(spark, awkward_dir).toPandas().sort_values("component")
    )
    for basis, matrix in matrices.items():
        variances = np.linalg.svd(matrix, compute_uv=False) ** 2
        ratios = actual[actual.basis == basis].cumulative_ratio
        np.testing.assert_allclose(
            ratios, variances.cumsum() / variances.sum(), rtol=1e-9
        )


def test_both_splits_use_pca_fitted_on_train(spark, awkward_dir):
    train_pdf, test_pdf = (
        brute_force.filled(brute_force.joined(awkward_dir, split))
        for split in ("train", "test")
    )
    expected = brute_force.principal_components(
        train_pdf, pd.concat([train_pdf, test_pdf])
    )
    actual = (
        reduction.pca_project(spark, awkward_dir)
        .toPandas()
        .sort_values("transaction_id")
    )
    scores = actual.filter(like="pca_v_").to_numpy()
    np.testing.assert_allclose(
        scores * np.sign(scores[0] * expected[0]), expected, atol=1e-5
    )
    np.testing.assert_allclose(
        actual.pca_norm, np.linalg.norm(expected, axis=1), rtol=1e-8
    )


@pytest.mark.parametrize("columns", [[], ["a"]])
def test_pca_zero_pads_components_beyond_column_count(spark, columns):
    df = spark.range(2).selectExpr("id", "id * 10 AS a")
    projected_df = components.PrincipalComponents.fit(
        df, columns, ["c1", "c2"]
    ).transform(df)
    expected = [(-1.0, 0.0), (1.0, 0.0)] if columns else [(0.0, 0.0)] * 2
    assert projected_df.orderBy("id").select("c1", "c2").collect() == expected


def test_explained_variance_ratio_is_null_for_constant_columns(spark):
    report_df = components.explained_variance(
        spark.range(5).selectExpr("0.1D AS a"), ["a"]
    )
    assert [row.cumulative_ratio for row in report_df.collect()] == [None, None]
