"""Tests for the root node histogram, which covers the same rows in every boosting round."""

import numpy as np

from riskloom.models.histogram_trees import BinnedRows


def test_root_histogram_sums_targets_and_reuses_precomputed_counts():
    rng = np.random.default_rng(0)
    bins_per_feature = [32, 32, 5, 2, 32]
    n_rows = 6_000
    columns = np.array(
        [rng.integers(0, n_bins - 1, n_rows) for n_bins in bins_per_feature]
    )
    targets = rng.integers(-64, 64, n_rows) / 16
    binned = BinnedRows.of(columns, bins_per_feature)
    counts, sums = (
        np.concatenate(
            [
                np.bincount(bins, weights, n_bins)
                for bins, n_bins in zip(columns, bins_per_feature)
            ]
        )
        for weights in (None, targets)
    )
    np.testing.assert_array_equal(
        binned.histogram(np.arange(n_rows), targets), counts + 1j * sums
    )
    doubled = binned._replace(pattern_rows=2 * binned.pattern_rows)
    np.testing.assert_array_equal(
        doubled.histogram(np.arange(n_rows), targets).real, 2 * counts
    )
