"""Tests for the pairwise moments computed within a single partition."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators.correlation import _make_moments_reducer


def test_columns_with_shared_null_patterns_need_only_one_batch_copy():
    rng, n_cols = np.random.default_rng(0), 40
    values = rng.normal(5, 2, (10_000, n_cols))
    values[(rng.random((10_000, 4)) < [0, 0.2, 0.5, 0.9])[:, np.arange(n_cols) % 4]] = (
        np.nan
    )
    batch = pa.record_batch(
        {"values": pa.FixedSizeListArray.from_arrays(values.ravel(), n_cols)}
    )
    tracemalloc.start()
    try:
        (moments,) = _make_moments_reducer(n_cols)([batch])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    for pair in moments.to_pylist():
        pair_values = values[:, [pair["a"], pair["b"]]]
        pair_values = pair_values[~np.isnan(pair_values).any(axis=1)]
        x, y = (pair_values - pair_values.mean(axis=0)).T
        expected = [len(pair_values), *pair_values.mean(axis=0), x @ x, y @ y, x @ y]
        assert list(pair.values())[2:] == pytest.approx(expected)
    assert peak_bytes < 2 * values.nbytes
