"""Test that per-hash totals round-trip exactly through the on-disk hash table."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.hash_arrays import compute_partial_totals, write_hash_table


def random_hashes(seed, n):
    return np.random.default_rng(seed).integers(0, 2**64, n, np.uint64)


def build_table_from_two_tasks(
    spark, output_dir, hashes, totals, n_shards, shards_per_file
):
    """Build a hash table from two simulated tasks that each emit the given totals."""
    task_totals = pa.table(compute_partial_totals(hashes, totals.T, n_shards))
    partials_df = spark.createDataFrame(pa.concat_tables([task_totals, task_totals]))

    def count_entries(rows):
        return np.array([len(rows)])

    return write_hash_table(
        partials_df,
        str(output_dir),
        n_shards,
        totals.shape[1],
        count_entries,
        shards_per_file,
    )


@pytest.mark.parametrize(
    "n_hashes, n_shards, shards_per_file, width, n_files",
    [(70_000, 1, 256, 1, 1), (2_550, 10, 4, 3, 3), (7, 5_000, 2, 6, 4)],
    ids=[
        "four-byte codes",
        "one-byte and two-byte codes in a file",
        "mostly empty shards",
    ],
)
def test_lookup_returns_totals_for_stored_hashes_and_zeros_for_missing(
    spark, tmp_path, n_hashes, n_shards, shards_per_file, width, n_files
):
    hashes = random_hashes(1, n_hashes)
    totals = np.arange(1, n_hashes * width + 1).reshape(-1, width)
    table, summary = build_table_from_two_tasks(
        spark, tmp_path, hashes, totals, n_shards, shards_per_file
    )
    assert (
        summary.tolist() == [n_hashes] and len(list(tmp_path.glob("*.bin"))) == n_files
    )
    np.testing.assert_array_equal(
        table.lookup(np.tile(hashes, 2)), np.tile(2 * totals, (2, 1))
    )
    assert not table.lookup(random_hashes(2, 20_000)).any()
    assert not table.lookup(hashes ^ np.uint64(1)).any()
    assert table.lookup(hashes[:0]).shape == (0, width)


def test_pickled_table_excludes_memory_mapped_files(spark, tmp_path):
    hashes = np.array([0, 2**48 - 1, 2**64 - 1], np.uint64)
    table, _ = build_table_from_two_tasks(
        spark, tmp_path, hashes, np.array([[1], [2], [3]]), 2, 256
    )
    assert table.lookup(hashes).tolist() == [[2], [4], [6]]
    serialized = pickle.dumps(table)
    assert len(serialized) < 2_000 and pickle.loads(serialized).lookup(
        hashes
    ).tolist() == [[2], [4], [6]]
