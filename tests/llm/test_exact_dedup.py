"""Test exact deduplication against reference SQL, with and without hot keys."""

from collections import Counter

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.exact_dedup import (
    build_digest_table,
    drop_exact_copies,
    find_heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
)
from riskloom.llm.queries import exact_copies
from riskloom.llm.queries_sql import EXACT_COPIES
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus

HOT_KEY_ROWS = [(i, "Hot Text" if i % 2 else "hot TEXT") for i in range(100)] + [
    (99, "hot text")
]
DUPLICATE_PAIR_ROWS = [(100 + i, f"text {i // 2}") for i in range(180)]
ROWS = [
    *HOT_KEY_ROWS,
    *DUPLICATE_PAIR_ROWS,
    (300, "Ä"),
    (301, "ä"),
    (302, "hot  text"),
    (None, "text 0"),
    *EDGE_CASE_ROWS,
]


def run_reference_sql(table):
    with duckdb.connect() as connection:
        connection.register("documents", table)
        return connection.sql(EXACT_COPIES).fetchall()


def test_report_matches_reference_sql(spark, folder_of, small_dir):
    for data_dir in (folder_of(ROWS), small_dir):
        expected = run_reference_sql(
            spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
        )
        assert row_multiset(exact_copies(spark, data_dir)) == Counter(expected)


@pytest.mark.parametrize("max_heavy", [1, 5, 10_000])
def test_results_are_independent_of_heavy_hitter_limit(spark, max_heavy):
    docs_df = corpus(spark, ROWS)
    expected = run_reference_sql(docs_df.toArrow())
    marked_df = mark_exact_duplicates(docs_df, max_heavy).drop("digest")
    assert row_multiset(marked_df) == Counter(row[:4] for row in expected)
    deduplicated_df = drop_exact_copies(docs_df, max_heavy)
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        row[:1] for row in expected if row[3]
    )
    assert deduplicated_df.columns == docs_df.columns and row_multiset(
        deduplicated_df
    ) <= row_multiset(docs_df)


def test_only_verified_heavy_hitters_are_broadcast(spark):
    heavy_hitters_df = find_heavy_hitters(
        build_digest_table(corpus(spark, ROWS)), max_heavy=5
    )
    assert row_multiset(heavy_hitters_df, "group_size", "winner.doc_id") == {
        (101, 99): 1
    }


@given(st.lists(st.lists(st.integers(0, 12))), st.integers(1, 6))
def test_misra_gries_respects_size_and_error_bounds(batches, n_counters):
    summary = misra_gries(batches, n_counters)
    exact_counts = Counter(sum(batches, []))
    assert len(summary) <= n_counters
    for item, count in exact_counts.items():
        assert 0 <= count - summary[item] <= exact_counts.total() / (n_counters + 1)
