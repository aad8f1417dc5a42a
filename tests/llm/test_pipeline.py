"""Test each corpus pipeline stage, and every report on empty and all-null corpora."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from riskloom.llm import queries
from riskloom.llm.frames import checkpoint_to_storage
from riskloom.session import run_concurrently
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus, generate_text

REPORTS = [
    queries.near_copies,
    queries.repeated_passages,
    queries.license_report,
    queries.quality_report,
    queries.exact_copies,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.languages,
    queries.source_mix,
]


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (i, generate_text(i, 100 + i), "en", f"src{i % 3}") for i in range(60)
    ]
    dirty_rows = [
        (100, "junk " * 90),
        (101, generate_text(1, 101).capitalize()),
        (102, generate_text(2, 102) + " x"),
    ]
    stage_dfs = [corpus(spark, clean_rows + dirty_rows + EDGE_CASE_ROWS)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpoint_to_storage(stage(spark, stage_dfs[-1], "")))
    raw_df, filtered_df, exact_dedup_df, near_dedup_df, mixed_df, packed_df = stage_dfs
    assert all(df.dtypes == raw_df.dtypes for df in stage_dfs[:-1])
    assert ids(raw_df) - ids(filtered_df) == Counter(
        [100, 9001, 9002, 9003, 9004, None, -(2**63)]
    )
    assert ids(filtered_df) - ids(exact_dedup_df) == Counter([1, 9005])
    assert ids(exact_dedup_df) - ids(near_dedup_df) == Counter([102])
    assert (
        set(row_multiset(mixed_df)) <= set(row_multiset(near_dedup_df))
        and max(row_multiset(mixed_df).values()) == 2
    )
    assert ids(packed_df.filter("piece = 0")) == ids(mixed_df)


def test_pipeline_handles_empty_corpus(spark, folder_of):
    packed_df = corpus_pipeline.run_pipeline(spark, folder_of([]))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns


@pytest.mark.parametrize(
    "rows", [[], [(None, None)] * 2], ids=["no rows", "only nulls"]
)
def test_reports_preserve_row_count(spark, folder_of, rows):
    input_dir = folder_of(rows)
    spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )

    def count_rows(report):
        return len(report(spark, input_dir).collect())

    counts = run_concurrently(
        spark, [partial(count_rows, report) for report in REPORTS], 4
    )
    assert counts == [len(rows)] * len(REPORTS)
