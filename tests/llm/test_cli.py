"""End-to-end tests for the corpus CLI, where each job reads the previous job's output."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from riskloom.llm.cli import main
from riskloom.llm.queries import TOKENIZER_FILE
from riskloom.sources.outputs import read_table
from tests.llm.corpora import row_multiset, generate_text


def test_filter_mix_pack_pipeline_round_trips_documents(
    spark, folder_of, tokenizer_dir, tmp_path
):
    rows = [
        (i, generate_text(i, 60), "en", "books" if i < 5 else "web") for i in range(9)
    ]
    raw_dir = folder_of([*rows, (-1, *rows[0][1:]), (9, "too short", "en", "books")])
    tokenizer_path = str(tokenizer_dir / TOKENIZER_FILE)
    table_path = f"{raw_dir}/documents.parquet"
    for job, *options in [
        ("filter", "--steps", "quality", "exact-copies"),
        ("mix", "--weights", "books=1"),
        ("pack", "--tokenizer", tokenizer_path, "--sequence-tokens", "512"),
    ]:
        main(
            [
                job,
                *options,
                "--documents",
                table_path,
                "--output",
                table_path := f"{tmp_path}/{job}",
            ]
        )

    decode = Tokenizer.from_file(tokenizer_path).decode
    unpacked = Counter()
    for row in read_table(spark, table_path).collect():
        assert row.n_tokens <= 512
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        unpacked.update(
            zip(row.doc_ids, (decode(token_ids[:-1].tolist()) for token_ids in pieces))
        )
    assert unpacked == {row[:2]: 2 for row in rows[:5]}


def test_report_job_writes_output_and_prints_path(spark, folder_of, tmp_path, capsys):
    data_dir = folder_of([(1, "All rights reserved."), (2, None)])
    main(
        ["report", "--name", "licenses", "--data", data_dir, "--output", str(tmp_path)]
    )
    report_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert row_multiset(report_df, "doc_id", "base_labels") == {
        (1, "reserved"): 1,
        (2, ""): 1,
    }
