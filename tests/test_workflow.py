"""Check that the workflow reuses completed stages and reruns them when inputs change."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from riskloom.plans.workflow import run_stages
from riskloom.sources.inputs import INPUT_NAMES
from riskloom.sources.outputs import read_splits, read_table


def count_stage_versions(work_dir):
    return {
        stage.name: len(list(stage.iterdir())) for stage in Path(work_dir).iterdir()
    }


def test_stage_reruns_when_input_is_overwritten(spark, tiny_dir, tmp_path):
    def run_and_count():
        prepared_path = run_stages(
            spark, str(tmp_path), str(tmp_path / "work"), stop_after="prepared"
        )
        return read_splits(spark, prepared_path).test.count()

    tables = {name: pq.read_table(f"{tiny_dir}/{name}.parquet") for name in INPUT_NAMES}
    for name, table in tables.items():
        pq.write_table(table.slice(0, 100), tmp_path / f"{name}.parquet")
    assert (
        run_and_count(),
        run_and_count(),
        count_stage_versions(tmp_path / "work"),
    ) == (100, 100, {"prepared": 1})
    pq.write_table(tables["test_transaction"], tmp_path / "test_transaction.parquet")
    assert (run_and_count(), count_stage_versions(tmp_path / "work")) == (
        240,
        {"prepared": 2},
    )
