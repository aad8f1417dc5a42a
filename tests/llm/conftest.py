"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from tests.llm.corpora import corpus


@pytest.fixture
def folder_of(spark, tmp_path_factory):
    """Return a factory that writes rows as the ``documents`` table in a new data directory."""

    def write_documents(rows, partitions=3):
        data_dir = tmp_path_factory.mktemp("corpus")
        corpus(spark, rows, partitions).write.parquet(f"{data_dir}/documents.parquet")
        return str(data_dir)

    return write_documents


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
