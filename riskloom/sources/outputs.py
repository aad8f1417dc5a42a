"""Atomic, versioned publishing of job outputs, so that readers never see a partial write.

Each run writes a new version directory under the output location (``v000001``, ``v000002``, ...)
and adds a commit marker once all its tables are written and validated. Readers use the latest
version with a marker. A rerun therefore supersedes the output, a failed run leaves the previous
version in place, and nothing is ever deleted.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.splits import SPLIT_NAMES, Splits

MARKER = "_PUBLISHED"


def _list_versions(spark: SparkSession, location: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, location)
        if re.fullmatch(r"v\d{6}", name)
    ]


@contextmanager
def new_version(spark: SparkSession, location: str, recipe: str = "") -> Iterator[str]:
    """Yield a new version directory to write to, and publish it if the block succeeds.

    ``recipe`` records the output's provenance; see ``is_published_with_recipe``.
    """
    versions = _list_versions(spark, location)
    next_version = int(versions[-1][1:]) + 1 if versions else 1
    folder = f"{location}/v{next_version:06d}"
    yield folder
    files.create_text(spark, f"{folder}/{MARKER}", recipe)


def find_version(spark: SparkSession, location: str) -> str | None:
    """Return the latest published version directory, or ``None`` if there is none."""
    folders = (
        f"{location}/{name}" for name in reversed(_list_versions(spark, location))
    )
    return next(
        (folder for folder in folders if files.exists(spark, f"{folder}/{MARKER}")),
        None,
    )


def current_version(spark: SparkSession, location: str) -> str:
    """Return the latest published version directory, or raise ``FileNotFoundError``."""
    folder = find_version(spark, location)
    if folder is None:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return folder


def is_published_with_recipe(spark: SparkSession, location: str, recipe: str) -> bool:
    """Return whether the current output exists and was published with this recipe."""
    folder = find_version(spark, location)
    return folder is not None and files.read_text(spark, f"{folder}/{MARKER}") == recipe


def _write_parquet(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Publish one Parquet table and return it as read back."""
    with new_version(df.sparkSession, location) as folder:
        return _write_parquet(df, folder)


def read_table(spark: SparkSession, location: str, name: str = "") -> DataFrame:
    """Read the table published at a location, selected by ``name`` if there are several."""
    return spark.read.parquet(f"{current_version(spark, location)}/{name}")


def write_tables(
    tables: Mapping[str, DataFrame],
    location: str,
    validate: Callable[[str, DataFrame], None] | None = None,
    recipe: str = "",
) -> dict[str, DataFrame]:
    """Publish several Parquet tables atomically and return them as read back.

    ``validate(name, written)`` is called on each written table and can raise to abort publishing.
    """
    spark = next(iter(tables.values())).sparkSession

    def write_and_validate(folder: str, name: str) -> DataFrame:
        written = _write_parquet(tables[name], f"{folder}/{name}")
        if validate:
            validate(name, written)
        return written

    with new_version(spark, location, recipe) as folder:
        jobs = [partial(write_and_validate, folder, name) for name in tables]
        return dict(zip(tables, run_concurrently(spark, jobs)))


def write_splits(
    splits: Splits,
    location: str,
    validate: Callable[[str, DataFrame], None] | None = None,
    recipe: str = "",
) -> Splits:
    """Publish the train and test tables atomically; see ``write_tables``."""
    return Splits(**write_tables(splits._asdict(), location, validate, recipe))


def read_splits(spark: SparkSession, location: str) -> Splits:
    """Read the train and test tables published at a location, both from the same version."""
    folder = current_version(spark, location)
    return Splits(*(spark.read.parquet(f"{folder}/{name}") for name in SPLIT_NAMES))
