"""The labelled table and the table to score, handled as a pair."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.schema import SPLIT
from riskloom.session import run_concurrently

SPLIT_NAMES = ("train", "test")


class Splits(NamedTuple):
    """``train`` carries the label; ``test`` has the same columns without it."""

    train: DataFrame
    test: DataFrame

    def map(self, step: Callable[[DataFrame], DataFrame]) -> "Splits":
        """Apply ``step`` to each split on its own. Any jobs that it runs overlap."""
        jobs = [partial(step, table) for table in self]
        return Splits(*run_concurrently(self.train.sparkSession, jobs))

    def stacked(self) -> DataFrame:
        """Both splits as one table led by ``split_name``, null where a split lacks a column."""
        train, test = (
            table.select(F.lit(name).alias(SPLIT), "*")
            for name, table in zip(SPLIT_NAMES, self)
        )
        return train.unionByName(test, allowMissingColumns=True)
