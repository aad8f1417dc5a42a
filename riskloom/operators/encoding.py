"""Categorical encoding: one-hot for low-cardinality columns, frequency for high-cardinality."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import named
from riskloom.operators.columns import (
    create_literal_table,
    text_columns,
    exclude_columns,
)
from riskloom.operators.levels import MAX_CATEGORY_LEVELS, compare_levels, level_counts
from riskloom.operators.lookups import (
    GROUPING,
    GroupLookup,
    aggregate_groupings,
    measure_groupings,
)
from riskloom.operators.ordering import top_per_group
from riskloom.operators.steps import FittedStep
from riskloom.sources.scratch import materialize


def category_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_CATEGORY_LEVELS
) -> dict[str, list[str]]:
    """Return the levels, in code point order, of string columns with at most ``max_levels``.

    At most ``max_levels + 1`` are collected per column, which is enough to detect high cardinality.
    """
    non_null_df = (
        level_counts(df, columns).filter("is_present").select("column_name", "level")
    )
    levels = {name: [] for name in columns}
    for row in top_per_group(
        non_null_df, ["column_name"], [F.col("level")], max_levels + 1
    ).collect():
        levels[row.column_name].append(row.level)
    return {
        name: sorted(values)
        for name, values in levels.items()
        if len(values) <= max_levels
    }


class DummyColumn(NamedTuple):
    """A boolean column that is true where ``column`` equals ``level``."""

    column: str
    level: str
    stored_name: str

    @property
    def name(self) -> str:
        """``<column>_<level>``, which equals ``stored_name`` unless there was a name collision."""
        return f"{self.column}_{self.level}"


def _make_unique_name(base: str, used_names: set[str]) -> str:
    """Add a numeric suffix on a name collision, comparing case-insensitively as Spark does."""
    candidates = (base if suffix == 1 else f"{base}__{suffix}" for suffix in count(1))
    return next(
        name for name in candidates if name.upper().casefold() not in used_names
    )


@dataclass(eq=False)
class OneHot(FittedStep):
    """Replace string columns with boolean dummies. Null and unseen levels encode as all false."""

    columns: list[str]
    dummies: list[DummyColumn]

    def __post_init__(self) -> None:
        super().__post_init__()
        self.dummies = [DummyColumn(*dummy) for dummy in self.dummies]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Iterable[str] | None = None,
        max_levels: int = MAX_CATEGORY_LEVELS,
        drop_first: bool = True,
    ) -> "OneHot":
        """Fit the encoder on the string columns that have at most ``max_levels`` levels."""
        levels = category_levels(df, text_columns(df, columns), max_levels)
        reserved = [
            *df.columns,
            *map(frequency_name, exclude_columns(text_columns(df), levels)),
        ]
        used_names = {name.upper().casefold() for name in reserved}
        dummies = []
        for column, values in levels.items():
            for level in values[1:] if drop_first else values:
                dummies.append(
                    DummyColumn(
                        column,
                        level,
                        _make_unique_name(f"{column}_{level}", used_names),
                    )
                )
                used_names.add(dummies[-1].stored_name.upper().casefold())
        return cls(list(levels), dummies)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = {name: named(name) for name in self.columns}
        dummies = (
            input_cols[column].eqNullSafe(level).alias(name)
            for column, level, name in self.dummies
        )
        return dataset.select("*", *dummies).drop(*self.columns)


def frequency_name(column: str) -> str:
    """Return the output name for a frequency-encoded column."""
    return f"{column}_freq"


@dataclass(eq=False)
class Frequencies(GroupLookup):
    """Replace columns with ``<column>_freq``, the fraction of all fitted rows with that level.

    Unseen levels have frequency 0, and nulls are preserved.
    """

    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], row_key: str) -> "Frequencies":
        """Compute level counts for all columns and the total row count in a single scan."""
        groupings = [[name] for name in columns]
        counts = aggregate_groupings(
            df, [*groupings, []], F.count("*").alias("group_rows")
        )
        groups = materialize(counts)
        grand_total = groups.filter(F.col(GROUPING) == len(groupings)).collect()
        n_rows = grand_total[0].group_rows if grand_total else 0
        return cls(
            groupings,
            groups,
            measure_groupings(groups, len(groupings)),
            row_key,
            n_rows,
        )

    @property
    def columns(self) -> list[str]:
        """Names of the input columns to encode."""
        return [name for (name,) in self.groupings]

    def _figures(self, grouping_no: int) -> dict[str, Column]:
        return {
            frequency_name(self.columns[grouping_no]): F.col("group_rows") / self.n_rows
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        frequencies = {
            frequency_name(name): F.when(
                named(name).isNotNull(),
                F.coalesce(named(frequency_name(name)), F.lit(0.0)),
            )
            for name in self.columns
        }
        return self._join_figures(dataset).withColumns(frequencies).drop(*self.columns)


def schema_difference(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return columns, and levels of train's categorical string columns, found in only one split."""
    unmatched_columns = [
        ("column", name, "", split)
        for split, df, other_df in (("train", train, test), ("test", test, train))
        for name in exclude_columns(df.columns, other_df.columns)
    ]
    common_text_columns = [name for name in text_columns(train) if name in test.columns]
    levels = compare_levels(
        train, test, list(category_levels(train, common_text_columns))
    )
    unmatched_levels = levels.filter(
        (F.col("n_train") == 0) | (F.col("n_test") == 0)
    ).select(
        F.lit("level").alias("difference"),
        "column_name",
        "level",
        F.when(F.col("n_test") == 0, "train").otherwise("test").alias("only_in"),
    )
    schema = "difference string, column_name string, level string, only_in string"
    return create_literal_table(
        train.sparkSession, unmatched_columns, schema
    ).unionByName(unmatched_levels)
