"""Group-level features: per-key counts, means and ordinal codes."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import count_nulls, named
from riskloom.operators.lookups import (
    GROUPING,
    GroupLookup,
    aggregate_groupings,
    measure_groupings,
)
from riskloom.operators.ordering import with_row_position
from riskloom.sources.scratch import materialize

NO_CODE = -1


class GroupFeature(NamedTuple):
    """Grouping keys and the output column names for the row count and optional mean."""

    keys: Sequence[str]
    count_name: str
    mean_name: str | None = None


@dataclass(eq=False)
class GroupStatistics(GroupLookup):
    """Add per-group row counts and means to each row.

    Groups not seen during fitting get a count of 0 and the overall mean. Null join keys never
    match, so fill them first if missing values should form their own group.
    """

    count_names: list[str]
    mean_names: list[str | None]
    overall_mean: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[GroupFeature],
        value_column: str,
        row_key: str,
    ) -> "GroupStatistics":
        """Compute all group statistics and the overall mean in a single scan."""
        groupings = [list(feature.keys) for feature in features]
        aggregates = [
            F.count("*").alias("group_rows"),
            F.avg(value_column).alias("group_mean"),
        ]
        groups = materialize(aggregate_groupings(df, [*groupings, []], *aggregates))
        grand_total = groups.filter(F.col(GROUPING) == len(groupings)).collect()
        return cls(
            groupings=groupings,
            groups=groups,
            sizes=measure_groupings(groups, len(groupings)),
            row_key=row_key,
            count_names=[feature.count_name for feature in features],
            mean_names=[feature.mean_name for feature in features],
            overall_mean=grand_total[0].group_mean if grand_total else None,
        )

    def _figures(self, grouping_no: int) -> dict[str, Column]:
        features = {self.count_names[grouping_no]: F.col("group_rows")}
        if self.mean_names[grouping_no]:
            features[self.mean_names[grouping_no]] = F.col("group_mean")
        return features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        defaults = dict.fromkeys(self.count_names, 0)
        defaults |= dict.fromkeys(filter(None, self.mean_names), self.overall_mean)
        filled = {
            name: F.coalesce(named(name), F.lit(value))
            for name, value in defaults.items()
        }
        return self._join_figures(dataset).withColumns(filled)


@dataclass(eq=False)
class FirstSeenCodes(GroupLookup):
    """Add ``<column>_code``: 0, 1, 2, ... in order of first appearance, -1 if null or unseen."""

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], order_by: str
    ) -> "FirstSeenCodes":
        """Rank each column's levels by their minimum ``order_by``, a unique numeric column."""
        groupings = [[name] for name in columns]
        levels = aggregate_groupings(df, groupings, F.min(order_by).alias("first_seen"))
        levels = materialize(levels.filter(count_nulls(columns) < len(columns)))
        groups = materialize(with_row_position(levels, ["first_seen"], by=[GROUPING]))
        return cls(
            groupings, groups, measure_groupings(levels, len(groupings)), order_by
        )

    def _figures(self, grouping_no: int) -> dict[str, Column]:
        return {f"{self.groupings[grouping_no][0]}_code": F.col("row_position")}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = [f"{column}_code" for (column,) in self.groupings]
        filled = {name: F.coalesce(named(name), F.lit(NO_CODE)) for name in names}
        return self._join_figures(dataset).withColumns(filled)
