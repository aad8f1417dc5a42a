"""Skew-aware joins of per-group aggregates back to the input rows.

A window or a plain shuffle join would send all rows of a hot key to one task. Instead, groups are
aggregated first and the size of each lookup table is estimated. Small lookup tables are broadcast,
and large ones are joined with their hot keys salted.
"""

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import named, quoted
from riskloom.operators.columns import SLICE_WIDTH, text_columns, exclude_columns
from riskloom.operators.steps import FittedStep

BROADCAST_BYTES_SETTING = "spark.riskloom.lookup.broadcastBytes"
ROWS_PER_SALT_SETTING = "spark.riskloom.lookup.rowsPerSalt"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
DEFAULT_ROWS_PER_SALT = 1_000_000

# Caps the broadcast list of salted keys. Any key outside the top MAX_SALTED_KEYS by frequency
# accounts for under 1/100,000 of the rows, and is joined unsalted.
MAX_SALTED_KEYS = 100_000

GROUPING = "grouping_no"

# Estimated size of a lookup row's fixed-width fields plus its hash table entry.
_ROW_BYTES = 64


def aggregate_groupings(
    df: DataFrame, groupings: Sequence[Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate over multiple grouping sets in a single scan.

    ``grouping_no`` is the index of each row's grouping set; keys outside that set are null.
    """
    keys = list(dict.fromkeys(key for grouping in groupings for key in grouping))
    grouping_ids = [
        sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping)
        for grouping in groupings
    ]
    if len(set(grouping_ids)) < len(groupings):
        raise ValueError(f"the same keys are listed twice in {groupings}")
    grouping_sets = [[named(key) for key in grouping] for grouping in groupings]
    index = (
        F.array_position(F.lit(grouping_ids).cast("array<long>"), F.grouping_id()) - 1
    )
    return df.groupingSets(grouping_sets, *map(named, keys)).agg(
        index.alias(GROUPING), *aggregates
    )


def measure_groupings(groups: DataFrame, n_groupings: int) -> list[int]:
    """Estimate the broadcast size in bytes of each grouping set from ``aggregate_groupings``."""
    text = F.concat_ws("", *map(named, text_columns(groups)))
    sizes = dict(
        groups.groupBy(GROUPING).agg(F.sum(F.octet_length(text) + _ROW_BYTES)).collect()
    )
    return [sizes.get(i, 0) for i in range(n_groupings)]


def frequent_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each key with too many rows for one task."""
    rows_per_salt = int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    return (
        df.groupBy(F.xxhash64(*map(named, keys)).alias("_key_hash"))
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
    )


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_key: str,
    hot_keys: DataFrame,
) -> DataFrame:
    """Left-join a lookup with one row per key, salting ``hot_keys`` to spread them across tasks."""

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.withColumn("_key_hash", F.xxhash64(*map(named, keys)))
        return hashed_df.join(F.broadcast(hot_keys), "_key_hash", "left").drop(
            "_key_hash"
        )

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = with_salt_count(df).withColumn(
        "_salt", F.pmod(F.xxhash64(row_key), n_salts)
    )
    salted_lookup = with_salt_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(salted_lookup, [*keys, "_salt"], "left").drop(
        "_salt", "_salts"
    )


def _pack_non_key_columns(df: DataFrame, keys: set[str]) -> tuple[DataFrame, list[str]]:
    """Pack a wide table's non-key columns into one array per type; also return SQL to unpack them.

    Whole-stage codegen fuses a chain of joins only if the rows have few fields. Otherwise every
    join copies each row twice. An array counts as one field, whereas each struct field counts.
    """
    packable = [
        field for field in df.schema if field.name not in keys and not field.metadata
    ]
    unpack_exprs = {name: quoted(name) for name in df.columns}
    by_type = defaultdict(list)
    if len(packable) <= SLICE_WIDTH:
        return df, list(unpack_exprs.values())
    for field in packable:
        by_type[field.dataType].append(field.name)
    pack_exprs = [
        quoted(name)
        for name in exclude_columns(df.columns, (field.name for field in packable))
    ]
    for array_idx, names in enumerate(by_type.values()):
        array_col = f"_bundle_{array_idx}"
        pack_exprs.append(f"array({', '.join(map(quoted, names))}) AS {array_col}")
        unpack_exprs |= {
            name: f"{array_col}[{i}] AS {quoted(name)}" for i, name in enumerate(names)
        }
    return df.selectExpr(*pack_exprs), list(unpack_exprs.values())


@dataclass(eq=False)
class GroupLookup(FittedStep):
    """Base class for steps that join fitted per-group features to the input rows.

    ``groups`` comes from ``aggregate_groupings`` and ``sizes`` from ``measure_groupings``.
    ``row_key`` is a unique row identifier column used to derive salts.
    """

    groupings: list[list[str]]
    groups: DataFrame
    sizes: list[int]
    row_key: str

    @property
    def _broadcast_bytes(self) -> int:
        conf = self.groups.sparkSession.conf
        return int(conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))

    @property
    def is_broadcast(self) -> bool:
        """Whether every lookup table is small enough to broadcast, avoiding a shuffle."""
        return all(size <= self._broadcast_bytes for size in self.sizes)

    @abstractmethod
    def _figures(self, grouping_no: int) -> dict[str, Column]:
        """Return a grouping set's feature columns, as expressions over ``groups``."""

    def _join_figures(self, df: DataFrame) -> DataFrame:
        """Left-join the features of every grouping set; they are null for unseen and null keys.

        Shuffle joins run first, so columns added by broadcast joins are not shuffled.
        """
        result, select_exprs = _pack_non_key_columns(
            df, {self.row_key}.union(*self.groupings)
        )
        indices = range(len(self.groupings))
        broadcast_threshold = self._broadcast_bytes
        select_exprs += [quoted(name) for i in indices for name in self._figures(i)]
        for i in sorted(indices, key=lambda i: self.sizes[i] <= broadcast_threshold):
            keys, features = self.groupings[i], self._figures(i)
            lookup = self.groups.filter(F.col(GROUPING) == i).select(
                *map(named, keys),
                *(expr.alias(name) for name, expr in features.items()),
            )
            if self.sizes[i] <= broadcast_threshold:
                result = result.join(F.broadcast(lookup), keys, "left")
            else:
                hot_keys = frequent_keys(df, keys)
                result = salted_left_join(result, lookup, keys, self.row_key, hot_keys)
        return result.selectExpr(*select_exprs)
