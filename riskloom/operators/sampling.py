"""Deterministic holdouts and folds based on keys and seeds, independent of physical row layout.

Only keys and labels are ranked. The few boundary rows become literals in a projection, so the
full table is not shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.operators.ordering import with_row_position
from riskloom.sources.scratch import materialize

SUBSET = "subset"
FIT = "fit"
VALID = "valid"

VALID_SHARE = 0.25


def _lot(key: str, salt: str, seed: int) -> Column:
    """Hash each key to a pseudo-random number; different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def _is_at_or_after_boundary(sort_key: Column, key: str, bound: Row) -> Column:
    """Test whether a row is at or after the boundary row in ``(sort_key, key)`` order."""
    return (sort_key > bound["_lot"]) | (sort_key == bound["_lot"]) & (
        F.col(key) >= bound[key]
    )


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` random rows, or all rows if there are at most ``n``. ``key`` must be unique."""
    hashed = F.pmod(_lot(key, "draw", seed), F.lit(2**53))
    candidates = df.select(hashed.alias("_lot")).filter(
        F.col("_lot") / 2**53 * df.count() < 2 * n + 100
    )
    return df.filter(
        hashed <= candidates.orderBy("_lot").limit(n).agg(F.max("_lot")).first()[0]
    )


def with_holdout(
    df: DataFrame, key: str, seed: int, valid_share: float = VALID_SHARE
) -> DataFrame:
    """Add ``subset``: ``valid`` for exactly ``valid_share`` of rows (rounded up), else ``fit``."""
    hashed = _lot(key, "holdout", seed)
    ranked = with_row_position(
        materialize(df.select(key, hashed.alias("_lot"))), ["_lot", key]
    )
    n_valid = F.ceil(F.col("group_size") * F.lit(valid_share).cast("decimal(13, 12)"))
    boundaries = ranked.filter(F.col("row_position") == n_valid).collect()
    is_fit = (
        _is_at_or_after_boundary(hashed, key, boundaries[0])
        if boundaries
        else F.lit(False)
    )
    return df.withColumn(SUBSET, F.when(is_fit, FIT).otherwise(VALID))


def _fold_index(n_runs: int) -> Column:
    """Assign each row to one of ``n_runs`` contiguous folds in its group, larger folds first."""
    base_size = f"(group_size DIV {n_runs})"
    remainder = f"(group_size % {n_runs})"
    return F.expr(
        f"IF(row_position < {remainder} * ({base_size} + 1), "
        f"row_position DIV ({base_size} + 1), (row_position - {remainder}) DIV {base_size})"
    ).cast("int")


def with_folds(
    df: DataFrame,
    key: str,
    label: str,
    n_folds: Mapping[str, int],
    seed: int | None = None,
) -> DataFrame:
    """Add stratified fold indices. ``n_folds`` maps each output column to its number of folds.

    Each class is split into contiguous folds whose sizes differ by at most one. Rows are ordered
    by the numeric ``key``, or randomly if a ``seed`` is given.
    """
    sort_key = F.col(key) if seed is None else _lot(key, "folds", seed)
    ranked = with_row_position(
        df.select(key, label, sort_key.alias("_lot")), ["_lot", key], by=[label]
    )
    fold_ids = F.posexplode(F.array(*map(_fold_index, n_folds.values()))).alias(
        "_column", "_run"
    )
    boundaries = (
        ranked.select(label, F.struct("_lot", key).alias("_first"), fold_ids)
        .groupBy(label, "_column", "_run")
        .agg(F.min("_first").alias("_first"))
        .collect()
    )
    fold_exprs = [F.lit(0)] * len(n_folds)
    for label_value, column_index, fold, bound in sorted(
        boundaries, key=lambda row: row["_run"]
    ):
        cond = F.col(label).eqNullSafe(label_value) & _is_at_or_after_boundary(
            sort_key, key, bound
        )
        fold_exprs[column_index] = F.when(cond, fold).otherwise(
            fold_exprs[column_index]
        )
    return df.withColumns(dict(zip(n_folds, fold_exprs)))
