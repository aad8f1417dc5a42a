"""Deduplicate records by key, keeping the latest version."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted


def get_latest_records(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the full row with the highest ``sequence_col`` for each key, preserving its nulls.

    Uses an aggregate rather than a window, so each task shuffles only one row per key regardless
    of the number of duplicates.
    """
    row = F.expr(f"struct({', '.join(map(quoted, df.columns))})")
    return (
        df.groupBy(*keys)
        .agg(F.max_by(row, sequence_col).alias("_latest"))
        .select("_latest.*")
    )


def deduplicate_within_partitions(
    df: DataFrame, key: str, sequence_col: str
) -> DataFrame:
    """Keep the latest row for each key within each Arrow batch, without a shuffle.

    Stateful streaming operators have no partial aggregation, so every row of a hot key would
    otherwise reach a single task. Duplicates across batches are left to the downstream operator.
    The key and sequence columns must be non-null integers.
    """

    def keep_latest(batches):
        for batch in batches:
            newest_first = np.argsort(batch[sequence_col].to_numpy())[::-1]
            _, first_indices = np.unique(
                batch[key].to_numpy()[newest_first], return_index=True
            )
            yield batch.take(newest_first[first_indices])

    return df.mapInArrow(keep_latest, df.schema)
