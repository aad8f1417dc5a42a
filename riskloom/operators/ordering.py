"""Ranks, running totals and lags over groups too large for one task.

An unpartitioned window, or one partitioned by a binary label, sorts the table on one or two cores.
These operators split the ordering column into ranges of similar size, run the window within each
range, and join in the contribution of earlier ranges from a table with one row per range. Range
bounds are constants in the query plan, so a retried task assigns every row to the same range.

The ordering column is read several times, so pass a scan or a materialized table. Grouping
columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql_text import literal_array, quoted

_RANGE = "_range"
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 100
_INFINITY = float("inf")


def _sample_range_bounds(sort_keys: DataFrame) -> list[float]:
    """Estimate bounds that split a column into a few ranges per shuffle partition.

    The sample size depends on the number of ranges, not the row count. Sampling affects only
    load balancing, never the results.
    """
    n_rows = sort_keys.count()
    n_partitions = int(sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(_RANGES_PER_PARTITION * n_partitions, n_rows // _SAMPLES_PER_RANGE)
    if n_ranges < 2:
        return []
    fractions = literal_array(i / n_ranges for i in range(1, n_ranges))
    sample = sort_keys.sample(fraction=n_ranges * _SAMPLES_PER_RANGE / n_rows, seed=0)
    return (
        sample.agg(F.percentile_approx("_place", fractions, 10 * n_ranges)).first()[0]
        or []
    )


def _with_range_id(df: DataFrame, order_by: str) -> DataFrame:
    """Bucket a numeric column into ordered range IDs. Nulls come first, as in an ascending sort."""
    normalized_key = (
        F.col(order_by).cast("double") + 0.0
    )  # Adding 0.0 converts -0.0 to 0.0.
    keyed = df.withColumn("_place", F.coalesce(normalized_key, F.lit(-_INFINITY)))
    bounds = sorted(
        {-_INFINITY, 0.0, *_sample_range_bounds(keyed.select("_place")), _INFINITY}
    )
    bucketed = Bucketizer(splits=bounds, inputCol="_place", outputCol=_RANGE).transform(
        keyed
    )
    return bucketed.drop("_place").withColumn(_RANGE, F.col(_RANGE).cast("int"))


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    weights: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each weight's exclusive running sum ``<name>_before`` and group sum ``<name>_total``.

    The first ordering column must be numeric; any others are tiebreakers.
    """
    inputs = {
        f"_{name}_weight": weight.cast("long") for name, weight in weights.items()
    }
    bucketed = _with_range_id(df.withColumns(inputs), order_by[0])
    window = Window.partitionBy(*by)
    running_window = (
        Window.partitionBy(*by, _RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    range_columns, output_columns = [], []
    for name, weight in zip(weights, map(F.col, inputs)):
        offset = F.sum(weight).over(window.orderBy(_RANGE)) - weight
        preceding_sum = (
            F.col(f"_{name}_offset") + F.sum(weight).over(running_window) - weight
        )
        total = F.sum(weight).over(window)
        range_columns += [offset.alias(f"_{name}_offset"), total.alias(f"{name}_total")]
        output_columns += [preceding_sum.alias(f"{name}_before"), f"{name}_total"]
    range_sums = bucketed.groupBy(*by, _RANGE).agg(
        *(F.sum(name).alias(name) for name in inputs)
    )
    joined = bucketed.join(
        range_sums.select(*by, _RANGE, *range_columns), [*by, _RANGE]
    )
    return joined.select(*map(quoted, df.columns), *output_columns)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add the weight's exclusive running sum ``total_before`` and group sum ``group_total``."""
    totals = with_running_totals(df, order_by, {"group": weight}, by)
    return totals.withColumnRenamed("group_before", "total_before")


def with_row_position(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``row_position`` within its group, and the ``group_size``."""
    totals = with_running_total(df, order_by, F.lit(1), by)
    return totals.withColumnsRenamed(
        {"total_before": "row_position", "group_total": "group_size"}
    )


def with_lag_diff(
    df: DataFrame, column: str, order_by: str, output_col: str
) -> DataFrame:
    """Add the difference in ``column`` from the previous row in global order, 0 for the first.

    ``order_by`` must be numeric and unique.
    """
    bucketed = _with_range_id(df, order_by)
    range_lags = (
        bucketed.groupBy(_RANGE)
        .agg(F.max_by(column, order_by).alias("last_value"))
        .select(
            _RANGE, F.lag("last_value").over(Window.orderBy(_RANGE)).alias("_carried")
        )
    )
    window = Window.partitionBy(_RANGE).orderBy(order_by)
    is_range_start = F.lag(order_by).over(window).isNull()
    previous = F.when(is_range_start, F.col("_carried")).otherwise(
        F.lag(column).over(window)
    )
    diff = F.coalesce(F.col(column) - previous, F.lit(0))
    return (
        bucketed.join(range_lags, _RANGE)
        .withColumn(output_col, diff)
        .drop(_RANGE, "_carried")
    )


def rank_slice(
    df: DataFrame, order: Sequence[Column], start: int, stop: int
) -> DataFrame:
    """Return sorted rows ``start`` to ``stop - 1`` with their zero-based ``rank_position``.

    Each task keeps only its top ``stop`` rows, which avoids a full sort.
    """
    position = F.row_number().over(Window.orderBy(*order)).cast("long") - 1
    top = df.orderBy(*order).limit(stop).withColumn("rank_position", position)
    return top.filter(F.col("rank_position") >= start)


def first_rank_where(df: DataFrame, sort_key: Column, condition: Column) -> DataFrame:
    """Return the first matching row by ascending ``sort_key``, with its ``rank_position``.

    The position is computed by counting rows with a smaller sort key, which avoids a sort.
    """
    first_match = df.filter(condition).orderBy(sort_key).limit(1)
    preceding = df.filter(sort_key < first_match.select(sort_key).scalar())
    return first_match.withColumn("rank_position", preceding.agg(F.count("*")).scalar())


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their one-based ``rank``.

    Spark applies the limit in every task before the shuffle, so no task gets a whole large group.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def head_and_tail(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows, labeled by ``table_end`` and numbered by ``row_no``."""
    head = df.orderBy(order_by).limit(n).withColumn("table_end", F.lit("head"))
    tail = df.orderBy(F.desc(order_by)).limit(n).withColumn("table_end", F.lit("tail"))
    row_no = F.row_number().over(Window.partitionBy("table_end").orderBy(order_by))
    return head.unionByName(tail).select(
        "table_end", row_no.alias("row_no"), *df.columns
    )
