"""Stage 1: join payments to their identity data and add day and hour columns."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.time import cycle_day, cycle_hour
from riskloom.operators.checks import check_same_row_count, check_unique_key
from riskloom.schema import KEY, TIME
from riskloom.sources.inputs import joined_splits, read_payment_splits
from riskloom.sources.outputs import write_splits
from riskloom.splits import SPLIT_NAMES, Splits


def with_day_and_hour(df: DataFrame) -> DataFrame:
    """Append the payment's ``day`` of the week and ``hour`` of the day."""
    seconds = F.col(TIME)
    return df.select(
        "*", cycle_day(seconds).alias("day"), cycle_hour(seconds).alias("hour")
    )


def make_row_count_check(source: Splits) -> Callable[[str, DataFrame], None]:
    """Build a ``write_splits`` callback that checks each split's row count against ``source``."""
    return lambda split, written: check_same_row_count(
        getattr(source, split), written, split
    )


def prepare(
    spark: SparkSession, data_dir: str, output: str, recipe: str = ""
) -> Splits:
    """Join each split's payments to its identity rows and publish both wide tables.

    The job fails on a duplicate ``transaction_id``, which would fan out rows in the join.
    """
    train, test = read_payment_splits(spark, data_dir)
    inputs = {
        f"{split} {table_name}": df
        for split, payments in zip(SPLIT_NAMES, (train, test))
        for table_name, df in payments._asdict().items()
    }
    check_unique_key(inputs, KEY)
    prepared = joined_splits(train, test).map(with_day_and_hour)
    row_count_check = make_row_count_check(
        Splits(train.transactions, test.transactions)
    )
    return write_splits(prepared, output, row_count_check, recipe)
