"""Readers for the input tables, each stored as ``<name>.parquet`` (a file or a directory)."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.checks import enforce_schema
from riskloom.operators.columns import require_unique_names, exclude_columns
from riskloom.schema import IDENTITY, KEY, LABEL, TEST_TRANSACTION, TRAIN_TRANSACTION
from riskloom.splits import SPLIT_NAMES, Splits

INPUT_NAMES = [
    "train_transaction",
    "train_identity",
    "test_transaction",
    "test_identity",
]
TRANSACTION_SCHEMAS = {"train": TRAIN_TRANSACTION, "test": TEST_TRANSACTION}
IDENTITY_SCHEMAS = {"train": IDENTITY, "test": IDENTITY}

# Compressed input per task: the minimum that justifies a separate task, and the typical maximum.
_MIN_TASK_BYTES = 384 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024

# Broadcast threshold for the identity table's on-disk size. It is many times larger in memory.
_MAX_BROADCAST_BYTES = 1024 * 1024
# Maximum on-disk identity bytes per shuffle partition for a hash join, which cannot spill.
_MAX_HASHED_BYTES = 8 * 1024 * 1024


def normalize_names(names: Sequence[str]) -> list[str]:
    """Normalize column names to snake case, failing if this produces duplicates.

    ``TransactionAmt`` becomes ``transaction_amt``, and a name that starts with ``id`` becomes
    ``id_`` plus its last two characters, so ``id01`` and ``id-01`` both map to ``id_01``.
    """
    snake_case = (re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower() for name in names)
    normalized = [
        f"id_{name[-2:]}" if name.startswith("id") else name for name in snake_case
    ]
    require_unique_names(normalized)
    return normalized


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory and normalize its column names."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    names = normalize_names(df.columns)
    return df if names == df.columns else df.toDF(*names)


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Fingerprint the four input tables by their files' paths, sizes and modification times."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing = reader.load([f"{data_dir}/{name}.parquet" for name in INPUT_NAMES])
    digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return "{} files, {}".format(*listing.agg(F.count("*"), digest).first())


def read_transactions(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Read a split's transactions and enforce their schema."""
    name = f"{split}_transaction"
    return enforce_schema(
        read_input(spark, data_dir, name), TRANSACTION_SCHEMAS[split], name
    )


def read_identity(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Read a split's device and session data and enforce its schema."""
    name = f"{split}_identity"
    return enforce_schema(
        read_input(spark, data_dir, name), IDENTITY_SCHEMAS[split], name
    )


def read_transaction_splits(
    spark: SparkSession, data_dir: str, *columns: str
) -> Splits:
    """Read both splits' transactions, selecting only the key and ``columns`` if any are given."""
    tables = (read_transactions(spark, data_dir, split) for split in SPLIT_NAMES)
    return Splits(*(df.select(KEY, *columns) if columns else df for df in tables))


def _estimated_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _choose_shuffle_join_hint(payments: DataFrame, identity: DataFrame) -> str:
    """Prefer a hash join if identity rows fit in memory, to avoid sorting and spilling payments.

    Use a sort-merge join if they do not fit or if payments is not the wider table.
    """
    n_partitions = int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    can_hash = _estimated_size_bytes(identity) <= n_partitions * _MAX_HASHED_BYTES
    return (
        "shuffle_hash"
        if can_hash and len(payments.columns) > len(identity.columns)
        else "merge"
    )


def _join_identity(payments: DataFrame, identity: DataFrame) -> DataFrame:
    """Left-join identity rows, forcing a shuffle join unless the full identity table is small.

    Spark estimates a join side from the compressed size of the selected columns, so it would
    otherwise collect and broadcast millions of identity rows for a query that needs few columns.
    """
    if (
        not identity.isStreaming
        and _estimated_size_bytes(identity) > _MAX_BROADCAST_BYTES
    ):
        identity = identity.hint(_choose_shuffle_join_hint(payments, identity))
    return payments.join(identity, KEY, "left")


def spread(df: DataFrame, key: str = KEY, source: DataFrame | None = None) -> DataFrame:
    """Repartition a stored table across cores if it is too small to be read by many tasks.

    Writing or parsing hundreds of columns costs several times more than shuffling them. Large
    tables already have enough row groups and are returned unchanged. If ``df`` is a projection of
    a stored ``source``, the size of ``source`` is used instead.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimated_size_bytes(df if source is None else source)
    n_tasks = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_tasks, key)
        if n_tasks > 1 + size_bytes // _ROW_GROUP_BYTES
        else df
    )


class Payments(NamedTuple):
    """One split's transactions and their optional identity rows."""

    transactions: DataFrame
    identity: DataFrame

    @property
    def columns(self) -> list[str]:
        """The column names of the joined table."""
        return self.transactions.columns + exclude_columns(self.identity.columns, [KEY])

    def joined(self) -> DataFrame:
        """Left-join payments to their identity columns, which are null for unmatched payments."""
        return _join_identity(self.transactions, self.identity)

    def spread(self) -> "Payments":
        """Repartition the transactions, if needed, to parallelize full-row processing."""
        return self._replace(transactions=spread(self.transactions))

    def per_column(
        self, report: Callable[[DataFrame, list[str]], DataFrame]
    ) -> DataFrame:
        """Run ``report(df, columns)`` as if on the joined table, without the wide join.

        ``report`` must process each column independently, but may use the key and the label. The
        join does not change the transaction columns, so they are read directly from their files
        and only the key and the label are shuffled for the identity join.
        """
        shared = [name for name in (KEY, LABEL) if name in self.transactions.columns]
        identity = _join_identity(self.transactions.select(*shared), self.identity)
        txn_report = report(self.transactions, self.transactions.columns)
        return txn_report.unionByName(
            report(identity, exclude_columns(identity.columns, shared))
        )


def read_payments(spark: SparkSession, data_dir: str, split: str = "train") -> Payments:
    """Read a split's transactions and identity rows."""
    return Payments(
        read_transactions(spark, data_dir, split), read_identity(spark, data_dir, split)
    )


def read_payment_splits(
    spark: SparkSession, data_dir: str
) -> tuple[Payments, Payments]:
    """Read the train and test payments."""
    return read_payments(spark, data_dir, "train"), read_payments(
        spark, data_dir, "test"
    )


def joined_splits(train: Payments, test: Payments) -> Splits:
    """Return both joined tables, repartitioned as needed for full-row processing."""
    return Splits(train.spread().joined(), test.spread().joined())
