"""SQL string helpers for expressions over hundreds of columns.

Every ``Column`` operation is a call into the JVM, which adds up to seconds on a wide table, so
wide projections are passed to Spark as SQL strings.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping special characters."""
    return F.col(quoted(name))


def literal(value: str | float) -> str:
    """Render a value as a SQL string literal or a full-precision double."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_of(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(expressions)})")


def literal_array(values: Iterable[str | float]) -> Column:
    """Build an array column of string or double literals."""
    return array_of(map(literal, values))


def double_array(columns: Iterable[str]) -> Column:
    """Combine the given columns into an array of doubles."""
    return array_of(f"CAST({quoted(name)} AS double)" for name in columns).cast(
        "array<double>"
    )


def count_true(conditions: Iterable[str]) -> Column:
    """Count the SQL conditions that are true in each row. Conditions must not evaluate to null."""
    return F.size(F.array_remove(array_of(["false", *conditions]), False))


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return count_true(f"{quoted(name)} IS NULL" for name in columns)
