"""Column expressions for ratios, rounding, binning and number formatting."""

import sys
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sql_text import double_array

# Fill values for nulls in numeric and string columns.
SENTINEL = -9999
SENTINEL_TEXT = "-9999"

# Added to a divisor to avoid division by zero.
EPSILON = 0.00001

# Enough decimal places to write out the smallest double.
_MAX_DECIMAL_PLACES = 340

# Doubles this large have more digits than precision, and Java before 19 prints spurious digits.
_LARGE_DOUBLE_THRESHOLD = 1e16


def _format_large_double(value: Column) -> Column:
    """Format a large double using the fewest digits that round-trip, right-padded with zeros."""
    candidates = [
        F.format_string(f"%.{precision - 1}e", value) for precision in (15, 16, 17)
    ]
    shortest = F.coalesce(
        *(F.when(text.cast("double") == value, text) for text in candidates)
    )
    digits = F.translate(F.substring_index(shortest, "e", 1), ".", "")
    length = (
        F.substring_index(shortest, "e", -1).cast("int") + 1 + (value < 0).cast("int")
    )
    return F.rpad(digits, length, "0")


def plain_decimal(value: Column, min_places: int = 0) -> Column:
    """Format a double without an exponent or redundant zeros: ``87``, ``0.5``, ``12000000``."""
    pattern = "0." + "0" * min_places + "#" * (_MAX_DECIMAL_PLACES - min_places)
    number = value.cast("double")
    large_text = F.concat(
        _format_large_double(number),
        F.lit("." + "0" * min_places if min_places else ""),
    )
    zero_normalized = number + 0.0
    return F.coalesce(
        F.when(
            F.abs(number).between(_LARGE_DOUBLE_THRESHOLD, sys.float_info.max),
            large_text,
        ),
        F.call_function("format_number", zero_normalized, F.lit(pattern)),
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return F.try_divide(part * 100.0, total)


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide two counts and round half to even at ``scale`` decimal places.

    Uses integer arithmetic because floating-point division can miss exact ties.
    """
    scaled = dividend * 10**scale
    quotient = F.call_function("div", scaled, divisor)
    twice_remainder = scaled % divisor * 2
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return (quotient + round_up.cast("int")) / 10**scale


def band(value: Column, edges: Sequence[float], labels: Sequence[str | int]) -> Column:
    """Return the label of the value's bin ``(edges[i], edges[i + 1]]``, or null if out of range."""
    result = F.when(value <= edges[0], None)
    for upper_edge, label in zip(edges[1:], labels, strict=True):
        result = result.when(value <= upper_edge, label)
    return result


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def epsilon_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide by ``divisor + EPSILON`` so that a zero divisor gives a finite result."""
    return F.try_divide(dividend, divisor + EPSILON)


def guarded_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide, returning the sentinel if the divisor is missing and null if it is zero."""
    return F.when(divisor != SENTINEL, F.try_divide(dividend, divisor)).otherwise(
        float(SENTINEL)
    )


def l2_norm(columns: Iterable[str]) -> Column:
    """Compute the row-wise L2 norm of the given columns."""
    values = double_array(columns)
    return F.sqrt(
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value * value)
    )
