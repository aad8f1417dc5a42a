"""Test column expressions on edge cases with hand-computed expected values."""

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from riskloom.functions import numbers, text, time
from riskloom.functions.sql_text import count_nulls, literal_array, named
from tests.awkward import EDGE_CASE_STRINGS


def evaluate(spark, column_fn, *columns):
    """Apply ``column_fn`` to columns given as lists of values and return one result per row."""
    zipped = F.arrays_zip(*(F.lit(values) for values in columns))
    df = spark.range(1).select(F.inline(zipped))
    return [row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()]


def test_day_and_hour_wrap_for_negative_and_large_timestamps(spark):
    seconds = [0, 86_400, 107_999, 108_000, 691_199, -1, -86_400, 604_800 * 10**12 - 1]
    assert evaluate(spark, time.cycle_day, seconds) == [7, 1, 1, 1, 7, 6, 6, 6]
    assert evaluate(spark, time.cycle_hour, seconds) == [1, 1, 6, 7, 24, 24, 1, 24]
    assert evaluate(spark, time.elapsed_day, seconds) == [
        value // 86_400 for value in seconds
    ]


def test_hour_group_upper_bounds_are_inclusive(spark):
    groups = evaluate(spark, time.hour_group, [0, 1, 6, 7, 18, 19, 25, None])
    assert groups == [
        None,
        "Night",
        "Night",
        "Morning",
        "Afternoon",
        "Evening",
        None,
        None,
    ]


def test_plain_decimal_avoids_scientific_notation(spark):
    values = [87.0, 0.5, -0.0, 1.2e7, 1e-7, 0.1 + 0.2, -2.5e21, None]
    assert evaluate(spark, numbers.plain_decimal, values) == [
        "87",
        "0.5",
        "0",
        "12000000",
        "0.0000001",
        "0.30000000000000004",
        "-2500000000000000000000",
        None,
    ]


def test_large_doubles_use_shortest_decimal_representation(spark):
    values = [
        2e23,
        1e23,
        -8.41e21,
        1e16,
        2.0**60,
        1.2345678901234567e19,
        1.7976931348623157e308,
    ]
    expected = [f"{Decimal(repr(value)):f}" for value in values]
    assert evaluate(spark, numbers.plain_decimal, values) == expected
    with_decimal_place = evaluate(
        spark, lambda col: numbers.plain_decimal(col, 1), values
    )
    assert with_decimal_place == [f"{digits}.0" for digits in expected]


def test_quotients_round_half_to_even_exactly(spark):
    dividends = list(range(41))
    actual = evaluate(
        spark, lambda col: numbers.rounded_quotient(col, F.lit(20), 1), dividends
    )
    tenth = Decimal("0.1")
    assert actual == [
        float((Decimal(n) / 20).quantize(tenth, ROUND_HALF_EVEN)) for n in dividends
    ]


def test_ratios_handle_zero_and_missing_divisors(spark):
    amounts, divisors = [10.0] * 3, [4, 0, -9999]
    assert evaluate(spark, numbers.guarded_ratio, amounts, divisors) == [
        2.5,
        None,
        -9999,
    ]
    assert evaluate(spark, numbers.epsilon_ratio, amounts, divisors) == [
        10 / (divisor + 0.00001) for divisor in divisors
    ]


def test_mail_provider_extracts_text_before_first_dot(spark):
    domains = ["mailfern.mx.example", "nodot", ".example", "-9999", None]
    providers = evaluate(spark, text.mail_provider, domains)
    assert providers == ["mailfern", "nodot", "", "Unknown", "Unknown"]


def test_device_family_splits_on_any_whitespace(spark):
    devices = [
        " Pomo X",
        "Pomo\xa0X",
        "\u3000Pomo\u2028X",
        "Pomo\x85X",
        " \t",
        "",
        "-9999",
        None,
    ]
    assert (
        evaluate(spark, text.device_family, devices) == ["Pomo"] * 4 + ["Unknown"] * 4
    )


def test_address_key_requires_both_codes(spark):
    keys = evaluate(
        spark, text.address_key, [325.0, 1e7, 264.0, None], [87.0, 0.25, -9999.0, 87.0]
    )
    assert keys == ["325.0_87.0", "10000000.0_0.25", "Unknown", "Unknown"]


def test_sql_text_preserves_identifiers_and_literals(spark):
    texts = [*EDGE_CASE_STRINGS, "it's"]
    doubles = [0.1, -1e-300, 5e300, float("inf")]
    row = spark.range(1).select(literal_array(texts), literal_array(doubles)).first()
    assert tuple(row) == (texts, doubles)
    df = spark.range(1).select(F.lit(None).alias("a.b `c`"), "id")
    assert tuple(df.select(named("a.b `c`"), count_nulls(df.columns)).first()) == (
        None,
        1,
    )
