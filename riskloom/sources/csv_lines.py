"""Strict parsing of raw CSV lines into typed columns, one record per line.

Spark's CSV reader repairs malformed quotes, accepts padded or infinite numbers and supports only
one null token. Every malformed line in a raw file must be reported instead, so each line is matched
against a regex built from the schema and then split and cast with built-in functions.

A lines DataFrame has ``line_id`` (unique within a split), ``split_name``, ``file_name``,
``line_no`` (1 is the header) and ``line_text``.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from riskloom.errors import DataQualityError
from riskloom.functions.sql_text import double_array, literal, quoted
from riskloom.operators.columns import columns_of_type
from riskloom.sources.scratch import materialize, materialize_columnar

# Tokens in raw files that are parsed as null.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"]

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_ANY_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def read_lines(spark: SparkSession, location: str, split_name: str) -> DataFrame:
    """Read text files into a DataFrame of lines, numbered within each file.

    Large files are read in parallel blocks. Each task numbers its own lines, which are then joined
    to a table of per-block line offsets. Line IDs are ordered by file name.
    """
    escaped_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    raw = spark.read.text(location, lineSep="\n").select(
        F.monotonically_increasing_id().alias("read_no"),
        F.url_decode(escaped_name).alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )
    raw = materialize(raw)
    n_lines = F.col("n_lines")
    block_keys = ["file_name", "path", "block"]
    file_window = Window.partitionBy("path").orderBy("block")
    block_offsets = (
        raw.groupBy(*block_keys)
        .agg(F.min("read_no").alias("first_read_no"), F.count("*").alias("n_lines"))
        .withColumn("before_in_file", F.sum(n_lines).over(file_window) - n_lines)
        .withColumn(
            "before", F.sum(n_lines).over(Window.orderBy(*block_keys)) - n_lines
        )
    )
    block_line_no = F.col("read_no") - F.col("first_read_no") + 1
    return raw.join(block_offsets, block_keys).select(
        (F.col("before") + block_line_no).alias("line_id"),
        F.lit(split_name).alias("split_name"),
        "file_name",
        (F.col("before_in_file") + block_line_no).alias("line_no"),
        "line_text",
    )


def _record() -> Column:
    """Return the line text without its trailing carriage return."""
    text = F.col("line_text")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def is_header() -> Column:
    """Return whether a line is the first in its file."""
    return F.col("line_no") == 1


def is_record() -> Column:
    """Return whether a line is neither a header nor empty."""
    return ~is_header() & ~F.col("line_text").isin("", "\r")


def _unquoted(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def line_fields() -> Column:
    """Split a line into unquoted fields, using a plain comma split if it has no quotes."""
    record = _record()
    raw = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_ANY_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw, _unquoted)).otherwise(
        F.split(record, ",")
    )


def _null_if_missing(field: Column) -> Column:
    return F.when(~field.isin(MISSING_TOKENS), field)


def _field_pattern(data_type: DataType) -> str:
    if not isinstance(data_type, (IntegralType, FractionalType)):
        return _ANY_FIELD
    number_pattern = _INTEGER if isinstance(data_type, IntegralType) else _DECIMAL
    value_pattern = "|".join([number_pattern, *MISSING_TOKENS])
    return f'{value_pattern}|"(?:{value_pattern})"'


def _matches_patterns(patterns: Sequence[str]) -> Column:
    """Return whether the line has exactly one correctly quoted field matching each pattern."""
    runs = (
        f"(?:(?:{pattern}),){{{len(list(run))}}}+" for pattern, run in groupby(patterns)
    )
    return F.concat(_record(), F.lit(",")).rlike(rf"\A{''.join(runs)}\z")


def _integers_in_range(schema: StructType) -> Column:
    """Return whether the well-formed integers in ``fields`` are in range for their column types."""
    in_range = F.lit(True)
    for index, field in enumerate(schema):
        if isinstance(field.dataType, IntegralType):
            text = F.get("fields", index)
            in_range &= (
                text.isin(MISSING_TOKENS) | text.try_cast(field.dataType).isNotNull()
            )
    return in_range


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into ``line_id``, ``fits_schema`` and the schema's columns.

    The parsed values are only valid where ``fits_schema`` is true.
    """
    tokenized = lines.select(
        "line_id",
        _matches_patterns([_field_pattern(field.dataType) for field in schema]).alias(
            "well_formed"
        ),
        line_fields().alias("fields"),
    )
    null_tokens = ", ".join(map(literal, MISSING_TOKENS))
    cast_exprs = (
        f"try_cast(IF(get(fields, {index}) IN ({null_tokens}), NULL, get(fields, {index})) "
        f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for index, field in enumerate(schema)
    )
    checked = tokenized.withColumn(
        "fits_schema", F.col("well_formed") & _integers_in_range(schema)
    )
    typed = checked.selectExpr("line_id", "fits_schema", *cast_exprs)
    numbers = double_array(columns_of_type(typed, FractionalType))
    has_overflow = F.greatest(F.array_max(numbers), -F.array_min(numbers)).eqNullSafe(
        float("inf")
    )
    return typed.withColumn("fits_schema", F.col("fits_schema") & ~has_overflow)


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column in the first header of each split.

    A column is ``string`` if any value is non-numeric, ``bigint`` if all are 64-bit integers and
    none is missing, and otherwise ``double``. Lines with malformed quotes or a field count that
    differs from the header are ignored.
    """
    join_keys = ["split_name", "n_fields", "position"]
    headers = (
        lines.filter(is_header())
        .groupBy("split_name")
        .agg(F.min_by(line_fields(), "line_id").alias("names"))
        .withColumn("n_fields", F.size("names"))
        .select(
            "split_name",
            "n_fields",
            F.posexplode("names").alias("position", "column_name"),
        )
    )
    has_valid_quotes = F.concat(_record(), F.lit(",")).rlike(
        rf"\A(?:(?:{_ANY_FIELD}),)++\z"
    )
    value = _null_if_missing(F.col("field"))
    is_integer = F.when(
        value.rlike(rf"\A{_INTEGER}\z"), value.try_cast("bigint").isNotNull()
    )
    field_stats = (
        lines.filter(
            ~is_header() & (~F.col("line_text").contains('"') | has_valid_quotes)
        )
        .select("split_name", line_fields().alias("fields"))
        .withColumn("n_fields", F.size("fields"))
        .select(
            "split_name",
            "n_fields",
            F.posexplode_outer("fields").alias("position", "field"),
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_records"),
            F.count(value).alias("n_values"),
            F.count_if(value.rlike(rf"\A{_DECIMAL}\z")).alias("n_numbers"),
            F.count_if(is_integer).alias("n_integers"),
        )
    )
    inferred_type = (
        F.when(F.col("n_numbers") < F.col("n_values"), "string")
        .when(F.col("n_integers") == F.col("n_records"), "bigint")
        .otherwise("double")
    )
    return headers.join(field_stats, join_keys, "left").select(
        "split_name",
        (F.col("position") + 1).alias("column_position"),
        "column_name",
        inferred_type.alias("inferred_type"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        F.coalesce(F.col("n_records") - F.col("n_values"), F.lit(0)).alias("n_missing"),
    )


def read_with_inferred_types(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files with an inferred schema, raising ``DataQualityError`` on a malformed line."""
    lines = read_lines(spark, location, "all")
    columns = infer_columns(lines.filter(is_header() | is_record())).orderBy(
        "column_position"
    )
    ddl_fields = (
        f"{quoted(row.column_name)} {row.inferred_type}" for row in columns.collect()
    )
    schema = StructType.fromDDL(", ".join(ddl_fields))
    parsed = materialize_columnar(parse_records(lines.filter(is_record()), schema))
    if invalid_row := parsed.filter(~F.col("fits_schema")).select("line_id").first():
        line = lines.filter(F.col("line_id") == invalid_row.line_id).first()
        raise DataQualityError(f"line {line.line_no} of {line.file_name} is malformed")
    return parsed.drop("line_id", "fits_schema")
