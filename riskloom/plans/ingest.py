"""Ingest raw CSV lines into typed tables, quarantining malformed and duplicate records."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.errors import SchemaError
from riskloom.functions.sql_text import count_nulls
from riskloom.operators.columns import union_all
from riskloom.schema import AMOUNT, KEY, LABEL, PRODUCT, SPLIT, TIME
from riskloom.session import run_concurrently
from riskloom.sources.csv_lines import (
    is_header,
    is_record,
    line_fields,
    parse_records,
    read_lines,
)
from riskloom.sources.inputs import (
    IDENTITY_SCHEMAS,
    INPUT_NAMES,
    TRANSACTION_SCHEMAS,
    normalize_names,
    read_input,
)
from riskloom.sources.outputs import current_version, write_tables
from riskloom.sources.scratch import materialize, materialize_columnar

LOADED = "loaded"
DUPLICATE = "repeat"
MALFORMED = "malformed"
QUARANTINE = "quarantine"
STATUSES = "statuses"

# These columns must be non-null in every record whose schema includes them.
REQUIRED_COLUMNS = [KEY, LABEL, TIME, AMOUNT, PRODUCT]

_LINE_KEYS = ["line_id", SPLIT]
_SCHEMAS = {"transaction": TRANSACTION_SCHEMAS, "identity": IDENTITY_SCHEMAS}


class IngestResult(NamedTuple):
    """The typed table of each split, the quarantined lines, and every record's status.

    ``parsed`` holds each split's valid records before deduplication, with their ``line_id``.
    """

    tables: dict[str, DataFrame]
    quarantine: DataFrame
    statuses: DataFrame
    parsed: dict[str, DataFrame]


def check_headers(lines: DataFrame, schemas: Mapping[str, StructType]) -> None:
    """Raise ``SchemaError`` unless every normalized header lists its split's columns in order."""
    distinct_headers = (
        lines.filter(is_header() & F.col(SPLIT).isin(list(schemas)))
        .groupBy(SPLIT, line_fields().alias("names"))
        .agg(F.min("file_name"))
    )
    for split, names, file_name in distinct_headers.toLocalIterator():
        if normalize_names(names) != schemas[split].names:
            raise SchemaError(
                f"the header of {file_name} does not list the {split} columns"
            )


def _is_valid_record(schema: StructType) -> Column:
    required = [name for name in REQUIRED_COLUMNS if name in schema.names]
    is_valid = F.col("fits_schema") & (count_nulls(required) == 0)
    return is_valid & F.col(LABEL).isin(0, 1) if LABEL in schema.names else is_valid


def _parse_valid_records(
    records: DataFrame, split: str, schema: StructType
) -> DataFrame:
    """Return a split's valid records, materializing the parsed rows to avoid reparsing."""
    parsed = materialize_columnar(
        parse_records(records.filter(F.col(SPLIT) == split), schema)
    )
    return parsed.filter(_is_valid_record(schema)).drop("fits_schema")


def record_statuses(records: DataFrame, parsed: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(line_id, split_name, status, transaction_id)`` for every record.

    Within a split, the first valid line for each key is loaded and later ones are duplicates.
    """
    keys = union_all(
        df.select("line_id", F.lit(split).alias(SPLIT), KEY)
        for split, df in parsed.items()
    )
    # Join back on the unique line ID rather than the key to avoid skew from heavily duplicated keys.
    first_lines = keys.groupBy(SPLIT, KEY).agg(F.min("line_id").alias("line_id"))
    status = (
        F.when(F.col(KEY).isNull(), MALFORMED)
        .when(F.col("is_first"), LOADED)
        .otherwise(DUPLICATE)
    )
    return (
        records.select(*_LINE_KEYS)
        .join(keys, _LINE_KEYS, "left")
        .join(
            first_lines.select(*_LINE_KEYS, F.lit(True).alias("is_first")),
            _LINE_KEYS,
            "left",
        )
        .select(*_LINE_KEYS, status.alias("status"), KEY)
    )


def classify_lines(lines: DataFrame, schemas: Mapping[str, StructType]) -> IngestResult:
    """Parse lines into one typed table per split, quarantining malformed and duplicate records.

    Statuses are computed from keys alone, so only rejected line IDs are joined to the wide rows.
    """
    check_headers(lines, schemas)
    records = lines.filter(is_record())
    jobs = [partial(_parse_valid_records, records, *entry) for entry in schemas.items()]
    parsed = dict(zip(schemas, run_concurrently(lines.sparkSession, jobs)))
    statuses = materialize(record_statuses(records, parsed))
    rejected = materialize_columnar(
        statuses.filter(F.col("status") != LOADED).drop(KEY)
    )

    def drop_rejected(split: str) -> DataFrame:
        split_rejected = rejected.filter(F.col(SPLIT) == split)
        return (
            parsed[split].join(split_rejected, "line_id", "left_anti").drop("line_id")
        )

    tables = {split: drop_rejected(split) for split in schemas}
    return IngestResult(tables, records.join(rejected, _LINE_KEYS), statuses, parsed)


def ingest(
    lines: DataFrame, schemas: Mapping[str, StructType], output: str
) -> IngestResult:
    """Publish one table per split plus the ``quarantine`` table, and return the written tables."""
    result = classify_lines(lines, schemas)
    written = write_tables({**result.tables, QUARANTINE: result.quarantine}, output)
    return result._replace(quarantine=written.pop(QUARANTINE), tables=written)


def ingest_files(spark: SparkSession, locations: Mapping[str, str], output: str) -> str:
    """Ingest the four raw CSV inputs into a data directory for downstream jobs; return its path.

    ``locations`` maps each of ``INPUT_NAMES`` to a file or directory. The output contains the
    typed tables, a ``quarantine`` table, and the ``statuses`` of all records by file and line.
    """

    def load(kind: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
        schemas = _SCHEMAS[kind]
        audit_columns = ["file_name", "line_no", "status"]
        lines = union_all(
            read_lines(spark, locations[f"{split}_{kind}"], split) for split in schemas
        )
        result = classify_lines(lines, schemas)
        input_name = F.concat(SPLIT, F.lit(f"_{kind}")).alias("input_name")
        return (
            {f"{split}_{kind}": df for split, df in result.tables.items()},
            result.quarantine.select(input_name, *audit_columns, "line_text"),
            result.statuses.join(lines, _LINE_KEYS).select(
                input_name, *audit_columns, KEY
            ),
        )

    typed_tables, quarantines, statuses = zip(
        *run_concurrently(spark, [partial(load, k) for k in _SCHEMAS])
    )
    tables = ChainMap(
        *typed_tables,
        {QUARANTINE: union_all(quarantines), STATUSES: union_all(statuses)},
    )
    write_tables({f"{name}.parquet": df for name, df in tables.items()}, output)
    return current_version(spark, output)


def line_report(
    spark: SparkSession, data_dir: str, value_columns: Sequence[str]
) -> DataFrame:
    """Report the status of each record that ``ingest_files`` read for a data directory.

    Loaded records also include their key, ``value_columns`` and ``null_fields`` count, all taken
    from the written tables.
    """

    def read_values(input_name: str) -> DataFrame:
        df = read_input(spark, data_dir, input_name)
        available_columns = [column for column in value_columns if column in df.columns]
        n_nulls = count_nulls(df.columns).alias("null_fields")
        return df.select(
            F.lit(input_name).alias("input_name"), KEY, *available_columns, n_nulls
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    statuses = read_input(spark, data_dir, STATUSES)
    is_loaded = F.col("status") == LOADED
    written = reduce(union_by_name, map(read_values, INPUT_NAMES))
    loaded = statuses.filter(is_loaded).join(written, ["input_name", KEY])
    report = union_by_name(loaded, statuses.filter(~is_loaded).drop(KEY))
    return report.select(*statuses.columns, *value_columns, "null_fields")
