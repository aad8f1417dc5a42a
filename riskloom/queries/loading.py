"""Payment ingestion and export queries: raw CSV parsing, joins, CSV round trips and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql_text import count_nulls
from riskloom.operators.columns import union_all
from riskloom.plans import merge
from riskloom.plans.ingest import ingest
from riskloom.plans.prepare import prepare
from riskloom.schema import (
    AMOUNT,
    DELIVERY,
    DEVICE_COLUMNS,
    KEY,
    LABEL,
    PRODUCT,
    SPLIT,
    TIME,
)
from riskloom.sources.csv_lines import infer_columns
from riskloom.sources.csv_tables import publish_csv
from riskloom.sources.inputs import (
    IDENTITY_SCHEMAS,
    TRANSACTION_SCHEMAS,
    joined_splits,
    read_payment_splits,
    read_input,
    read_transactions,
    spread,
)
from riskloom.sources.scratch import scratch_location
from riskloom.splits import Splits


def _read_raw_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spread(read_input(spark, data_dir, table_name), "line_id")


def _with_null_fields(df: DataFrame) -> DataFrame:
    return df.select("*", count_nulls(df.columns).alias("null_fields"))


def _ingest_report(
    lines_df: DataFrame, schemas: dict, output_columns: Sequence[str]
) -> DataFrame:
    """Ingest CSV lines and return each record's status and, unless malformed, selected values."""
    result = ingest(
        lines_df, schemas, scratch_location(lines_df.sparkSession, "ingested")
    )

    def select_report_columns(df: DataFrame) -> DataFrame:
        present_columns = [name for name in output_columns if name in df.columns]
        return df.select(
            "line_id", *present_columns, count_nulls(df.columns).alias("null_fields")
        )

    parsed_df = Splits(**result.parsed).map(select_report_columns).stacked()
    report_df = result.statuses.join(parsed_df, ["line_id", SPLIT], "left")
    return report_df.select(*result.statuses.columns, *output_columns, "null_fields")


def ingest_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw payment CSV lines into typed tables and return each line's ingestion status."""
    output_columns = [
        LABEL,
        TIME,
        AMOUNT,
        PRODUCT,
        "card1",
        "addr1",
        "p_emaildomain",
        "v321",
    ]
    lines_df = _read_raw_lines(spark, data_dir, "transaction_csv")
    return _ingest_report(lines_df, TRANSACTION_SCHEMAS, output_columns)


def ingest_identity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw identity CSV lines into typed tables and return each line's ingestion status."""
    lines_df = _read_raw_lines(spark, data_dir, "identity_csv")
    return _ingest_report(
        lines_df, IDENTITY_SCHEMAS, ["id_01", "id_02", "id_31", *DEVICE_COLUMNS]
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of the raw payment and identity CSV files."""
    return union_all(
        infer_columns(_read_raw_lines(spark, data_dir, table_name)).select(
            F.lit(table_name).alias("source_table"), "*"
        )
        for table_name in ("transaction_csv", "identity_csv")
    )


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prepare stage and return selected columns of each written payment."""
    prepared = prepare(spark, data_dir, scratch_location(spark, "prepared"))
    output_columns = [
        LABEL,
        TIME,
        AMOUNT,
        PRODUCT,
        "card1",
        "id_01",
        "id_31",
        *DEVICE_COLUMNS,
    ]
    payments_df = prepared.map(_with_null_fields).stacked()
    return payments_df.select(SPLIT, KEY, *output_columns, "day", "hour", "null_fields")


def stage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both joined splits to CSV, read them back and return selected columns."""
    joined = joined_splits(*read_payment_splits(spark, data_dir))
    reloaded = joined.map(
        lambda df: publish_csv(df, scratch_location(spark, "handover"))
    )
    output_columns = [
        AMOUNT,
        "card1",
        "d9",
        "p_emaildomain",
        "device_info",
        "null_fields",
    ]
    return reloaded.map(_with_null_fields).stacked().select(SPLIT, KEY, *output_columns)


def merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the payment feed into the test payments and return each row's merge action."""
    target_df = spread(read_transactions(spark, data_dir, "test"))
    feed_df = read_input(spark, data_dir, "transaction_feed")
    merged_df = merge.merge_feed(target_df, feed_df, scratch_location(spark, "merged"))
    output_columns = [merge.ACTION, DELIVERY, TIME, AMOUNT, "card1", "p_emaildomain"]
    return merged_df.select(
        KEY, *output_columns, count_nulls(target_df.columns).alias("null_fields")
    )
