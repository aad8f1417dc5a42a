"""Categorical encoding queries: one-hot, frequency, the encoding stage and feature assembly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import SchemaError
from riskloom.functions.sql_text import array_of, count_true, double_array, quoted
from riskloom.models.training import FEATURES_COLUMN, feature_names
from riskloom.operators import encoding
from riskloom.operators.columns import create_literal_table, text_columns
from riskloom.operators.encoding import Frequencies, OneHot, frequency_name
from riskloom.operators.missing import fill_sentinel
from riskloom.operators.summaries import aggregate_columns
from riskloom.plans import encode
from riskloom.plans.workflow import run_stages
from riskloom.queries.features import SAMPLE_DOMAINS
from riskloom.schema import KEY, EMAIL_COLUMNS, SPLIT
from riskloom.sources.inputs import joined_splits, read_payment_splits
from riskloom.sources.outputs import write_splits
from riskloom.sources.scratch import scratch_location
from riskloom.splits import SPLIT_NAMES, Splits

FREQUENCY_COLUMNS = [*EMAIL_COLUMNS, "id_30", "id_31", "id_33", "device_info"]


def _with_text_filled(table: DataFrame) -> DataFrame:
    return fill_sentinel(table, text_columns(table))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one-hot encoding on train, write both splits and return row dummies as bit strings."""
    filled = joined_splits(*read_payment_splits(spark, data_dir)).map(_with_text_filled)
    encoder = OneHot.fit(filled.train)
    written = write_splits(
        filled.map(encoder.transform), scratch_location(spark, "dummies")
    )
    dummy_columns = [quoted(dummy.stored_name) for dummy in encoder.dummies]
    bits = F.concat_ws(
        "", array_of(f"IF({dummy}, '1', '0')" for dummy in dummy_columns)
    )
    output_columns = [
        KEY,
        bits.alias("dummy_bits"),
        count_true(dummy_columns).alias("n_true"),
    ]
    return written.map(lambda df: df.select(output_columns)).stacked()


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the email domain, OS, browser, screen and device columns per split."""

    def encode_split(split_df: DataFrame) -> DataFrame:
        df = split_df.select(KEY, *FREQUENCY_COLUMNS)
        return Frequencies.fit(df, FREQUENCY_COLUMNS, KEY).transform(df)

    joined = Splits(
        *(payments.joined() for payments in read_payment_splits(spark, data_dir))
    )
    return joined.map(encode_split).stacked()


def schema_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns and category levels present in only one split."""
    joined = Splits(
        *(payments.joined() for payments in read_payment_splits(spark, data_dir))
    )
    return encoding.schema_difference(*joined.map(_with_text_filled))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through encoding and return each encoded column's mean per split."""
    work_dir = scratch_location(spark, "stages")
    features_path = run_stages(
        spark,
        data_dir,
        work_dir,
        commercial_domains=SAMPLE_DOMAINS,
        stop_after="features",
    )
    encoded = encode.encode_features(spark, features_path, f"{work_dir}/encoded")
    column_metadata = [
        (dummy.stored_name, dummy.column, dummy.name, "one_hot")
        for dummy in encoded.one_hot.dummies
    ] + [
        (frequency_name(name), name, frequency_name(name), "frequency")
        for name in encoded.frequency_columns
    ]
    stored_names = [row[0] for row in column_metadata]
    means = encoded.tables.map(
        lambda df: aggregate_columns(df, stored_names, mean_value=F.avg("value"))
    )
    metadata_df = create_literal_table(
        spark,
        column_metadata,
        "column_name string, source_column string, encoded_column string, encoding string",
    )
    report_df = means.stacked().join(metadata_df, "column_name")
    return report_df.select(
        SPLIT, "source_column", "encoded_column", "encoding", "mean_value"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feature matrices directly from the joined tables and return feature means per split."""
    encoded = encode.encode(
        joined_splits(*read_payment_splits(spark, data_dir)).map(fill_sentinel)
    )
    names = feature_names(encoded.tables.train)
    if feature_names(encoded.tables.test) != names:
        raise SchemaError("train and test have different features")
    vector = double_array(names).alias(FEATURES_COLUMN)
    matrices = encoded.tables.map(lambda df: df.select("*", vector).drop(*names))
    means_df = (
        write_splits(matrices, scratch_location(spark, "matrices"))
        .stacked()
        .select(SPLIT, F.posexplode(FEATURES_COLUMN).alias("feature_position", "value"))
        .groupBy("feature_position")
        .agg(
            *(
                F.avg(F.when(F.col(SPLIT) == split, F.col("value"))).alias(
                    f"{split}_mean"
                )
                for split in SPLIT_NAMES
            )
        )
    )
    dummy_names = {dummy.stored_name: dummy.name for dummy in encoded.one_hot.dummies}
    metadata_df = create_literal_table(
        spark,
        [
            (i, dummy_names.get(name, name), name in dummy_names)
            for i, name in enumerate(names)
        ],
        "feature_position int, feature_name string, is_dummy boolean",
    )
    is_absent = F.col("is_dummy") & (F.coalesce("test_mean", F.lit(0.0)) == 0)
    report_df = metadata_df.join(means_df, "feature_position").withColumn(
        "absent_in_test", is_absent
    )
    return report_df.drop("is_dummy")
