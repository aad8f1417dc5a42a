"""CSV readers and writers for exchanging typed tables and scores with other systems."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.errors import DataQualityError
from riskloom.operators.checks import check_same_row_count
from riskloom.schema import KEY
from riskloom.sources.outputs import current_version, new_version

# Standard quoting and no trimming. An explicit line separator stops Spark from rewriting line
# breaks inside quoted fields.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
_RECORDS_PER_FILE = 200_000

# The header that consumers of the score file expect.
SCORE_FILE_SCHEMA = "TransactionID bigint, isFraud double"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with headers, in a format that round-trips through ``read_csv``."""
    df.write.options(**_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing if a header does not match the schema.

    Only an unquoted empty field is null. Spark also reads text equal to ``nullValue`` (by default
    the empty string) as null, so that option is set to a value that cannot occur in the data.
    """
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, enforceSchema=False
    )
    return reader.option("nullValue", uuid.uuid4().hex).csv(folder)


def publish_csv(df: DataFrame, location: str) -> DataFrame:
    """Publish a table as CSV after validating the written row count, and return it as read back."""
    with new_version(df.sparkSession, location) as folder:
        write_csv(df, folder)
        written = read_csv(df.sparkSession, folder, df.schema)
        check_same_row_count(df, written, folder)
    return written


def _read_score_files(spark: SparkSession, folder: str) -> DataFrame:
    scores = spark.read.csv(folder, SCORE_FILE_SCHEMA, header=True, mode="FAILFAST")
    return scores.toDF(KEY, "probability")


def write_scores(
    scores: DataFrame, location: str, n_rows: int, recipe: str = ""
) -> DataFrame:
    """Publish a score file that must have ``n_rows`` rows, and return it as read back."""
    spark = scores.sparkSession
    header = StructType.fromDDL(SCORE_FILE_SCHEMA).names
    with new_version(spark, location, recipe) as folder:
        scores.select(KEY, "probability").toDF(*header).write.csv(folder, header=True)
        written = _read_score_files(spark, folder)
        if (n_written := written.count()) != n_rows:
            raise DataQualityError(
                f"{folder} has {n_written} scores, expected {n_rows}"
            )
    return written


def read_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read the published score file as ``(transaction_id, probability)``."""
    return _read_score_files(spark, current_version(spark, location))
