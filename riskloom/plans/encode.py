"""Stage 3: encode string columns and align the feature columns of train and test."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import SchemaError
from riskloom.functions.sql_text import quoted
from riskloom.operators.columns import require_columns, text_columns, exclude_columns
from riskloom.operators.encoding import Frequencies, OneHot
from riskloom.plans.prepare import make_row_count_check
from riskloom.schema import KEY, LABEL
from riskloom.sources.outputs import read_splits, write_splits
from riskloom.splits import Splits


class EncodingResult(NamedTuple):
    """The encoded tables, the fitted one-hot encoder, and the frequency-encoded column names."""

    tables: Splits
    one_hot: OneHot
    frequency_columns: list[str]


def align_to_train(splits: Splits) -> Splits:
    """Align the test split to the train columns and their order, excluding the label."""
    columns = exclude_columns(splits.train.columns, [LABEL])
    require_columns(splits.test, columns)
    return splits._replace(test=splits.test.selectExpr(*map(quoted, columns)))


def encode(features: Splits) -> EncodingResult:
    """One-hot encode low-cardinality string columns and frequency encode the rest.

    The one-hot encoder is fitted on train; frequencies are computed per split.
    """
    one_hot = OneHot.fit(features.train)
    frequency_columns = exclude_columns(text_columns(features.train), one_hot.columns)

    def encode_split(df: DataFrame) -> DataFrame:
        encoded = Frequencies.fit(df, frequency_columns, KEY).transform(
            one_hot.transform(df)
        )
        if unencoded_columns := text_columns(encoded):
            raise SchemaError(f"text columns were not encoded: {unencoded_columns}")
        return encoded

    return EncodingResult(
        align_to_train(features).map(encode_split), one_hot, frequency_columns
    )


def encode_features(
    spark: SparkSession, source: str, output: str, recipe: str = ""
) -> EncodingResult:
    """Encode the feature tables published at ``source`` and publish the result."""
    features = read_splits(spark, source)
    encoded = encode(features)
    written = write_splits(
        encoded.tables, output, make_row_count_check(features), recipe
    )
    return encoded._replace(tables=written)
