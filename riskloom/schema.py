"""Column names and schemas of the payment tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

KEY = "transaction_id"
LABEL = "is_fraud"
TIME = "transaction_dt"
AMOUNT = "transaction_amt"
PRODUCT = "product_cd"
SPLIT = "split_name"
DELIVERY = "delivery_id"
RECEIVED = "received_dt"


def _numbered_columns(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(1, count + 1)]


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


CARD_COLUMNS = _numbered_columns("card", 6)
EMAIL_COLUMNS = ["p_emaildomain", "r_emaildomain"]
DEVICE_COLUMNS = ["device_type", "device_info"]
COUNT_COLUMNS = _numbered_columns("c", 14)
V_COLUMNS = _numbered_columns("v", 339)

# Suffixes of the string-typed ``id_NN`` identity columns; the rest are doubles.
_STRING_ID_COLUMN_NUMBERS = {12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38}

TRAIN_TRANSACTION = StructType(
    _fields(LongType(), KEY)
    + _fields(IntegerType(), LABEL)
    + _fields(LongType(), TIME)
    + _fields(DoubleType(), AMOUNT)
    + _fields(StringType(), PRODUCT)
    + _fields(LongType(), "card1")
    + _fields(DoubleType(), "card2", "card3")
    + _fields(StringType(), "card4")
    + _fields(DoubleType(), "card5")
    + _fields(StringType(), "card6")
    + _fields(DoubleType(), "addr1", "addr2", "dist1", "dist2")
    + _fields(StringType(), *EMAIL_COLUMNS)
    + _fields(DoubleType(), *COUNT_COLUMNS, *_numbered_columns("d", 15))
    + _fields(StringType(), *_numbered_columns("m", 9))
    + _fields(DoubleType(), *V_COLUMNS)
)
TEST_TRANSACTION = StructType(
    [field for field in TRAIN_TRANSACTION if field.name != LABEL]
)
IDENTITY = StructType(
    _fields(LongType(), KEY)
    + [
        StructField(
            f"id_{number:02d}",
            StringType() if number in _STRING_ID_COLUMN_NUMBERS else DoubleType(),
        )
        for number in range(1, 39)
    ]
    + _fields(StringType(), *DEVICE_COLUMNS)
)
TRANSACTION_FEED = StructType(
    _fields(LongType(), DELIVERY, RECEIVED) + TEST_TRANSACTION.fields
)
IDENTITY_FEED = StructType(_fields(LongType(), DELIVERY, RECEIVED) + IDENTITY.fields)
