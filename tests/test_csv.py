"""Test raw CSV ingestion, type inference, and lossless CSV round trips."""

import csv
import re

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from riskloom.errors import DataQualityError, SchemaError
from riskloom.operators.columns import create_literal_table
from riskloom.plans.ingest import REQUIRED_COLUMNS, ingest
from riskloom.queries import loading
from riskloom.sources.csv_lines import (
    infer_columns,
    read_lines,
    read_with_inferred_types,
)
from riskloom.sources.csv_tables import publish_csv, read_csv, write_csv
from riskloom.sources.inputs import (
    IDENTITY_SCHEMAS,
    TRANSACTION_SCHEMAS,
    normalize_names,
)
from riskloom.sources.outputs import read_table
from tests.awkward import EDGE_CASE_STRINGS

MISSING = {"", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"}
HEADER = "TransactionID,isFraud,x,t"


def load(lines_df, output_dir):
    schema = StructType.fromDDL(
        "transaction_id bigint, is_fraud int, x double, t string"
    )
    return ingest(lines_df, {"train": schema, "test": schema}, str(output_dir))


def make_lines_df(spark, *lines, split="train"):
    rows = [
        (line_no, split, "a.csv", line_no, text)
        for line_no, text in enumerate(lines, 1)
    ]
    schema = "line_id bigint, split_name string, file_name string, line_no bigint, line_text string"
    return create_literal_table(spark, rows, schema)


def split_strictly(text):
    try:
        return next(csv.reader([text.removesuffix("\r")], strict=True))
    except csv.Error:
        return []


def parse_strictly(text, schema):
    converters = {"long": int, "integer": int, "double": float, "string": str}
    try:
        record = {
            field.name: (
                None if cell in MISSING else converters[field.dataType.typeName()](cell)
            )
            for field, cell in zip(schema, split_strictly(text), strict=True)
        }
    except ValueError:
        return None
    return (
        None
        if any(record.get(name, 0) is None for name in REQUIRED_COLUMNS)
        else record
    )


@pytest.mark.parametrize(
    "query, table, schemas",
    [
        (loading.ingest_transaction_csv, "transaction_csv", TRANSACTION_SCHEMAS),
        (loading.ingest_identity_csv, "identity_csv", IDENTITY_SCHEMAS),
    ],
)
def test_ingestion_matches_stdlib_csv_parser(spark, small_dir, query, table, schemas):
    result_df = query(spark, small_dir)
    expected = []
    seen_keys = set()
    for line in (
        pd.read_parquet(f"{small_dir}/{table}.parquet")
        .sort_values("line_id")
        .itertuples()
    ):
        if line.line_no == 1 or line.line_text in ("", "\r"):
            continue
        row = {
            "line_id": line.line_id,
            "split_name": line.split_name,
            "status": "malformed",
        }
        if record := parse_strictly(line.line_text, schemas[line.split_name]):
            key = (line.split_name, record["transaction_id"])
            row |= record | {"null_fields": list(record.values()).count(None)}
            row["status"] = "repeat" if key in seen_keys else "loaded"
            seen_keys.add(key)
        expected.append(tuple(map(row.get, result_df.columns)))
    assert sorted(map(tuple, result_df.collect())) == expected


def test_malformed_and_duplicate_lines_are_quarantined(spark, tmp_path):
    valid_lines = [
        '1,0,1e3,"a,""b"""\r',
        '"+2","1","NA", padded ',
        '3,0,.5,""',
        "4,1,-5.,back\\",
    ]
    # These lines are intentionally malformed.
    malformed_lines = [
        "5,0,1.0",
        "5,0,1.0,a,",
        '5,0,1.0,"open',
        '5,0,1.0,"closed"early',
        '5,0,1.0,stray"quote',
        "5,0, 1.0,a",
        "5,0,1e999,a",
        "5,0,Infinity,a",
        "5,0,1d,a",
        "5,2,1.0,a",
        "5,,1.0,a",
        "5.0,0,1.0,a",
        "9223372036854775808,0,1.0,a",
        "null,0,1.0,a",
        " ",
    ]
    duplicate_lines = ["1,1,2.0,changed"] * 3
    lines_df = make_lines_df(
        spark,
        HEADER,
        "1,0,broken,a",
        *valid_lines,
        "",
        "\r",
        *malformed_lines,
        *duplicate_lines,
    )
    for _ in range(2):
        result = load(lines_df, tmp_path)
    assert sorted(read_table(spark, str(tmp_path), "train").collect()) == [
        (1, 0, 1000.0, 'a,"b"'),
        (2, 1, None, " padded "),
        (3, 0, 0.5, None),
        (4, 1, -5.0, "back\\"),
    ]
    quarantined_rows = (
        result.quarantine.orderBy("line_no").select("line_text", "status").collect()
    )
    malformed_rows = [
        (text, "malformed") for text in ["1,0,broken,a", *malformed_lines]
    ]
    assert quarantined_rows == malformed_rows + [
        (text, "repeat") for text in duplicate_lines
    ]


def test_quarantined_line_does_not_affect_same_line_in_another_split(spark, tmp_path):
    train_df = make_lines_df(spark, HEADER, "broken", "2,0,1.0,a")
    test_df = make_lines_df(spark, HEADER, "1,0,1.0,a", "1,0,1.0,again", split="test")
    result = load(train_df.union(test_df), tmp_path)
    assert result.tables["train"].collect() == [(2, 0, 1.0, "a")]
    assert result.tables["test"].collect() == [(1, 0, 1.0, "a")]
    quarantined_rows = result.quarantine.select(
        "split_name", "line_no", "status"
    ).collect()
    assert sorted(quarantined_rows) == [
        ("test", 3, "repeat"),
        ("train", 2, "malformed"),
    ]


def test_lines_from_unknown_split_are_malformed(spark, tmp_path):
    result = load(make_lines_df(spark, HEADER, "1,0,1.0,a", split="other"), tmp_path)
    assert result.statuses.collect() == [(2, "other", "malformed", None)]


def test_reordered_header_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="a.csv"):
        load(make_lines_df(spark, "transaction_id,x,is_fraud,t"), tmp_path)


def test_header_names_are_normalized_and_collisions_raise():
    raw_names = [
        "TransactionDT",
        "ProductCD",
        "P_emaildomain",
        "V12",
        "id-01",
        "id02",
        "id_03",
    ]
    expected = [
        "transaction_dt",
        "product_cd",
        "p_emaildomain",
        "v12",
        "id_01",
        "id_02",
        "id_03",
    ]
    assert normalize_names(raw_names) == expected
    with pytest.raises(SchemaError, match="id_01"):
        normalize_names(["id-01", "id_101"])


def test_infers_narrowest_compatible_types(spark):
    lines_df = make_lines_df(
        spark,
        'whole,gappy,"point",huge,padded,blank\r',
        '1,1,1.0,9223372036854775808, 1,"NA"',
        '"-2",None,2,1,1,',
        "text,is,ignored,on,short",
        'text,is,ignored,with,open,"quote',
    )
    assert infer_columns(lines_df).orderBy("column_position").drop(
        "split_name"
    ).collect() == [
        (1, "whole", "bigint", 2, 0),
        (2, "gappy", "double", 1, 1),
        (3, "point", "double", 2, 0),
        (4, "huge", "double", 2, 0),
        (5, "padded", "string", 2, 0),
        (6, "blank", "double", 0, 2),
    ]
    header_only_df = infer_columns(make_lines_df(spark, "only"))
    assert header_only_df.collect() == [("train", 1, "only", "double", 0, 0)]


def test_files_without_schema_are_read_with_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,id-01,a.note\r\n1,NA,"x,y"\r\n\r\n2,7,None\r\n')
    df = read_with_inferred_types(spark, str(tmp_path))
    assert df.dtypes == [("id", "bigint"), ("id-01", "double"), ("a.note", "string")]
    assert sorted(df.collect()) == [(1, None, "x,y"), (2, 7.0, None)]
    (tmp_path / "b.csv").write_text("id,id-01,a.note\n3,1\n")
    with pytest.raises(DataQualityError, match="line 2 of .*b.csv"):
        read_with_inferred_types(spark, str(tmp_path))


def test_infers_schema_of_raw_files(spark, small_dir):
    expected = []
    for table in ("transaction_csv", "identity_csv"):
        lines_pdf = pd.read_parquet(f"{small_dir}/{table}.parquet").sort_values(
            "line_id"
        )
        for split, split_pdf in lines_pdf.groupby("split_name"):
            names = split_strictly(split_pdf.line_text[split_pdf.line_no == 1].iloc[0])
            records = map(split_strictly, split_pdf.line_text[split_pdf.line_no > 1])
            columns = zip(*(record for record in records if len(record) == len(names)))
            for position, (name, cells) in enumerate(zip(names, columns), 1):
                values = [cell for cell in cells if cell not in MISSING]
                dtype = (
                    "bigint"
                    if all(re.fullmatch(r"-?\d+", c) for c in cells)
                    else "double"
                )
                if pd.to_numeric(pd.Series(values), errors="coerce").isna().any():
                    dtype = "string"
                counts = (len(values), len(cells) - len(values))
                expected.append((table, split, position, name, dtype, *counts))
    assert sorted(loading.infer_csv_schema(spark, small_dir).collect()) == sorted(
        expected
    )


def test_line_numbers_are_consecutive_across_file_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}{n}\n" for n in range(1, 201))
        )
    lines = read_lines(spark, str(tmp_path), "train").orderBy("line_id").collect()
    assert [line.line_id for line in lines] == list(range(1, 401))
    expected = [(n, f"{name}{n}") for name in "ab" for n in range(1, 201)]
    assert [(line.line_no, line.line_text) for line in lines] == expected


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        *EDGE_CASE_STRINGS,
        "\r",
        "\n",
        "nul\x00byte",
        "\ufeffmark",
        "long " * 5000,
    ]
    doubles = [None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    rows = [(2**63 - 1 - i, text, doubles[i % 4]) for i, text in enumerate(texts)]
    df = create_literal_table(spark, rows, "id bigint, text string, number double")
    assert sorted(publish_csv(df, str(tmp_path)).collect(), reverse=True) == rows


def test_read_csv_raises_on_column_order_mismatch(spark, tmp_path):
    df = spark.range(2).selectExpr("id AS a", "id AS b")
    write_csv(df, str(tmp_path / "table"))
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path / "table"), df.select("b", "a").schema).count()
