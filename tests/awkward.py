"""Generate a copy of the payment tables with synthetic edge-case values injected."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import TABLES

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    "-9999",
    '"',
    '""',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines\r",
    "\tled by a tab",
    "\u3000wide\xa0gap",
    "#hash",
    "\uff5a",
    "\U0001f98a fox",
]

# Values that overwrite randomly sampled rows in each column.
EDGE_CASE_VALUES = {
    "transaction_dt": [0, -1, -86_401, 86_399, 604_800],
    "transaction_amt": [0.0, -5.5, 110.0, 12_345_678.125],
    "product_cd": ["c", "C "],
    "card1": [0, None, -9999, 90_000_000],
    "card4": ["Quillon", "QUILLON", "it's `odd`.", "-9999", "\uff5a", "\U0001f98a"],
    "addr1": [264.0, 264.5, -9999.0, 12_000_000.0],
    "addr2": [None, 0.0005],
    "p_emaildomain": [
        ".example",
        "nodot",
        "",
        "-9999",
        "Postwren.example",
        "postwren.example ",
    ],
    "v12": [0.5, -0.0],
    "device_type": ["Desktop", ""],
    "device_info": EDGE_CASE_STRINGS,
}

# Non-null values to keep per column: none, one, or so few in train that cleaning drops the column.
NON_NULL_COUNTS = {
    "train_transaction": {"c14": 0, "v5": 0, "dist1": 1, "m9": 0, "r_emaildomain": 30},
    "test_transaction": {"d1": 0},
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Write the edge-case tables with shuffled rows and IDs that collide if cast to double."""
    rng = random.Random(7)
    for table_name in TABLES:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        key_column = table.column_names[0]
        rows = list({row[key_column]: row for row in table.to_pylist()}.values())
        rng.shuffle(rows)
        for row in rows:
            row["transaction_id"] += 2**62
        for column in table.column_names:
            values = EDGE_CASE_VALUES.get(column, [])
            for row, value in zip(rng.sample(rows, len(values)), values):
                row[column] = value
        for column, n_non_null in NON_NULL_COUNTS.get(table_name, {}).items():
            for row in [row for row in rows if row[column] is not None][n_non_null:]:
                row[column] = None
        if table_name.endswith("feed"):
            rows += rows[:5] + rows[:1] * 20
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )
