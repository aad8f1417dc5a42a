"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing ly wh".split(),
    "de": "sch ung keit ein ber ach lich ver zu ü ä pf tz ge".split(),
    "es": "ción ado que os ll rr ja ñ mente ez í ga bo ue".split(),
}


def words(seed, n, lang="en"):
    rng = random.Random(f"{seed}:{lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)
    ]


def generate_text(seed, n, lang="en"):
    return " ".join(words(seed, n, lang))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "ÄÖ İstanbul KK ß 😀 no break\x00nul \x1c\x85 日本語"),
    (None, generate_text("no id", 70)),
    (None, None),
    (9005, generate_text("repeated row", 80)),
    (9005, generate_text("repeated row", 80)),
    (9006, generate_text("shared id", 60)),
    (9006, generate_text("same id, other text", 60)),
    (-(2**63), "one"),
    (9007, generate_text("very long", 60_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row digest winner kept score size node doc_hash doc_order copies repeat_no _place a.b"


def corpus(spark, rows, n_partitions=3):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[i] if i < len(row) else None for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES.split()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def row_multiset(df, *columns):
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
