"""Test the run-length index and passage deduplication against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.passage_dedup import remove_repeated_passages
from riskloom.llm.queries import repeated_passages
from riskloom.llm.run_index import RunIndex
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus, generate_text

STRINGS = st.lists(st.text("ab\0", max_size=30).map(str.encode), min_size=1, max_size=6)


@given(STRINGS)
def test_matching_statistics_agree_with_suffix_array(strings):
    terminated = [(*string, i - len(strings)) for i, string in enumerate(strings)]
    suffixes = [string[i:] for string in terminated for i in range(len(string))]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lengths, sources = RunIndex.build(strings).matching_statistics()
    for previous, position in list(zip(suffix_array, suffix_array[1:]))[
        len(strings) - 1 :
    ]:
        common_prefix = os.path.commonprefix([suffixes[previous], suffixes[position]])
        assert (lengths[position], sources[position]) == (len(common_prefix), previous)


@given(STRINGS, st.integers(1, 6))
def test_first_occurrences(strings, width):
    windows = [
        string[i : i + width] for string in strings for i in range(len(string) + 1)
    ]
    expected = [
        len(window) == width and window not in windows[:i]
        for i, window in enumerate(windows)
    ]
    assert RunIndex.build(strings).first_occurrences(width).tolist() == expected


def test_repetitive_corpus_has_few_runs():
    text = generate_text(0, 200).encode()
    assert len(RunIndex.build([text] * 50).first_rows) <= len(text) + 50


def brute_force_passage_dedup(rows, width):
    """Return the ID, byte length, removed spans and remaining bytes for each row."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                mask[i : i + width] = b"x" * width
            seen.add(data[i : i + width])
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results[row] = (
            row[0],
            len(data),
            spans,
            bytes(b for b, masked in zip(data, mask) if not masked),
        )
    return [results[row] for row in rows]


def test_report_matches_brute_force_dedup(spark, folder_of, tiny_dir):
    passage = generate_text("passage", 60, "de")
    digits = "".join(map(str, range(1000, 1100)))
    texts = [
        f"{generate_text(i, i)} {passage} {generate_text(-i, 30)}" for i in range(40)
    ]
    texts += [
        digits[:100],
        f"<{digits[:100]}>",
        digits[200:299],
        f"<{digits[200:299]}>",
    ]
    texts += [
        digits[300:350],
        digits[350:],
        digits[300:],
        "z" * 100,
        "y" * 101,
        "ab " * 60_000,
    ]
    texts += [f"{generate_text('far', 20_000)} {generate_text('far', 20_000)}"]
    texts += [
        row.text
        for row in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()
    ]
    rows = [*enumerate(texts), (None, passage), *EDGE_CASE_ROWS]
    expected = Counter(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_passage_dedup(rows, 100)
    )
    assert row_multiset(repeated_passages(spark, folder_of(rows))) == expected


@pytest.mark.parametrize(
    ("width", "max_variants"), [(1, 100), (12, 10_000), (12, 3), (25, 1)]
)
def test_dedup_is_exact_with_short_windows_and_skewed_anchors(
    spark, width, max_variants
):
    rng = random.Random(width)
    rows = [(i, "".join(rng.choices(["ab", "ba", "aaaé"], k=i))) for i in range(80)]
    deduped_rows = remove_repeated_passages(
        corpus(spark, rows), width, max_variants
    ).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_rows
    ]
    assert sorted(actual) == brute_force_passage_dedup(rows, width)


def test_dedup_is_exact_for_boilerplate_with_many_boundary_variants(spark):
    notice = generate_text("notice", 40, "es")
    rows = [
        (i, f"{generate_text(i, 20)} {i % 7}{notice}{i % 5} {generate_text(-i, 20)}")
        for i in range(150)
    ]
    rows += [(150 + i, f"{i}{'-' * (100 + i)}{i}") for i in range(30)]
    deduped_rows = remove_repeated_passages(
        corpus(spark, rows), max_variants=4
    ).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_rows
    ]
    assert sorted(actual) == brute_force_passage_dedup(rows, 100)
