"""Test license detection against hand-labelled notices and a brute-force phrase search."""

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskloom.llm.license_rules import NAME, RULES, VERSION, LicenseRule
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.queries import license_report
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus, get_executed_plan

BASE_LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "CC BY 4.0, and photos CC-BY.": ["cc-by", "cc-by-4.0"],
    "the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "the GNU Affero General Public License": ["agpl"],
    "under the GNU General Public License, version 2, or any later version": [
        "gpl-2.0-or-later"
    ],
    "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.\nAll rights reserved.": ["mit", "reserved"],
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": ["cc-by-nc-nd"],
    "Tous droits réservés": ["reserved"],
    "Wir fahren mit Lizenz; the general public is reserved; acc by": [],
}


def expected_license_stats(doc_id, text):
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first_start = min(starts, default=None)
    last_start = max(starts, default=None)
    return doc_id, len(tokens), len(matches), first_start, last_start, labels


def test_counts_base_phrases_at_any_position(spark, folder_of):
    texts = [
        *NOTICES,
        "cc by " * 5_000,
        "cc cc\n--BY by",
        "écc by cc byé",
        "ALL_RIGHTS<reserved",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    report_df = license_report(spark, folder_of(rows))
    assert row_multiset(report_df, *report_df.columns[:6]) == Counter(
        expected_license_stats(*row) for row in rows
    )
    assert row_multiset(report_df.where("doc_id IN (0, 9001)"), "labels", "score") == {
        ("cc-by,cc-by-nc-sa", 0.8): 1,
        ("", 0.0): 1,
    }
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(report_df))


def test_most_specific_rule_determines_license(spark):
    scans_df = scan_licenses(corpus(spark, list(enumerate(NOTICES))))
    assert [row.licenses for row in scans_df.orderBy("doc_id").collect()] == list(
        NOTICES.values()
    )


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    rules = [
        LicenseRule("inner", NAME, "b", "b"),
        LicenseRule("outer", NAME, "b", "a b c"),
        LicenseRule("twin", NAME, "c", "a b c"),
        LicenseRule("overlapping", NAME, "d", "c d"),
        LicenseRule("weak", NAME, "x", "x y z"),
        LicenseRule("strong", VERSION, "z", "z"),
        LicenseRule("gated", VERSION, "absent", "a"),
    ]
    (scan,) = scan_licenses(corpus(spark, [(1, "a b c d - x y z")]), rules).collect()
    assert {(d.label, d.start, d.stop, d.suppressed) for d in scan.detections} == {
        ("outer", 0, 3, False),
        ("twin", 0, 3, True),
        ("inner", 1, 2, True),
        ("overlapping", 2, 4, False),
        ("weak", 4, 7, True),
        ("strong", 6, 7, False),
    }


@pytest.fixture(scope="module")
def examples():
    """Generate a few texts matching each rule's pattern, as ``(rule_no, text)`` rows."""
    rows = []
    for rule_no, rule in enumerate(RULES):

        @settings(
            max_examples=4, database=None, suppress_health_check=list(HealthCheck)
        )
        @given(st.just(rule_no), st.from_regex(rule.pattern, fullmatch=True))
        def collect_examples(rule_index, text):
            rows.append((rule_index, text))

        collect_examples()
    return rows


def test_keyword_prefilter_has_no_false_negatives(spark, examples):
    assert len(set(RULES)) == len(RULES) > 200
    scans_df = scan_licenses(corpus(spark, examples))
    false_negatives = scans_df.where(
        "NOT array_contains(detections.rule_no, int(doc_id))"
    ).collect()
    assert [RULES[row.doc_id] for row in false_negatives] == []
