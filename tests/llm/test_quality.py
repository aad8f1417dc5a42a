"""Test quality metrics against a reference implementation, and rule ordering in the cascade."""

import re
from collections import Counter

import pytest

from riskloom.llm.quality import (
    RULES,
    TextMetrics,
    drop_low_quality,
    first_failed_rule,
    order_rules,
    plan_cascade,
)
from riskloom.llm.queries import quality_report
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus, generate_text, words

# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(2, 10)] * 9),
    "repeated_lines": generate_text(3, 90) + "\nmenu" * 9,
    "symbols": " | ".join(words(4, 80)),
    "word_length": " ".join(word * 9 for word in words(5, 80)),
    "few_letters": " ?! ".join(words(6, 80)),
    "capitals": generate_text(7, 80).upper(),
    "digits": " ".join(f"a{7919 * i}" for i in range(80)),
    "bullet_lines": "\n".join(f"• {generate_text(i, 9)}" for i in range(9)),
    "cut_off_lines": "\n".join(f"{generate_text(i, 9)}..." for i in range(9)),
    "control_characters": "\x01 ".join(words(8, 80)),
    "broken_encoding": "� ".join(words(9, 80)),
    "placeholder": "Lorem ipsum " + generate_text(10, 80),
}


def expected_quality_metrics(doc_id, text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    text = text or ""
    tokens = re.findall(word_pattern, text)
    lines = text.split("\n")
    trigram_counts = Counter(tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2))
    repeat_starts = [
        i
        for i in range(len(tokens) - 2)
        if trigram_counts[tuple(tokens[i : i + 3])] > 1
    ]
    n_repeated_tokens = len({i + offset for i in repeat_starts for offset in range(3)})
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            line in lines[:i]
            for i, line in enumerate(lines)
            if re.search(word_pattern, line)
        ),
        n_repeated_tokens,
        len(tokens) < 50 or 2 * n_repeated_tokens > len(tokens),
    )


def test_metrics_match_reference_implementation(spark, folder_of):
    half_repeated = " ".join(["x"] * 25 + [f"w{i}" for i in range(25)])
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "a a a a",
        "a b c A b c",
        "a\n \n \na\na\r\n",
        half_repeated,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    report_df = quality_report(spark, folder_of(rows))
    assert row_multiset(report_df.drop("kept")) == Counter(
        expected_quality_metrics(*row) for row in rows
    )
    assert report_df.filter("base_failed AND kept").isEmpty()


@pytest.mark.parametrize("name", RULES)
def test_each_rule_rejects_low_quality_text_and_accepts_prose(name):
    assert RULES[name](TextMetrics(LOW_QUALITY_TEXTS[name].encode()))
    assert not any(
        RULES[name](TextMetrics(generate_text(0, 200, lang).encode()))
        for lang in ("en", "de", "es")
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cost_seconds = {
        "dear": 10.0,
        "cheap": 1.0,
        "shadowed": 1.1,
        "idle": 0.5,
        "rare": 2.0,
    }
    outcome_counts = {
        frozenset({"cheap", "shadowed", "dear"}): 30,
        frozenset({"dear"}): 40,
        frozenset({"rare"}): 2,
        frozenset(): 100,
    }
    assert order_rules(cost_seconds, outcome_counts) == [
        "cheap",
        "dear",
        "rare",
        "idle",
        "shadowed",
    ]


def test_plan_cascade_puts_cheap_selective_rule_first(spark):
    rules = {
        "slow": lambda metrics: sum(range(100_000)) > 0 and metrics.n_words < 5,
        "idle": lambda metrics: False,
        "quick": lambda metrics: metrics.n_words < 5,
    }
    docs_df = corpus(spark, [(i, generate_text(i, i % 10)) for i in range(60)])
    assert list(plan_cascade(docs_df, rules)) == ["quick", "idle", "slow"]


def test_cascade_short_circuits_on_first_rejection():
    assert (
        first_failed_rule(
            TextMetrics(b""), {"first": lambda _: True, "never": pytest.fail}
        )
        == "first"
    )


def test_drop_low_quality_keeps_only_prose_rows_unchanged(spark):
    docs_df = corpus(spark, [*enumerate(LOW_QUALITY_TEXTS.values()), *EDGE_CASE_ROWS])
    expected_df = docs_df.filter("doc_id > 9004 OR doc_id IS NULL AND text IS NOT NULL")
    assert row_multiset(drop_low_quality(docs_df)) == row_multiset(expected_df)


def test_quality_flags_match_sample_labels(spark, small_dir):
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    joined_df = (
        quality_report(spark, small_dir)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    assert set(row_multiset(joined_df, "quality", "kept")) == {(1, True), (0, False)}
