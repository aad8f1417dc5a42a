"""Filter documents with a cascade of quality rules that short-circuits on the first failure.

Each rule's cost and rejections are profiled on a sample, and the rules are ordered by rejections
per second. The order affects the runtime and which rule is reported when several fail, but never
whether a document is kept.

Words are separated by ASCII whitespace. Null or empty text has no words and is rejected as too
short. Each row is evaluated independently, using only its text.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import Columns, map_texts
from riskloom.llm.frames import text_bytes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_DOCS = 2_000

_SYMBOLS = b"#*$%&|<>"
_ASCII_UPPERCASE = bytes(range(0x41, 0x5B))
_DIGITS = b"0123456789"
_CONTROL_BYTES = bytes([*range(0x09), *range(0x0E, 0x20), 0x7F])
_SPACES_AND_CONTINUATIONS = bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])
_BULLETS = (b"- ", b"* ", "•".encode(), "·".encode())
_ELLIPSES = (b"...", "…".encode())
_REPLACEMENT_CHAR = "\ufffd".encode()
_ALPHA_WORD_PATTERN = re.compile(rb"[A-Za-z\x80-\xff]\S*")


class TextMetrics:
    """Metrics for a UTF-8 text, computed lazily and cached for reuse across rules."""

    def __init__(self, data: bytes):
        self.data = data

    def count_bytes(self, byte_values: bytes) -> int:
        """Count the bytes of the text that appear in ``byte_values``."""
        return len(self.data) - len(self.data.translate(None, byte_values))

    def line_share(self, predicate: Callable[[bytes], bool]) -> float:
        """Return the fraction of non-blank lines that satisfy ``predicate`` after stripping."""
        return sum(predicate(line.strip()) for line in self.lines) / max(
            len(self.lines), 1
        )

    @cached_property
    def words(self) -> list[bytes]:
        """The whitespace-separated words, in order."""
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.data) - self.count_bytes(_SPACES_AND_CONTINUATIONS)

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbol characters typical of markup and tables."""
        return self.count_bytes(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by word trigrams that occur more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = (
            np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
        )
        return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


Rules = Mapping[str, Callable[[TextMetrics], bool]]

# Each rule returns True to reject the text. Most follow the filters of Rae et al. (2021).
RULES: Rules = {
    "too_short": lambda text: text.n_words < MIN_WORDS,
    "repeated_phrases": lambda text: 100 * text.n_repeat_words
    > MAX_REPEAT_PERCENT * text.n_words,
    "repeated_lines": lambda text: text.n_dup_lines > 0.5 * len(text.lines),
    "symbols": lambda text: text.n_symbols > 0.1 * text.n_words,
    "word_length": lambda text: not 2 * text.n_words
    <= text.word_chars
    <= 12 * text.n_words,
    "few_letters": lambda text: len(_ALPHA_WORD_PATTERN.findall(text.data))
    < 0.7 * text.n_words,
    "capitals": lambda text: text.count_bytes(_ASCII_UPPERCASE) > 0.5 * text.word_chars,
    "digits": lambda text: text.count_bytes(_DIGITS) > 0.4 * text.word_chars,
    "bullet_lines": lambda text: text.line_share(lambda line: line.startswith(_BULLETS))
    > 0.9,
    "cut_off_lines": lambda text: text.line_share(lambda line: line.endswith(_ELLIPSES))
    > 0.5,
    "control_characters": lambda text: text.count_bytes(_CONTROL_BYTES)
    > 0.01 * len(text.data),
    "broken_encoding": lambda text: text.data.count(_REPLACEMENT_CHAR)
    > 0.01 * len(text.data),
    "placeholder": lambda text: b"lorem ipsum" in text.data.lower(),
}


def first_failed_rule(text: TextMetrics, cascade: Rules) -> str | None:
    """Return the name of the first rule that rejects the text, if any; later rules are skipped."""
    return next((name for name, rule in cascade.items() if rule(text)), None)


def order_rules(
    seconds: Mapping[str, float], failure_counts: Mapping[frozenset, int]
) -> list[str]:
    """Greedily order rule names by rejections per second, given text counts per set of failed rules.

    Only texts that pass all earlier rules count towards a rule, so redundant rules rank lower.
    Ties are broken by lower cost, then by name.
    """
    order, remaining_rules, remaining_counts = [], dict(seconds), dict(failure_counts)

    def sort_key(name: str) -> tuple:
        n_rejected = sum(
            count for failed, count in remaining_counts.items() if name in failed
        )
        return -n_rejected / max(seconds[name], 1e-9), seconds[name], name

    while remaining_rules:
        order.append(min(remaining_rules, key=sort_key))
        del remaining_rules[order[-1]]
        remaining_counts = {
            failed: count
            for failed, count in remaining_counts.items()
            if order[-1] not in failed
        }
    return order


def plan_cascade(
    docs: DataFrame, rules: Rules = RULES, sample_size: int = SAMPLE_DOCS
) -> Rules:
    """Order the rules for this corpus by profiling them on roughly ``sample_size`` documents."""

    def profile_rules(texts: list[bytes]) -> Columns:
        failed_rules, seconds = [[] for _ in texts], []
        for name, rule in rules.items():
            start_time = time.thread_time()
            for failed, data in zip(failed_rules, texts):
                if rule(TextMetrics(data)):
                    failed.append(name)
            seconds.append((time.thread_time() - start_time) / len(texts))
        return {"broken": failed_rules, "seconds": [seconds] * len(texts)}

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    profiles = map_texts(
        sample, profile_rules, "broken array<string>, seconds array<double>", keep=[]
    )
    costs = F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules))))
    groups = (
        profiles.groupBy("broken")
        .agg(F.count("*").alias("n"), costs.alias("costs"))
        .collect()
    )
    seconds = {
        name: sum(group.costs[i] for group in groups) for i, name in enumerate(rules)
    }
    failure_counts = {frozenset(group.broken): group.n for group in groups}
    return {name: rules[name] for name in order_rules(seconds, failure_counts)}


def evaluate_quality(
    docs: DataFrame, rules: Rules = RULES, measures: Sequence[str] = ()
) -> DataFrame:
    """Return ``(doc_id, *measures, rejected_by)``, where ``rejected_by`` is null if all rules pass.

    ``measures`` names the ``TextMetrics`` counts to report for every document, rejected or not.
    """
    cascade = plan_cascade(docs, rules)

    def evaluate_batch(texts: list[bytes]) -> Columns:
        rows = [
            (
                *(getattr(text, name) for name in measures),
                first_failed_rule(text, cascade),
            )
            for text in map(TextMetrics, texts)
        ]
        return dict(zip([*measures, "rejected_by"], zip(*rows)))

    schema = ", ".join([*(f"{name} long" for name in measures), "rejected_by string"])
    return map_texts(docs, evaluate_batch, schema)


def drop_low_quality(docs: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the rows that pass every rule, without shuffling them."""
    cascade = plan_cascade(docs, rules)

    @F.arrow_udf("boolean")
    def passes_all_rules(texts: pa.Array) -> pa.Array:
        passed = [
            first_failed_rule(TextMetrics(text.as_py()), cascade) is None
            for text in texts
        ]
        return pa.array(passed, pa.bool_())

    return docs.filter(passes_all_rules(text_bytes()))
