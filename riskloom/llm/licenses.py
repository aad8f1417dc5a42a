"""Licence detection with prioritized regex rules, implemented entirely in Spark SQL.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lower-cased. A rule's pattern is evaluated only on texts that contain its keyword. When detections
overlap, the lower-priority one is suppressed. At equal priority, a detection contained in another
is suppressed; for identical spans, the earlier rule takes precedence.

Rows are scanned independently, so no shuffle is required. A null or empty text has no words and
no detections.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import let, text_or_empty
from riskloom.llm.license_rules import CONFIDENCE, RULES, LicenseRule

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_TYPE = "struct<rule_no: int, label: string, priority: int, confidence: double, regex: string>"


def _filter_rules_by_keyword(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the rules whose keyword appears in ``words``."""
    rules_by_keyword = defaultdict(list)
    for rule_no, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append(
            {
                "rule_no": rule_no,
                "label": rule.label,
                "priority": rule.priority,
                "confidence": CONFIDENCE[rule.priority],
                "regex": f" ({rule.pattern})(?= )",
            }
        )
    rule_map = F.from_json(
        F.lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_TYPE}>>"
    )
    keywords = F.array_intersect(words, F.map_keys(rule_map))
    return F.flatten(F.transform(keywords, lambda keyword: rule_map[keyword]))


def _find_matches(text: Column, rule: Column) -> Column:
    """Find a rule's detections in normalized text by marking each match's first and last word."""

    def find_marker_positions(marked_words: Column, marker: str) -> Column:
        positions = F.transform(
            marked_words, lambda word, index: F.when(word.contains(marker), index)
        )
        return F.array_compact(positions)

    def build_detection(first_index: Column, last_index: Column) -> Column:
        return (
            rule.dropFields("regex")
            .withField("start", first_index - 1)
            .withField("stop", last_index)
        )

    return let(
        F.split(F.regexp_replace(text, rule.regex, F.lit(" <$1>")), " "),
        lambda words: F.zip_with(
            find_marker_positions(words, "<"),
            find_marker_positions(words, ">"),
            build_detection,
        ),
    )


def _suppresses(other: Column, current: Column) -> Column:
    """Return whether the ``other`` detection suppresses ``current``."""
    overlaps = (other.start < current.stop) & (current.start < other.stop)
    contains = (other.start <= current.start) & (current.stop <= other.stop)
    wins_tiebreak = (other.stop - other.start > current.stop - current.start) | (
        other.rule_no < current.rule_no
    )
    return overlaps & (other.priority > current.priority) | (
        (other.priority == current.priority) & contains & wins_tiebreak
    )


def _resolve_overlaps(per_rule: Column) -> Column:
    """Return all detections sorted by start position, each with a ``suppressed`` flag.

    At most one detection per rule starts at any word, so overlapping detections are within
    ``radius`` array positions of each other, and the cost is linear in the number of detections.
    """

    def flag_suppressed(detections: Column, radius: Column) -> Column:
        def flag_detection(current: Column, index: Column) -> Column:
            neighbours = F.slice(
                detections, F.greatest(index + 1 - radius, F.lit(1)), 2 * radius + 1
            )
            return current.withField(
                "suppressed",
                F.exists(neighbours, lambda other: _suppresses(other, current)),
            )

        return F.transform(detections, flag_detection)

    def compute_radius(detections: Column) -> Column:
        max_length = F.array_max(
            F.transform(detections, lambda detection: detection.stop - detection.start)
        )
        return max_length * F.size(per_rule)

    return let(
        F.array_sort(F.flatten(per_rule), lambda left, right: left.start - right.start),
        lambda detections: let(
            compute_radius(detections),
            lambda radius: flag_suppressed(detections, radius),
        ),
    )


def _detect_licenses(words: Column, rules: Sequence[LicenseRule]) -> Column:
    def apply_rules(text: Column) -> Column:
        matching_rules = F.filter(
            _filter_rules_by_keyword(words, rules),
            lambda rule: F.rlike(text, rule.regex),
        )
        return F.transform(
            F.sort_array(matching_rules), lambda rule: _find_matches(text, rule)
        )

    normalized_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    return let(let(normalized_text, apply_rules), _resolve_overlaps)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``(doc_id, n_words, detections, licenses, confidence)`` for every row.

    Each detection is ``(rule_no, label, priority, confidence, start, stop, suppressed)`` and spans
    the zero-based word range ``[start, stop)``. ``licenses`` holds the sorted, distinct labels of
    the unsuppressed detections, and ``confidence`` is their maximum, or 0 if there are none.
    """
    lowercase_text = F.translate(
        text_or_empty(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    scan_result = let(
        F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            _detect_licenses(words, rules).alias("detections"),
        ),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    return docs.select("doc_id", F.inline(F.array(scan_result))).withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "confidence": F.coalesce(
                F.array_max(unsuppressed["confidence"]), F.lit(0.0)
            ),
        }
    )
