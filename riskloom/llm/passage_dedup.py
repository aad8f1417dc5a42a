"""Remove every passage of at least ``min_bytes`` that also starts earlier in the corpus.

A corpus-wide index would not fit on one machine, so sliding windows of ``min_bytes`` are sharded
by content, and each shard gets its own run-length index:

1. A window's anchor (minimizer) is the minimum hash of its short substrings. Identical windows have
   the same anchor, and consecutive windows with the same anchor form a segment.
2. Segments with a repeated anchor are extracted and shuffled by anchor. Identical segments are
   deduplicated during the shuffle and indexed once, at their earliest location.
3. Matching statistics over each block of segments identify first occurrences. All other windows
   in those segments are duplicates, and the bytes they cover are removed.
4. A skewed anchor, with too many distinct segments for one block (e.g. at the edges of boilerplate),
   is split by re-segmenting with anchors of longer substrings, up to whole windows.

Hashes are used only for partitioning; matching compares bytes, so the result is exact. Occurrences
are ordered by ``doc_id``, then by start offset within a document. Null ids sort last, and different
texts with the same id sort by hash. Duplicate rows count as one document and get the same result.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    Columns,
    chain_hashes,
    map_texts,
    iter_text_chunks,
    find_true_runs,
)
from riskloom.llm.frames import (
    IDENTITY_COLUMNS,
    attach,
    identity,
    let,
    checkpoint_to_storage,
    stored_briefly,
    text_bytes,
)
from riskloom.llm.run_index import RunIndex

MIN_BYTES = 100
MAX_VARIANTS = 2_000

# Small enough that a block's index can be built within the CPU cache.
_BLOCK_BYTES = 80 * 1024
_SCAN_BYTES = 64 * 1024
_MAX_WINDOWS = 156
_LOCATION_COLUMNS = [*IDENTITY_COLUMNS, "start", "stop"]
_LOCATION_SCHEMA = "doc_order long, doc_hash long, start int, stop int"
_SEGMENT_SCHEMA = "start int, stop int, anchor long, periodic boolean"


def _anchor_spans(width: int) -> list[int]:
    """Return anchor substring lengths, from short (fewer segments) to long (more selective)."""
    return sorted({1 << (width // 6).bit_length(), width - width // 8, width})


def _sliding_reduce(combine: Callable, values: np.ndarray, length: int) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by doubling; the final halves may overlap."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _window_anchors(
    data: bytes, width: int, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it equals the hash of the window's first substring."""
    hashes = _sliding_reduce(
        chain_hashes, np.frombuffer(data, np.uint8).astype(np.uint64) + 1, span
    )
    anchors = _sliding_reduce(np.minimum, hashes, width - span + 1)
    return anchors, anchors == hashes[: len(anchors)]


def _segment_texts(texts: list[bytes], width: int, span: int) -> Columns:
    """Split texts into segments: ``[start, stop)`` runs of windows that share an ``anchor``.

    ``periodic`` marks segments whose anchor occurs at several positions; only these can contain the
    same window twice. ``known`` marks segments whose anchor repeats within this batch, and ``leads``
    marks the first segment for each anchor.
    """
    parts = [(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    for text_no, text in enumerate(texts):
        for offset in range(0, len(text) - width + 1, _SCAN_BYTES):
            chunk = text[offset : offset + _SCAN_BYTES + width - 1]
            anchors, anchor_at_start = _window_anchors(chunk, width, span)
            is_boundary = np.append(True, anchors[1:] != anchors[:-1])
            anchor_repeats = anchor_at_start & np.append(~is_boundary[1:], False)
            if anchor_repeats.any():
                indices = np.arange(len(anchors))
                is_boundary = (
                    indices - np.maximum.accumulate(indices * is_boundary)
                ) % _MAX_WINDOWS == 0
            starts = np.flatnonzero(is_boundary)
            bounds = starts + offset, np.append(starts[1:], len(anchors)) + offset
            is_periodic = np.logical_or.reduceat(anchor_repeats, starts)
            parts.append(
                (np.full(len(starts), text_no), *bounds, anchors[starts], is_periodic)
            )
    text_no, start, stop, anchor, is_periodic = map(np.concatenate, zip(*parts))
    _, first_indices, counts = np.unique(anchor, return_index=True, return_counts=True)
    is_repeated = np.ones(len(anchor), bool)
    is_first = np.zeros(len(anchor), bool)
    is_repeated[first_indices], is_first[first_indices] = counts > 1, True
    return {
        "text_no": text_no,
        "start": start,
        "stop": stop,
        "anchor": anchor.view(np.int64),
        "periodic": is_periodic,
        "known": is_repeated,
        "leads": is_first,
    }


def _find_candidate_segments(docs: DataFrame, width: int, span: int) -> DataFrame:
    """Collect each document's segments whose anchor occurs more than once.

    To avoid skew, all but an anchor's first segment in each chunk are salted, so a hot anchor sends
    only one row per chunk to the same task.
    """
    schema = f"{_SEGMENT_SCHEMA}, known boolean, leads boolean"
    salt = F.when(~F.col("leads"), F.hash("doc_hash", "start"))
    by_salted_anchor = Window.partitionBy("anchor", "salt")
    return checkpoint_to_storage(
        map_texts(
            docs,
            partial(_segment_texts, width=width, span=span),
            schema,
            keep=identity(),
        )
        .withColumn("salt", salt)
        .withColumn("n_places", F.count("*").over(by_salted_anchor))
        .filter((F.col("n_places") > 1) | F.col("known") | F.col("periodic"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.collect_set(F.struct("start", "stop", "anchor", "periodic")).alias(
                "suspects"
            )
        )
    )


def _extract_candidate_segments(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return one row per candidate segment, with its ``content``."""

    def add_content(text):
        return F.transform(
            "suspects",
            lambda segment: segment.withField(
                "content",
                F.substring(
                    text, segment.start + 1, segment.stop - segment.start + width - 1
                ),
            ),
        )

    return texts.join(candidates, IDENTITY_COLUMNS).select(
        *IDENTITY_COLUMNS, F.inline(let(F.col("text"), add_content))
    )


def _refine_segments(segments: DataFrame, width: int, span: int) -> DataFrame:
    """Regroup the same windows into shorter segments, using anchors of ``span``-byte substrings."""

    def split_segments(contents: list[bytes]) -> Columns:
        parts = _segment_texts(contents, width, span)
        locations = zip(parts["text_no"], parts["start"], parts["stop"] + width - 1)
        return {
            **parts,
            "content": [
                contents[text_no][start:end] for text_no, start, end in locations
            ],
        }

    texts = segments.withColumns(
        {"text": F.col("content").cast("string"), "shift": F.col("start")}
    )
    schema = f"{_SEGMENT_SCHEMA}, content binary"
    refined = map_texts(
        texts, split_segments, schema, [*IDENTITY_COLUMNS, "shift"], _BLOCK_BYTES
    )
    absolute_bounds = {name: F.col(name) + F.col("shift") for name in ("start", "stop")}
    return refined.withColumns(absolute_bounds).drop("shift")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each distinct segment and add ``n_variants`` per anchor."""
    # Materialize in text order: overlapping segments compress well, and the texts' shuffle files
    # can be released.
    with stored_briefly(segments) as materialized:
        variants = checkpoint_to_storage(
            materialized.groupBy("anchor", "content")
            .agg(F.min(F.struct(*_LOCATION_COLUMNS, "periodic")).alias("earliest"))
            .select("anchor", "content", "earliest.*")
        )
    counts = variants.groupBy("anchor").agg(F.count("*").alias("n_variants"))
    return attach(variants, counts, "anchor", "content")


def _index_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Index segments in blocks, keeping each anchor in one block. Input must be sorted by anchor."""

    def find_first_windows(block: list[tuple]) -> pa.RecordBatch:
        doc_order, doc_hash, start, _, contents = zip(*sorted(block))
        index = RunIndex.build(contents)
        starts, stops = find_true_runs(index.first_occurrences(width))
        segment_indices = np.searchsorted(index.ends, starts)
        shift = (np.array(start) - index.starts)[segment_indices]
        doc_keys = [
            np.array(values, np.int64)[segment_indices]
            for values in (doc_order, doc_hash)
        ]
        bounds = [(offsets + shift).astype(np.int32) for offsets in (starts, stops)]
        return pa.record_batch([*doc_keys, *bounds], _LOCATION_COLUMNS)

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    block, block_bytes = [], 0
    for _, anchor_rows in groupby(rows, itemgetter(3)):
        for row in anchor_rows:
            block.append(row)
            block_bytes += len(row[4])
        if block_bytes >= _BLOCK_BYTES:
            yield find_first_windows(block)
            block, block_bytes = [], 0
    if block:
        yield find_first_windows(block)


def _find_first_occurrences(
    segments: DataFrame, width: int, refinement_spans: Sequence[int], max_variants: int
) -> DataFrame:
    """Return the ranges of windows in these segments that are first occurrences.

    A non-periodic segment with a unique anchor cannot match anything and skips indexing. Anchors
    with too many variants for one block are refined. Whole-window anchors cannot be skewed, since
    their variants differ only in how many times they contain the window.
    """
    is_unique = (F.col("n_variants") == 1) & ~F.col("periodic")
    is_skewed = (
        ~is_unique & (F.col("n_variants") > max_variants)
        if refinement_spans
        else F.lit(False)
    )
    with stored_briefly(_deduplicate_segments(segments)) as variants:
        indexed = (
            variants.filter(~is_unique & ~is_skewed)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .select(*IDENTITY_COLUMNS, "start", "anchor", "content")
            .mapInArrow(partial(_index_blocks, width=width), _LOCATION_SCHEMA)
        )
        resolved = checkpoint_to_storage(
            indexed.union(variants.filter(is_unique).select(*_LOCATION_COLUMNS))
        )
        if variants.filter(is_skewed).isEmpty():
            return resolved
        refined = _refine_segments(
            variants.filter(is_skewed), width, refinement_spans[0]
        )
        return resolved.union(
            _find_first_occurrences(refined, width, refinement_spans[1:], max_variants)
        )


def _remove_duplicate_ranges(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Remove the bytes covered by candidate windows that are not first occurrences."""
    ranges_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for rows, texts in iter_text_chunks(batches):
        removed_ranges, deduped_texts = [], []
        for text, candidates, first_occurrences in zip(
            texts, rows["suspects"], rows["originals"]
        ):
            is_duplicate, removal_mask = np.zeros((2, len(text)), bool)
            for runs, value in ((candidates, True), (first_occurrences, False)):
                for start, stop in runs.as_py() or []:
                    is_duplicate[start:stop] = value
            for start, stop in zip(*find_true_runs(is_duplicate)):
                removal_mask[start : stop + width - 1] = True
            removed_ranges.append(list(zip(*find_true_runs(removal_mask))))
            deduped_texts.append(np.frombuffer(text, np.uint8)[~removal_mask].tobytes())
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].cast(pa.int64()),
                "n_bytes": [len(text) for text in texts],
                "removed": pa.array(removed_ranges, ranges_type),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Deduplicate passages and return ``(doc_id, n_bytes, removed, kept)`` for every row.

    ``removed`` lists the maximal removed byte ranges as ``(start, stop)``. ``kept`` holds the
    remaining bytes, which may be invalid UTF-8 if a range boundary falls inside a character.
    """
    texts = docs.select("doc_id", *identity(), text_bytes())
    span, *refinement_spans = _anchor_spans(min_bytes)
    candidates = _find_candidate_segments(docs, min_bytes, span)
    first_occurrences = checkpoint_to_storage(
        _find_first_occurrences(
            _extract_candidate_segments(texts, candidates, min_bytes),
            min_bytes,
            refinement_spans,
            max_variants,
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.collect_list(F.array("start", "stop")).alias("originals"))
    )
    ranges = F.transform(
        "suspects", lambda segment: F.array(segment.start, segment.stop)
    )
    doc_ranges = candidates.withColumn("suspects", ranges).join(
        first_occurrences, IDENTITY_COLUMNS, "left"
    )
    return texts.join(doc_ranges, IDENTITY_COLUMNS, "left").mapInArrow(
        partial(_remove_duplicate_ranges, width=min_bytes),
        "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary",
    )
