"""An unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Texts are tokenized on ASCII whitespace, with A to Z lower-cased and an end token appended. A null
or empty text has only the end token. Rows are not deduplicated. All out-of-vocabulary words share
one vocabulary entry, so a model trained on no rows assigns probability 1.

N-grams are counted from the highest order down, with one pass over the corpus per order. Each
occurrence of an n-gram seen ``c`` times contributes with weight ``1 / c`` to the statistics of its
suffix and its context, so distinct neighbour counts reduce to sums. This avoids collecting a whole
context in one task, and only hashes and partial sums are shuffled.
"""

import uuid
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import Columns, chain_hashes, map_texts
from riskloom.llm.frames import text_or_empty
from riskloom.llm.hash_arrays import (
    MAX_SHARDS,
    PARTIAL_TOTALS_SCHEMA,
    ShardedHashTable,
    compute_partial_totals,
    write_hash_table,
)
from riskloom.llm.words import hash_words
from riskloom.sources.scratch import scratch_location

ORDER = 3
TEXT_BYTES_PER_SHARD = 6 * 1024 * 1024

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BEGIN, _END = np.array([[0x5851F42D4C957F2D], [0x14057B7EF767814F]], np.uint64)
_CHUNK_BYTES = 2 * 1024 * 1024

# Indices into an n-gram's statistics: its raw frequency; its Kneser-Ney count, which below the
# highest order is the continuation count (distinct preceding words); and, as a context, the sum of
# its followers' counts and the number of followers with a count of 1, 2 and 3+.
_OCCURRENCES = 0
_COUNT = 1
_FOLLOWER_TOTAL = 2
_FOLLOWER_KINDS = slice(3, 6)
_WIDTH = 6


class NgramTable(NamedTuple):
    """N-gram statistics for one order, with counts of counts for 1, 2, 3, 4 and 5+."""

    table: ShardedHashTable
    counts_of_counts: np.ndarray
    count_total: int
    occurrences: int

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 0, 1, 2 and 3+."""
        n, k = self.counts_of_counts, np.arange(1, 4)
        if n[:4].all():
            estimated = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:4] / n[:3]
            if (estimated > 0).all():
                return np.append(0, estimated)
        return np.append(0, FALLBACK_DISCOUNTS)


class KneserNeyModel(NamedTuple):
    """A trained model with one n-gram table per order, starting with unigrams."""

    levels: list[NgramTable]

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return self.levels[0].occurrences

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct training tokens."""
        return int(self.levels[0].counts_of_counts.sum())


def _hash_ngrams(texts: list[bytes], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-order hashes of the n-gram ending at each position, and each position's text index.

    Every text is left-padded with ``order - 1`` begin tokens, whose text index is -1.
    """
    word_hashes, offsets = hash_words(texts)
    padding = np.repeat(_BEGIN, order - 1)
    spans = list(pairwise(offsets.tolist()))
    parts = [
        part
        for start, stop in spans
        for part in (padding, word_hashes[start:stop], _END)
    ]
    ngrams = [np.concatenate(parts)]
    for _ in range(order - 1):
        ngrams.append(chain_hashes(np.roll(ngrams[-1], 1), ngrams[0]))
    text_indices = [index for i in range(len(texts)) for index in (-1, i)]
    lengths = [
        length for start, stop in spans for length in (order - 1, stop - start + 1)
    ]
    return ngrams, np.repeat(text_indices, lengths)


def _count_ngrams(
    texts: list[bytes],
    n: int,
    order: int,
    longer: ShardedHashTable | None,
    n_shards: int,
) -> Columns:
    """Compute partial n-gram statistics for a batch, given the (n + 1)-gram table ``longer``."""
    ngrams, text_indices = _hash_ngrams(texts, order)
    positions = np.flatnonzero(text_indices >= 0)
    if longer is None:
        return compute_partial_totals(
            ngrams[n - 1][positions], np.ones((2, len(positions))), n_shards
        )
    higher_order_stats = longer.lookup(ngrams[n][positions])
    weight = 1 / higher_order_stats[:, _OCCURRENCES]
    count = higher_order_stats[:, _COUNT]
    stats = np.zeros((_WIDTH, len(text_indices)))
    stats[_OCCURRENCES, positions] = 1
    stats[_COUNT, positions] = weight
    stats[_FOLLOWER_TOTAL, positions - 1] = weight * count
    stats[_FOLLOWER_KINDS][np.minimum(count, 3).astype(int) - 1, positions - 1] = weight
    return compute_partial_totals(ngrams[n - 1], stats, n_shards)


def _summarize_counts(figures: np.ndarray) -> np.ndarray:
    counts = figures[:, _COUNT].astype(np.int64)
    counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
    return np.array(
        [*counts_of_counts, counts.sum(), figures[:, _OCCURRENCES].sum()], np.int64
    )


def train_language_model(
    docs: DataFrame,
    order: int = ORDER,
    location: str | None = None,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> KneserNeyModel:
    """Train a model, writing its n-gram tables to a shared directory (scratch by default)."""
    location = location or scratch_location(docs.sparkSession, "language-model")
    n_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0
    n_shards = min(n_bytes // text_bytes_per_shard + 1, MAX_SHARDS)
    levels, longer = [], None
    for n in range(order, 0, -1):
        count_batch = partial(
            _count_ngrams, n=n, order=order, longer=longer, n_shards=n_shards
        )
        partial_totals = map_texts(
            docs, count_batch, PARTIAL_TOTALS_SCHEMA, [], _CHUNK_BYTES
        )
        table_path = f"{location}/{n}-grams-{uuid.uuid4().hex}"
        width = _WIDTH if longer else 2
        longer, summary = write_hash_table(
            partial_totals, table_path, n_shards, width, _summarize_counts
        )
        levels.insert(0, NgramTable(longer, summary[:5], *summary[5:].tolist()))
    return KneserNeyModel(levels)


def _score_batch(texts: list[bytes], model: KneserNeyModel) -> Columns:
    ngrams, text_indices = _hash_ngrams(texts, len(model.levels))
    positions = np.flatnonzero(text_indices >= 0)
    n_vocab_entries = model.vocabulary_size + 1
    sum_per_text = partial(np.bincount, text_indices[positions], minlength=len(texts))
    counts_of_counts = np.add.reduceat(model.levels[0].counts_of_counts, [0, 1, 2])
    context_stats = np.array([[0, 0, model.levels[0].count_total, *counts_of_counts]])
    probability = np.full(len(positions), 1 / n_vocab_entries)
    for level, hashes in zip(model.levels, ngrams):
        stats = level.table.lookup(hashes)
        discounts = level.discounts
        count = stats[positions, _COUNT]
        total = context_stats[:, _FOLLOWER_TOTAL]
        discounted = count - discounts[np.minimum(count, 3).astype(int)]
        backoff = context_stats[:, _FOLLOWER_KINDS] @ discounts[1:] * probability
        probability = np.where(
            total > 0, (discounted + backoff) / np.maximum(total, 1), probability
        )
        context_stats = stats.take(positions - 1, axis=0)
        if level is model.levels[0]:
            unigram_counts = stats[positions, _OCCURRENCES]
    return {
        "n_tokens": sum_per_text(),
        "n_known": sum_per_text(unigram_counts > 0).astype(np.int64),
        "unigram_log10": sum_per_text(
            np.log10((unigram_counts + 1) / (model.n_tokens + n_vocab_entries))
        ),
        "log10_probability": sum_per_text(np.log10(probability)),
    }


def score_texts(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, unigram_log10, log10_probability, perplexity)`` per row.

    ``unigram_log10`` is the text's log probability under a unigram model with add-one smoothing, a
    baseline for measuring how much word order contributes. No shuffle is required.
    """
    schema = (
        "n_tokens long, n_known long, unigram_log10 double, log10_probability double"
    )
    perplexity = F.pow(10.0, -F.col("log10_probability") / F.col("n_tokens"))
    scores = map_texts(
        docs, partial(_score_batch, model=model), schema, chunk_bytes=_CHUNK_BYTES
    )
    return scores.withColumn("perplexity", perplexity)
