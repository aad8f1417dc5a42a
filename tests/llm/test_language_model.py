"""Test the sharded Kneser-Ney model against a recursive, in-memory reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm.language_model import score_texts, train_language_model
from riskloom.llm.queries import language_model_scores
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus, generate_text


def ngrams(text, order):
    tokens = (
        ["<begin>"] * (order - 1) + (text or "").encode().lower().split() + ["<end>"]
    )
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def discounts(counts):
    n = Counter(counts.values())
    if all(n[k] for k in range(1, 5)):
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return [0, *estimates]
    return [0, 0.5, 1, 1.5]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        counts, self.levels = (
            Counter(ngram for text in texts for ngram in ngrams(text, order)),
            [],
        )
        for _ in range(order):
            discount_by_count = discounts(counts)
            context_totals = defaultdict(int)
            backoff_mass = defaultdict(float)
            for ngram, count in counts.items():
                context_totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discount_by_count[min(count, 3)]
            self.levels.insert(
                0, (counts, discount_by_count, context_totals, backoff_mass)
            )
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.levels[0][0]) + 1)
        (counts, discount_by_count, context_totals, backoff_mass), backoff_prob = (
            self.levels[len(ngram) - 1],
            self.probability(ngram[1:]),
        )
        discounted_count = counts[ngram] - discount_by_count[min(counts[ngram], 3)]
        return (
            (discounted_count + backoff_mass[ngram[:-1]] * backoff_prob)
            / context_totals[ngram[:-1]]
            if context_totals[ngram[:-1]]
            else backoff_prob
        )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    train_rows = [
        *((i, generate_text(i, 3 * i)) for i in range(60)),
        (60, "hot " * 9_000),
        *EDGE_CASE_ROWS,
    ]
    rows = [
        *train_rows,
        (61, generate_text("unseen", 90)),
        (62, "never seen <end> <begin>"),
    ]
    model = train_language_model(
        corpus(spark, train_rows), order, text_bytes_per_shard=50_000
    )
    reference_model = ReferenceLanguageModel([text for _, text in train_rows], order)
    unigram_counts = Counter(
        ngram for _, text in train_rows for ngram in ngrams(text, 1)
    )

    def compute_expected_scores(text):
        counts = np.array([unigram_counts[ngram] for ngram in ngrams(text, 1)])
        unigram_log_prob = np.log10(
            (counts + 1) / (unigram_counts.total() + len(unigram_counts) + 1)
        ).sum()
        log_prob = sum(
            math.log10(reference_model.probability(ngram))
            for ngram in ngrams(text, order)
        )
        return (
            len(counts),
            np.count_nonzero(counts),
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(counts)),
        )

    actual = score_texts(corpus(spark, rows), model).drop("doc_id").collect()
    np.testing.assert_allclose(
        sorted(actual), sorted(compute_expected_scores(text) for _, text in rows), 1e-9
    )
    assert (model.n_tokens, model.vocabulary_size) == (
        unigram_counts.total(),
        len(unigram_counts),
    )


def test_reference_model_probabilities_sum_to_one():
    reference_model = ReferenceLanguageModel(
        [generate_text(i, 200) for i in range(20)], 3
    )
    vocabulary = [*reference_model.levels[0][0], (b"unknown",)]
    for context in [("<begin>", "<begin>"), (b"th", b"er"), (b"unknown", b"on")]:
        assert sum(
            reference_model.probability(context + word) for word in vocabulary
        ) == pytest.approx(1)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    scores_df = score_texts(
        corpus(spark, [(1, "a b")]), train_language_model(corpus(spark, []))
    )
    assert row_multiset(scores_df) == {(1, 3, 0, 0.0, 0.0, 1.0): 1}


def test_held_out_documents_are_excluded_from_training(spark, tiny_dir):
    scores_df = language_model_scores(spark, tiny_dir).toPandas()
    train_df = scores_df[~scores_df.held_out]
    held_out_df = scores_df[scores_df.held_out]
    assert set(scores_df.train_tokens) == {train_df.n_tokens.sum()}
    assert (train_df.n_known == train_df.n_tokens).all()
    assert held_out_df.n_known.sum() < held_out_df.n_tokens.sum()
    assert train_df.perplexity.max() < held_out_df.perplexity.median()
