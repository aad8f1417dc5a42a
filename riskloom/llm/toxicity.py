"""Toxicity scores from a string-kernel support vector machine trained on labelled sentences.

A sentence's margin is that of its most insulting word, as in the multiple-instance machine of
Andrews et al. (2002). Sentence labels come from the labels of rows: no sentence of a clean row is
toxic, and in a toxic row those are that hold the words which most set toxic rows apart. Rows may
as well be single sentences. A logistic curve turns a text's margins into its score.

Punctuation inside words and spaces between single letters are closed up, and the kernel bridges
inserted letters. A text without words, null or empty, scores as a wholly harmless one. If the
labelled rows do not show both classes, every text gets the smoothed share of toxic rows.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import Columns, map_texts
from riskloom.llm.frames import (
    first_row_per_key,
    sample_per_class,
    checkpoint_to_storage,
    text_bytes,
)
from riskloom.llm.string_kernel import WordSvm, fit_word_svm

FIT_ROWS_PER_CLASS = 2_000
FIT_BYTES_PER_CLASS = 8 * 1024 * 1024
N_LANDMARKS = 512

_TRAINING_ROUNDS = 4
_SVM_COST = 1.0
_WORDS_PER_ROUND = 3_000
_NON_TOXIC_MARGIN = -1.0

# An insult is taken to be this many times as frequent in toxic rows as in clean ones.
_INSULT_LIFT = 50
_MIN_STEM_LENGTH = 4

# Longer runs of letters are read as overlapping windows of this many characters.
_WINDOW_CHARS = 16

_SENTENCE_END = re.compile(r"[.!?] ")
_PUNCTUATION = re.compile(r"[^\w\s]|_")
_SPACED_LETTERS = re.compile(r"\s\w(?: +\w\b){2,}")
_LONG_WORD = re.compile(rf"\s\w{{{_WINDOW_CHARS + 1},}}")


def _split_into_windows(run: re.Match) -> str:
    starts = range(1, len(run[0]) - _WINDOW_CHARS // 2, _WINDOW_CHARS // 2)
    return run[0][0] + " ".join(run[0][at : at + _WINDOW_CHARS] for at in starts)


def _normalize_text(text: bytes) -> str:
    """Lower-case words of bounded length, one sentence to a line."""
    plain = _SENTENCE_END.sub("\n", " " + text.decode(errors="replace").lower())
    plain = _PUNCTUATION.sub("", plain)
    plain = _SPACED_LETTERS.sub(lambda run: run[0][0] + "".join(run[0].split()), plain)
    return _LONG_WORD.sub(_split_into_windows, plain)


class Words(NamedTuple):
    """The words of some texts in their order: where each stands, and its place in ``spellings``."""

    spellings: np.ndarray
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: list[bytes]) -> "Words":
        """Cut texts into sentences and words. Spellings carry marks for their two ends."""
        sentences = pc.split_pattern(
            pa.array(map(_normalize_text, texts), pa.large_string()), "\n"
        )
        lists = pc.utf8_split_whitespace(sentences.flatten())
        is_word = pc.not_equal(lists.flatten(), "")
        coded = lists.flatten().filter(is_word).dictionary_encode()
        sentence = (
            pc.list_parent_indices(lists).filter(is_word).to_numpy().astype(np.int32)
        )
        spellings = np.array(
            [f"^{word}$" for word in coded.dictionary.to_pylist()], str
        )
        text = pc.list_parent_indices(sentences).to_numpy().astype(np.int32)[sentence]
        return cls(spellings, coded.indices.to_numpy(), sentence, text, len(texts))


def _group_max(
    values: np.ndarray, groups: np.ndarray, n_groups: int, least: float
) -> np.ndarray:
    highest = np.full(n_groups, least, values.dtype)
    np.maximum.at(highest, groups, values)
    return highest


def _insult_log_likelihood_ratios(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Per spelling, the log-likelihood ratio that it, or a stem that it starts with, is an insult.

    A stem counts only if it explains the labels better than any longer stem within it.
    """
    n_spellings = len(words.spellings)
    uses = pc.unique(words.text.astype(np.int64) * n_spellings + words.word).to_numpy()
    is_toxic = toxic[uses // n_spellings]
    weights = is_toxic * np.log(_INSULT_LIFT) - np.log1p(
        (_INSULT_LIFT - 1) * is_toxic.mean()
    )
    order = np.argsort(words.spellings)
    own = np.bincount(uses % n_spellings, weights)[order]
    ordered = words.spellings[order]
    best = own
    for length in range(_WINDOW_CHARS, _MIN_STEM_LENGTH, -1):
        stems = ordered.astype(f"U{length}")
        stem = np.cumsum(np.append(False, stems[1:] != stems[:-1]))
        pooled = np.bincount(stem, own)
        wins = pooled > _group_max(best, stem, len(pooled), 0)
        best = np.where(wins[stem], pooled[stem], best)
    return best[np.argsort(order)]


def label_sentences(
    words: Words, toxic: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Per word, the label of its sentence: 1 toxic, -1 clean, 0 unknown."""
    own = evidence[words.word]
    strongest = _group_max(own, words.text, words.n_texts, 0)[words.text]
    telling = toxic[words.text] & (own > 0) & (2 * own >= strongest)
    return (
        np.isin(words.sentence, words.sentence[telling]).astype(np.int8)
        - ~toxic[words.text]
    )


def _fit_sentence_svm(
    words: Words, toxic: np.ndarray, n_landmarks: int
) -> WordSvm | None:
    """Let each labelled sentence be represented by its highest word, fit, and choose again."""
    margins, svm = _insult_log_likelihood_ratios(words, toxic), None
    labels = label_sentences(words, toxic, margins)
    clean_votes = np.zeros(len(margins))
    lots = np.random.default_rng(0).random(len(margins))

    def most(votes: np.ndarray, n: int) -> np.ndarray:
        voted = np.flatnonzero(votes)
        return voted[np.argsort(-(votes + lots)[voted])[:n]]

    for _ in range(_TRAINING_ROUNDS):
        own = margins[words.word]
        highest = _group_max(own, words.sentence, words.sentence[-1] + 1, -np.inf)
        leads = own == highest[words.sentence]
        toxic_votes, votes = (
            np.bincount(words.word[leads & (labels == sign)], minlength=len(margins))
            for sign in (1, -1)
        )
        errors = votes * (np.maximum(margins + 1, 0) ** 2 * 100 if svm else 1)
        hardest = most(errors, _WORDS_PER_ROUND)
        clean_votes[hardest] = np.maximum(clean_votes, votes)[hardest]
        positive = most(toxic_votes, _WORDS_PER_ROUND)
        negative = np.flatnonzero(clean_votes)
        if not len(positive) or not len(negative):
            return None
        near_border = negative[np.argsort(-margins[negative], kind="stable")]
        landmarks = np.append(positive[: n_landmarks // 2], near_border)[:n_landmarks]
        svm = fit_word_svm(
            words.spellings[np.append(positive, negative)],
            np.repeat([1, -1], [len(positive), len(negative)]),
            _SVM_COST * np.append(toxic_votes[positive], clean_votes[negative]),
            words.spellings[landmarks],
        )
        margins = svm.margins(words.spellings)
    return svm


def _build_text_features(words: Words, svm: WordSvm | None) -> np.ndarray:
    """Per text: a constant, its highest margin, and how many and how dense its insults are."""
    margins = (
        svm.margins(words.spellings)
        if svm
        else np.full(len(words.spellings), _NON_TOXIC_MARGIN)
    )
    own = margins[words.word].clip(_NON_TOXIC_MARGIN, 1)
    insults = np.bincount(words.text, (2 * own + 0.5).clip(0, 1), words.n_texts)
    density = insults / np.maximum(np.bincount(words.text, minlength=words.n_texts), 1)
    highest = _group_max(own, words.text, words.n_texts, _NON_TOXIC_MARGIN)
    figures = [highest, np.log1p(insults), np.log1p(300 * density)]
    return np.column_stack([np.ones(words.n_texts), *figures])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_platt_scaling(profiles: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps: Platt scaling with several inputs."""
    slopes = np.zeros(profiles.shape[1])
    ridge = np.eye(profiles.shape[1])
    for _ in range(25):
        p = _sigmoid(profiles @ slopes)
        hessian = (profiles.T * p * (1 - p)) @ profiles + ridge
        slopes += np.linalg.solve(hessian, profiles.T @ (toxic - p) - ridge @ slopes)
    return slopes


class ToxicityModel(NamedTuple):
    """The machine that judges sentences, and the curve from its margins to a score."""

    svm: WordSvm | None
    slopes: np.ndarray

    @classmethod
    def fit(
        cls, texts: list[bytes], toxic: np.ndarray, n_landmarks: int
    ) -> "ToxicityModel":
        """Learn from texts that fit in memory."""
        words = Words.of(texts)
        svm = _fit_sentence_svm(words, toxic, n_landmarks) if len(words.word) else None
        return cls(svm, _fit_platt_scaling(_build_text_features(words, svm), toxic))

    def judge(self, texts: list[bytes]) -> Columns:
        """Each text's ``score``, and the ``margin`` of its worst sentence, cut off at -1 and 1."""
        profiles = _build_text_features(Words.of(texts), self.svm)
        return {"score": _sigmoid(profiles @ self.slopes), "margin": profiles[:, 1]}


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = FIT_ROWS_PER_CLASS,
    bytes_per_class: int = FIT_BYTES_PER_CLASS,
    n_landmarks: int = N_LANDMARKS,
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with ``toxic`` 0 or 1.

    Each class gives rows drawn by hash, until it has given ``rows_per_class`` of them or
    ``bytes_per_class`` of text. Null labels are ignored, an id with both labels is toxic, and an
    id with several texts gives the first in sort order.
    """
    known = labels.filter(F.col("toxic").isNotNull()).join(docs, "doc_id", "left_semi")
    verdicts = checkpoint_to_storage(
        known.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    )
    drawn = F.broadcast(
        checkpoint_to_storage(sample_per_class(verdicts, "toxic", rows_per_class))
    )
    rows = first_row_per_key(
        docs.select("doc_id", text_bytes()).join(drawn, "doc_id"), ["doc_id"], "text"
    )
    size = F.octet_length("text")
    before = F.sum(size).over(Window.partitionBy("toxic").orderBy("draw_no")) - size
    within = rows.withColumn("before", before).filter(F.col("before") < bytes_per_class)
    sample = sorted({(bytes(row.text), row.toxic) for row in within.collect()})
    toxic = np.array([label for _, label in sample], bool)
    return ToxicityModel.fit([text for text, _ in sample], toxic, n_landmarks)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, margin)`` for every row. Nothing is shuffled."""
    return map_texts(docs, model.judge, "score double, margin double")
