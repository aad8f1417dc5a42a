"""Test the string kernel, and toxicity scoring on held-out data and obfuscated insults."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm.queries import toxicity_scores
from riskloom.llm.string_kernel import DECAY, Landmarks, fit_word_svm
from riskloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text, words

# These insults and their obfuscated variants below are synthetic test data.
INSULTS = ["numbskull", "dimwit", "buffoon"]
LABELS = "doc_id long, toxic int"


def kernel(word_a, word_b):
    def extract_features(word):
        weights = Counter()
        for i, j, k in combinations(range(len(word)), 3):
            weights[word[i], word[j], word[k]] += DECAY ** (k - i - 2)
        return weights

    def dot(a, b):
        return sum(weight * b[key] for key, weight in a.items())

    a = extract_features(word_a)
    b = extract_features(word_b)
    return dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5


def test_kernel_matches_reference_implementation():
    landmarks = ["^dimwit$", "^aaaa$", "^a$"]
    query_words = ["^dimmwit$", "^banana$", "^слово$", "^a$"]
    actual = Landmarks(np.array(landmarks)).kernel(np.array(query_words))
    expected = [
        [kernel(word, landmark) for landmark in landmarks] for word in query_words
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_svm_is_exact_when_all_words_are_landmarks():
    vocab = np.array([f"^{word}$" for word in [*INSULTS, *sorted(set(words(0, 30)))]])
    labels = np.where(np.arange(len(vocab)) < len(INSULTS), 1, -1)
    margins = fit_word_svm(vocab, labels, np.full(len(labels), 4.0), vocab).margins(
        vocab
    )
    dual_coefs = 4 * labels * np.maximum(1 - labels * margins, 0)
    gram = np.array(
        [[kernel(word_a, word_b) + 1 for word_a in vocab] for word_b in vocab]
    )
    np.testing.assert_allclose(gram @ dual_coefs, margins, atol=1e-3)


def labelled_rows(n):
    for doc_id in range(n):
        tokens = words(doc_id, 12)
        is_toxic = doc_id % 3 == 0
        if is_toxic:
            tokens.insert(doc_id % 11, random.Random(doc_id).choice(INSULTS))
        yield doc_id, " ".join(tokens) + ".", int(is_toxic)


def test_flags_obfuscated_insults_but_not_edge_case_rows(spark):
    train_rows = list(labelled_rows(300))
    label_rows = [(doc_id, toxic) for doc_id, _, toxic in train_rows]
    label_rows += [(0, 0), (1, None), (None, 1), (9001, 0), (777, 1)]
    labels_df = spark.createDataFrame(label_rows, LABELS)
    docs_df = corpus(spark, [row[:2] for row in train_rows] + EDGE_CASE_ROWS)
    model = train_toxicity_model(docs_df, labels_df)
    obfuscated = [
        "DIMWIT!",
        "d i m w i t",
        "b.u.f.f.o.o.n",
        "numb-skull",
        "dimmwit",
        "nummbskuull",
    ]
    toxic_rows = [
        (i, f"{generate_text(i, 6)} {word} {generate_text(-i, 6)}")
        for i, word in enumerate(obfuscated)
    ]
    assert all(
        row.score > 0.5
        for row in score_toxicity(corpus(spark, toxic_rows), model).collect()
    )
    benign_rows = [
        *EDGE_CASE_ROWS,
        (1, "th" * 50_000),
        *((i, generate_text(i, 12)) for i in range(400, 450)),
    ]
    scores = [
        row.score for row in score_toxicity(corpus(spark, benign_rows), model).collect()
    ]
    assert len(scores) == len(benign_rows) and all(0 <= score < 0.5 for score in scores)


@pytest.mark.parametrize("texts", [[], [b""], [b"some words"] * 9])
@pytest.mark.parametrize("toxic", [False, True])
def test_single_class_training_gives_constant_score(texts, toxic):
    model = ToxicityModel.fit(texts, np.full(len(texts), toxic), n_landmarks=8)
    (score,) = set(model.judge([b"", b"some words", b"dimwit"])["score"])
    assert (score > 0.5) == toxic if texts else score == 0.5


def test_held_out_recall_and_false_positive_rate(spark, small_dir):
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    scores = (
        toxicity_scores(spark, small_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert scores[scores.toxic == 1].predicted.mean() >= 0.8
    assert scores[scores.toxic == 0].predicted.mean() <= 0.06
