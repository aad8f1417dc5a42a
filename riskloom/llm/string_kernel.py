"""A support vector machine over words, using the subsequence kernel of Lodhi et al. (2002).

Two words are similar if they share three-character subsequences. Each skipped character
multiplies a subsequence's weight by ``DECAY``, so ``idiiot`` stays close to ``idiot``. The
kernel is normalized, and approximated from landmark words by the Nystroem method.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

DECAY = 0.6

# Code points are reduced modulo this prime, which avoids collisions within a single alphabet.
_ALPHABET_SIZE = 251
_WORD_BATCH_SIZE = 1024


def _batch_words_by_length(
    words: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(word indices, symbols, position triples)`` for each batch of equal-length words."""
    lengths = np.char.str_len(words)
    code_points = words.view(np.int32).reshape(len(words), words.itemsize // 4)
    for length in np.unique(lengths):
        same_length_indices = np.flatnonzero(lengths == length)
        triples = np.array(list(combinations(range(length), 3))).T
        for indices in np.array_split(
            same_length_indices, len(same_length_indices) // _WORD_BATCH_SIZE + 1
        ):
            yield indices, np.ascontiguousarray(
                code_points[indices, :length].T % _ALPHABET_SIZE
            ), triples


def _encode_subsequences(
    symbols: np.ndarray, triples: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subsequence codes (one column per word) and their gap-decayed weights."""
    first, middle, last = triples
    codes = (
        (symbols * _ALPHABET_SIZE**2)[first]
        + (symbols * _ALPHABET_SIZE)[middle]
        + symbols[last]
    )
    return codes, (DECAY ** (last - first - 2)).astype(np.float32)


def _kernel_norms(symbols: np.ndarray) -> np.ndarray:
    """Compute ``sqrt(K(w, w))`` for each word, summing over pairs of equal middle characters."""
    gap = np.subtract.outer(*[np.arange(len(symbols))] * 2) - 1
    gap_weights = np.where(gap >= 0, DECAY**gap, 0).astype(np.float32)
    matches = (symbols[:, None] == symbols[None]).astype(np.float32)
    prefix_scores = gap_weights @ np.tensordot(gap_weights, matches, 1)
    suffix_scores = gap_weights.T @ np.tensordot(gap_weights.T, matches, 1)
    return np.sqrt((prefix_scores * matches * suffix_scores).sum(axis=(0, 1)))


def _vectorize_words(words: np.ndarray, vocab_codes: np.ndarray) -> np.ndarray:
    """Return unit feature vectors, one row per word, restricted to the sorted ``vocab_codes``."""
    vectors = np.zeros((len(words), len(vocab_codes)), np.float32)
    for indices, symbols, triples in _batch_words_by_length(words):
        codes, weights = _encode_subsequences(symbols, triples)
        cols = np.searchsorted(vocab_codes, codes).clip(max=len(vocab_codes) - 1)
        np.add.at(
            vectors,
            (indices, cols),
            (vocab_codes[cols] == codes) * weights[:, None] / _kernel_norms(symbols),
        )
    return vectors


class Landmarks:
    """The landmark words against which the kernel is evaluated."""

    def __init__(self, words: np.ndarray):
        codes = [
            _encode_subsequences(*batch)[0].ravel()
            for _, *batch in _batch_words_by_length(words)
        ]
        self.codes = np.unique(np.concatenate(codes))
        self.vectors = _vectorize_words(words, self.codes)

    def kernel(self, words: np.ndarray) -> np.ndarray:
        """Compute the kernel between each word (at least three characters) and each landmark."""
        batches = np.array_split(words, len(words) // 256 + 1)
        return np.vstack(
            [_vectorize_words(batch, self.codes) @ self.vectors.T for batch in batches]
        )

    def whitening(self) -> np.ndarray:
        """Return the Gram matrix's inverse square root, mapping kernel rows to Nystroem features."""
        eigvals, eigvecs = np.linalg.eigh(
            (self.vectors @ self.vectors.T).astype(np.float64)
        )
        return (eigvecs[:, eigvals > 1e-3] / np.sqrt(eigvals[eigvals > 1e-3])).astype(
            np.float32
        )


class WordSvm(NamedTuple):
    """A fitted SVM. Landmark features are summed into one weight per subsequence, so the cost of
    scoring a word is independent of the number of landmarks."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: np.ndarray) -> np.ndarray:
        """Return each word's decision value. Positive values indicate the positive class."""
        weight_by_code = np.zeros(_ALPHABET_SIZE**3, np.float32)
        weight_by_code[self.codes] = self.weights
        margins = np.empty(len(words), np.float32)
        for indices, symbols, triples in _batch_words_by_length(words):
            codes, weights = _encode_subsequences(symbols, triples)
            margins[indices] = (
                weights @ weight_by_code.take(codes) / _kernel_norms(symbols)
                + self.bias
            )
        return margins


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM in the primal using Newton's method (Chapelle, 2007)."""
    support_mask = np.ones(len(labels), bool)
    for _ in range(30):
        support_vectors = features[support_mask]
        weighted = support_vectors.T * costs[support_mask].astype(np.float32)
        hessian = np.eye(features.shape[1]) + weighted @ support_vectors
        coefs = np.linalg.solve(hessian, weighted @ labels[support_mask]).astype(
            np.float32
        )
        violates_margin = labels * (features @ coefs) < 1
        if (violates_margin == support_mask).all():
            break
        support_mask = violates_margin
    return coefs


def fit_word_svm(
    words: np.ndarray, labels: np.ndarray, costs: np.ndarray, landmark_words: np.ndarray
) -> WordSvm:
    """Fit an SVM on words labeled 1 or -1, weighting the squared hinge loss by ``costs``."""
    landmarks = Landmarks(landmark_words)
    whitening = landmarks.whitening()
    features = np.pad(
        landmarks.kernel(words) @ whitening, [(0, 0), (0, 1)], constant_values=1
    )
    coefs = _fit_linear_svm(features, labels.astype(np.float32), costs)
    weights = whitening @ coefs[:-1] @ landmarks.vectors
    return WordSvm(landmarks.codes, weights, float(coefs[-1]))
