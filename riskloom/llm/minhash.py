"""Word shingling, one-permutation MinHash signatures and LSH banding."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskloom.llm.batches import chain_hashes
from riskloom.llm.words import hash_words

_EMPTY = np.iinfo(np.uint64).max


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_shingles = max(len(word_hashes) - width + 1, 1)
    shifted_hashes = (
        word_hashes[i : i + n_shingles] for i in range(1, min(width, len(word_hashes)))
    )
    return reduce(chain_hashes, shifted_hashes, word_hashes[:n_shingles])


def build_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    word_hashes, offsets = hash_words(texts)
    shingle_hashes = _hash_shingles(word_hashes, width)
    shingle_sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start < width:
            shingle_sets.append(_hash_shingles(word_hashes[start:stop], width))
        else:
            hashes = np.sort(shingle_hashes[start : stop - width + 1])
            shingle_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
    return shingle_sets


class LshBanding(NamedTuple):
    """LSH banding parameters. Sets with Jaccard similarity ``s`` share no band with probability
    about ``(1 - s ** rows) ** bands``, which is 2e-6 at ``s = 0.75`` with the defaults.
    """

    bands: int = 48
    rows: int = 5

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one-permutation MinHash signatures: the minimum hash per bin, one row per set.

        Each empty bin copies the first non-empty bin in its own random probe order, following the
        optimal densification scheme of Shrivastava (2017).
        """
        n_bins = self.bands * self.rows
        bins = np.arange(1, n_bins + 1, dtype=np.uint64)
        pair_hashes = chain_hashes(np.repeat(bins, n_bins), np.tile(bins, n_bins))
        probe_order = chain_hashes(pair_hashes, pair_hashes).reshape(n_bins, n_bins)
        signatures = np.full((len(shingle_sets), n_bins), _EMPTY)
        for signature, hashes in zip(signatures, shingle_sets):
            np.minimum.at(
                signature, (hashes >> np.uint64(16)).astype(np.int64) % n_bins, hashes
            )
            is_empty = signature == _EMPTY
            if is_empty.any() and len(hashes):
                signature[is_empty] = signature[~is_empty][
                    probe_order[is_empty][:, ~is_empty].argmin(axis=1)
                ]
        return signatures

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket ID of each set in each band."""
        banded = self.signatures(shingle_sets).reshape(
            len(shingle_sets), self.bands, self.rows
        )
        band_indices = np.tile(
            np.arange(self.bands, dtype=np.uint64), (len(shingle_sets), 1)
        )
        return reduce(chain_hashes, np.moveaxis(banded, 2, 0), band_indices).view(
            np.int64
        )
