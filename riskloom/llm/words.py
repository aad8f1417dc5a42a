"""Vectorized 64-bit word hashing for batches of texts, avoiding a Python object per word."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Lowercases A-Z and maps whitespace to zero bytes. A zero byte within a word becomes a space,
# so that words stay distinct when zero-padded.
_NORMALIZATION_TABLE = bytes.maketrans(b" \t\n\v\f\r\0", b"\0\0\0\0\0\0 ").lower()

_BLOCK_BYTES = 8
_BLOCK_MASKS = np.array([256**n - 1 for n in range(_BLOCK_BYTES + 1)], np.uint64)

# Longer words are hashed individually, since each block of the longest word requires another pass.
_MAX_BLOCKWISE_BYTES = 64


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer (Steele et al., 2014) in place."""
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and each text's offsets into that array.

    Words are split on ASCII whitespace, with A-Z lowercased. The hashes for text ``n`` are
    ``hashes[offsets[n] : offsets[n + 1]]``.
    """
    data = b" ".join([b"", *texts, b" " * _BLOCK_BYTES]).translate(_NORMALIZATION_TABLE)
    in_word = np.frombuffer(data, np.uint8) != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    block_view = np.ndarray(len(data) - _BLOCK_BYTES + 1, "<u8", data, strides=1)

    hashes = _splitmix64_finalize(
        block_view[starts] & _BLOCK_MASKS.take(sizes, mode="clip")
    )
    pending = np.flatnonzero(sizes > _BLOCK_BYTES)
    for offset in range(_BLOCK_BYTES, _MAX_BLOCKWISE_BYTES, _BLOCK_BYTES):
        remaining_bytes = sizes[pending] - offset
        blocks = block_view[starts[pending] + offset] & _BLOCK_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = _splitmix64_finalize(hashes[pending] + blocks)
        pending = pending[remaining_bytes > _BLOCK_BYTES]
    for word_index, start, size in zip(pending, starts[pending], sizes[pending]):
        hashes[word_index] = xxh3_64_intdigest(data[start : start + size])

    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return hashes, starts.searchsorted(text_starts)
