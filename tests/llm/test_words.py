"""Test batched word hashing against tokenizing each text individually."""

from itertools import pairwise

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from riskloom.llm.words import hash_words

PARTS = [
    b"a",
    b"A",
    b"\0",
    b" ",
    b"\t\n\v\f\r",
    b"\x1c",
    "Ää".encode(),
    b"1234567",
    b"x" * 32,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=20).map(b"".join), max_size=8
)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
@example([])
@example([b"", b" ", b""])
@example(
    [
        b"x" * n + suffix
        for n in [*range(80), 100_000]
        for suffix in (b"", b"\0", b"y", b"Y")
    ]
)
def test_hashes_match_iff_lowercased_words_match(texts):
    hashes, offsets = hash_words(texts)
    words = [word for text in texts for word in text.lower().split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
    for text, (start, stop) in zip(texts, pairwise(offsets)):
        assert hash_words([text])[0].tolist() == hashes[start:stop].tolist()


def test_hash_bytes_are_uniformly_distributed_for_similar_words():
    hashes, _ = hash_words([b"%d identifier%d" % (n, n) for n in range(128_000)])
    assert len(np.unique(hashes)) == 256_000
    for byte_values in hashes.view(np.uint8).reshape(-1, 8).T:
        assert np.abs(np.bincount(byte_values) - 1_000).max() < 160
