"""Test tokenizer parity, bin completion against exhaustive search, and packing round trips."""

import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.bin_completion import (
    best_fit_decreasing,
    bin_completion,
    bin_count_lower_bound,
)
from riskloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from riskloom.llm.queries import TOKENIZER_FILE, packed_pieces
from riskloom.llm.tokens import Encoder
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus, generate_text


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return Encoder.load(str(tokenizer_dir / TOKENIZER_FILE))


def encode_without_special_tokens(encoder, text):
    return encoder.tokenizer.encode(text, add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text(" \n\t \x1c'stl1é.<|>"))
def test_fast_encoder_matches_reference_tokenizer(encoder, text):
    assert encoder.fast and encoder.encode(
        text
    ).tolist() == encode_without_special_tokens(encoder, text)


def test_encoder_handles_special_tokens_long_runs_and_other_vocabularies(
    encoder, tokenizer_dir
):
    for text in (
        "a <|endoftext|> b",
        " " * 400_000 + "x",
        "ab" * 100_000,
        "\n" * 1_100_000 + "x",
    ):
        assert encoder.encode(text).tolist() == encode_without_special_tokens(
            encoder, text
        )
    path = str(tokenizer_dir / "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Some Words", add_special_tokens=False).ids
    )
    assert Encoder.load(path).encode("Some Words").tolist() == expected


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*" \n\r\t\xa0\x1c'sl1é.", "the", "<|endoftext|>"])).map(
        "".join
    )
)
def test_chunking_at_word_boundaries_preserves_token_ids(encoder, text):
    assert encoder.encode(text, part_chars=1).tolist() == encode_without_special_tokens(
        encoder, text
    )


def test_long_text_is_encoded_in_bounded_chunks(encoder, monkeypatch):
    chunk_sizes = []
    original_encode_part = Encoder._encode_part

    def encode_part_spy(self, text):
        chunk_sizes.append(len(text))
        return original_encode_part(self, text)

    monkeypatch.setattr(Encoder, "_encode_part", encode_part_spy)
    text = (
        f"{generate_text(1, 20_000)} <|endoftext|> \n\n{generate_text(2, 20_000, 'de')}\n"
        * 3
    )
    assert encoder.encode(text).tolist() == encode_without_special_tokens(encoder, text)
    assert sum(chunk_sizes) == len(text) > 600_000 and max(chunk_sizes) < 66_000


def optimal_bin_count(sizes, capacity):
    @cache
    def solve(remaining):
        """Return the minimum bin count for these items and the minimum load of the last bin."""
        candidates = []
        for i, size in enumerate(remaining):
            n_bins, load = solve(remaining[:i] + remaining[i + 1 :])
            candidates.append(
                (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(sizes)))[0]


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, n_improved = random.Random(0), 0
    for _ in range(400):
        sizes = [
            rng.randint(rng.choice([3, 12]), 30) for _ in range(rng.randint(0, 11))
        ]
        bins = bin_completion(sizes, 60, 10**6)
        assert sorted(sum(bins, [])) == sorted(sizes) and all(
            sum(bin_items) <= 60 for bin_items in bins
        )
        assert (
            bin_count_lower_bound(sizes, 60)
            <= len(bins)
            == optimal_bin_count(sizes, 60)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 60))
    assert n_improved > 5


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=80), st.integers(0, 300))
def test_packing_is_valid_and_no_worse_than_best_fit_for_any_step_budget(
    sizes, max_steps
):
    bins = bin_completion(sizes, 40, max_steps)
    assert sorted(sum(bins, [])) == sorted(sizes) and all(
        sum(bin_items) <= 40 for bin_items in bins
    )
    assert len(bins) <= len(best_fit_decreasing(sizes, 40))


def expected_pieces(encoder, rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array(
            [*encode_without_special_tokens(encoder, text or ""), 0], "<u4"
        )
        for piece_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(stop - capacity, 0)
            yield doc_id, piece_index, start, stop - start, token_ids[
                start:stop
            ].tobytes()


def test_layout_contains_each_piece_once_without_gaps(spark, folder_of, encoder):
    rows = [*((i, generate_text(i, 7 * i)) for i in range(200)), *EDGE_CASE_ROWS]
    layout_df = packed_pieces(spark, folder_of(rows)).cache()
    expected = [
        (*piece, zlib.crc32(token_bytes))
        for *piece, token_bytes in expected_pieces(encoder, rows, 2048)
    ]
    assert row_multiset(
        layout_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(expected)
    sequence_lengths = Counter()
    for row in layout_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        len(sequence_lengths)
        <= bin_count_lower_bound([piece[3] for piece in expected], 2048) + 1
    )


def test_sharded_packing_round_trips_documents(spark, encoder, tokenizer_dir):
    rows = [(i, generate_text(i, i % 40)) for i in range(200)] + [
        (7, "one hot row")
    ] * 100
    pieces_df = tokenize_and_split(
        corpus(spark, rows), str(tokenizer_dir / TOKENIZER_FILE), capacity=32
    )
    unpacked = Counter()
    for row in assemble_sequences(
        pack_pieces(pieces_df, capacity=32, shard_pieces=60)
    ).collect():
        assert len(row.ids) == 4 * row.n_tokens <= 4 * 32
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.n_tokens]
        ):
            unpacked[doc_id, bytes(row.ids[4 * start : 4 * stop])] += 1
    assert unpacked == Counter(
        (piece[0], piece[4]) for piece in expected_pieces(encoder, rows, 32)
    )
