"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_TYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization pattern, and the bytes its vocabulary files store unmapped.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# tiktoken keeps a regex backtracking stack for each run of same-class characters. Texts up to
# this length cannot overflow it.
_MAX_FAST_CHARS = 500_000

# Encoding uses up to 200 bytes of memory per character, so long texts are encoded in chunks. No
# byte-level token spans a word and the following space, so splitting there preserves the ids.
_PART_CHARS = 65_536
_WORD_END = re.compile(r"(?<=\S)[ \n]")


def _build_tiktoken_encoding(spec: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to tiktoken; otherwise return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or spec["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return None
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if not required_options.items() <= pre_tokenizer.items():
        return None
    if any(
        token["rstrip"] or re.search(r"\s", token["content"])
        for token in spec["added_tokens"]
    ):
        return None
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(unprintable_bytes)}
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    vocab = model["vocab"]
    if (
        merged_tokens != sorted(merged_tokens, key=vocab.get)
        or not char_to_byte.keys() <= vocab.keys()
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _split_text(text: str, n_chars: int) -> Iterator[str]:
    """Split the text into chunks at the first word end after every ``n_chars`` characters."""
    start = 0
    while boundary := _WORD_END.search(text, start + n_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Encoder(NamedTuple):
    """An encoder producing the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE uses ``tiktoken``, which is five times as fast. Other vocabularies, very
    long unsplittable chunks and chunks containing a special token fall back to ``tokenizers``.
    """

    tokenizer: Tokenizer
    fast: tiktoken.Encoding | None
    special: re.Pattern

    @classmethod
    def load(cls, path: str) -> "Encoder":
        """Load an encoder from a tokenizer JSON file."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spec = json.loads(tokenizer.to_str())
        special_patterns = [
            re.escape(token["content"]) for token in spec["added_tokens"]
        ]
        return cls(
            tokenizer,
            _build_tiktoken_encoding(spec),
            re.compile("|".join(special_patterns) or "(?!)"),
        )

    def encode(self, text: str, part_chars: int = _PART_CHARS) -> np.ndarray:
        """Return the text's token ids. The result does not depend on ``part_chars``."""
        parts = _split_text(text, part_chars) if self.fast else [text]
        return np.concatenate(
            [self._encode_part(part) for part in parts], dtype=TOKEN_TYPE
        )

    def _encode_part(self, text: str) -> np.ndarray:
        if (
            self.fast
            and 0 < len(text) <= _MAX_FAST_CHARS
            and not self.special.search(text)
        ):
            return self.fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_TYPE
        )
