"""A run-length Burrows-Wheeler index with sampled run ends (Gagie, Navarro and Prezza, 2020).

The index is built for one block of strings at a time. Positions are offsets into the concatenated
strings, each followed by a unique sentinel so that no match crosses a string boundary.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


def _argsort_symbols(symbols: np.ndarray) -> np.ndarray:
    """Return a stable argsort, downcasting the symbols so that NumPy sorts in linear time."""
    return np.argsort(symbols.astype(np.min_scalar_type(symbols.max())), kind="stable")


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute the suffix array and the prefix ranks for lengths 1, 2, 4... by prefix doubling."""
    suffix_array = _argsort_symbols(symbols)
    ranks = [symbols]
    sorted_ranks = symbols[suffix_array].astype(np.int64)
    while (sorted_ranks[1:] == sorted_ranks[:-1]).any():
        rank_pairs = sorted_ranks << 32 | ranks[-1].take(
            suffix_array + 2 ** (len(ranks) - 1), mode="clip"
        )
        order = np.argsort(rank_pairs, kind="stable")
        suffix_array = suffix_array[order]
        rank_pairs = rank_pairs[order]
        sorted_ranks = np.cumsum(np.append(False, rank_pairs[1:] != rank_pairs[:-1]))
        ranks.append(np.empty(len(symbols), np.int32))
        ranks[-1][suffix_array] = sorted_ranks
    return suffix_array, ranks


def _common_prefix_lengths(
    ranks: list[np.ndarray], first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct positions."""
    lengths = np.zeros(len(first), np.int64)
    for level in reversed(range(len(ranks) - 1)):
        lengths += (
            ranks[level][first + lengths] == ranks[level][second + lengths]
        ) << level
    return lengths


class RunIndex(NamedTuple):
    """An index storing four values per BWT run, plus each string's start and end offsets.

    Each run begins at row ``first_rows``, which the LF mapping (one step back in the text) sends to
    row ``next_rows``. The row before that is mapped from the end of another run: ``samples`` holds
    its text position, and ``sample_lengths`` the LCP length of the two rows.
    """

    first_rows: np.ndarray
    next_rows: np.ndarray
    samples: np.ndarray
    sample_lengths: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def build(cls, strings: Sequence[bytes]) -> "RunIndex":
        """Index one or more strings without retaining the strings or their suffix array."""
        sizes = np.array([len(string) for string in strings])
        ends = np.cumsum(sizes + 1) - 1
        symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8) + np.int32(
            len(strings)
        )
        symbols[ends] = np.arange(len(strings))
        suffix_array, ranks = _build_suffix_array(symbols)
        first_rows = np.flatnonzero(np.diff(symbols[suffix_array - 1], prepend=-1))
        last_rows = np.append(first_rows[1:], len(suffix_array)) - 1
        heads, tails = (
            (suffix_array[rows] - 1) % len(suffix_array)
            for rows in (first_rows, last_rows)
        )
        runs_by_symbol = _argsort_symbols(symbols[heads])
        run_lengths = (last_rows - first_rows + 1)[runs_by_symbol]
        next_rows, samples, lcp_lengths = np.zeros((3, len(first_rows)), np.int64)
        next_rows[runs_by_symbol] = np.cumsum(run_lengths) - run_lengths
        runs = runs_by_symbol[1:]
        prev_runs = runs_by_symbol[:-1]
        samples[runs] = tails[prev_runs]
        lcp_lengths[runs] = _common_prefix_lengths(ranks, heads[runs], tails[prev_runs])
        return cls(first_rows, next_rows, samples, lcp_lengths, ends - sizes, ends)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and source of each position's longest match among smaller suffixes.

        All strings are traversed backwards through the index together. Within a run, the previous
        row has the same BWT symbol, so the match extends by one. At the start of a run, the match
        is reset from the stored sample.
        """
        lengths, sources = np.zeros((2, self.ends[-1] + 1), np.int64)
        rows = np.argsort(self.starts - self.ends, kind="stable")
        ends = self.ends[rows]
        sizes = (self.ends - self.starts)[rows]
        length = np.zeros(len(rows), np.int64)
        source = self.ends[rows - 1]
        run_lengths = np.diff(self.first_rows, append=len(lengths))
        row_to_run = np.repeat(np.arange(len(run_lengths)), run_lengths)
        for step in range(1, sizes[0] + 1):
            n_active = np.count_nonzero(sizes >= step)
            run = row_to_run[rows[:n_active]]
            run_offset = rows[:n_active] - self.first_rows[run]
            length = np.where(
                run_offset, length[:n_active] + 1, self.sample_lengths[run]
            )
            source = np.where(run_offset, source[:n_active] - 1, self.samples[run])
            rows = self.next_rows[run] + run_offset
            lengths[ends[:n_active] - step], sources[ends[:n_active] - step] = (
                length,
                source,
            )
        return lengths, sources

    def first_occurrences(self, width: int) -> np.ndarray:
        """Return a mask of the positions where a substring of ``width`` bytes first occurs."""
        lengths, sources = self.matching_statistics()
        positions = np.arange(len(lengths))
        parents = np.where(lengths >= width, sources, positions)
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        first_positions = positions.copy()
        np.minimum.at(first_positions, parents, positions)
        remaining_bytes = np.repeat(self.ends, self.ends - self.starts + 1) - positions
        return (first_positions[parents] == positions) & (remaining_bytes >= width)
