"""A run-length index over one shard of texts, used to find the longest repeated substring at each position.

It stores the run-length encoded Burrows-Wheeler transform and samples the suffix array only at run boundaries
(Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space",
2020). Matching statistics are streamed from right to left through the LF mapping, and the samples are used
only at run boundaries (Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome
References", 2021). More repetitive texts produce fewer runs.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

# Two ranks and a position are packed into one 64-bit sort key, which bounds the size of a shard.
_BITS = 21
MAX_SYMBOLS = (1 << _BITS) - 1

_SEPARATOR = 1
_BYTE_OFFSET = 2
_SYMBOL_BITS = 9


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse for symbols from 1 to 511.

    Uses prefix doubling. A suffix is excluded from later passes once its rank is unique.
    """
    size, prefix_len = len(symbols), 4
    padded = np.r_[symbols, np.zeros(prefix_len, symbols.dtype)].astype(np.int64)
    keys = sum(
        padded[offset : offset + size] << _SYMBOL_BITS * (prefix_len - 1 - offset)
        for offset in range(prefix_len)
    )
    # Ranks are 1-based so that the end of the text sorts first.
    ranks = np.zeros(size + 1, np.int32)
    tied_suffixes = np.arange(size)
    rank_slots = np.arange(1, size + 1, dtype=np.int32)
    while len(tied_suffixes):
        sorted_keys = np.sort(keys << _BITS | tied_suffixes)
        tied_suffixes = sorted_keys & MAX_SYMBOLS
        keys = sorted_keys >> _BITS
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        group_ranks = np.maximum.accumulate(rank_slots * is_group_start[:-1])
        ranks[tied_suffixes] = group_ranks
        tied_indices = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied_suffixes = tied_suffixes[tied_indices]
        rank_slots = rank_slots[tied_indices]
        keys = group_ranks[tied_indices].astype(np.int64) << _BITS | ranks.take(
            tied_suffixes + prefix_len, mode="clip"
        )
        prefix_len *= 2
    inverse_suffix_array = ranks[:size] - 1
    suffix_array = np.empty(size, np.int32)
    suffix_array[inverse_suffix_array] = np.arange(size, dtype=np.int32)
    return suffix_array, inverse_suffix_array


class RunIndex:
    """A run-length BWT index over one or more texts. Matches never cross text boundaries."""

    def __init__(self, texts: Sequence[bytes]):
        self._sizes = np.array([len(text) for text in texts])
        self._ends = np.cumsum(self._sizes + 1) - 1
        self._joined = b"\0".join(texts) + b"\0"
        if len(self._joined) > MAX_SYMBOLS:
            raise ValueError(f"one index takes at most {MAX_SYMBOLS} bytes")
        symbols = np.frombuffer(self._joined, np.uint8).astype(np.uint16) + _BYTE_OFFSET
        symbols[self._ends] = _SEPARATOR
        suffix_array, inverse_suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self.run_starts = np.flatnonzero(np.r_[True, bwt[1:] != bwt[:-1]]).astype(
            np.int32
        )
        self.run_ends = (np.r_[self.run_starts[1:], len(bwt)] - 1).astype(np.int32)
        self.run_symbols = bwt[self.run_starts]
        self._start_samples, self._end_samples = (
            suffix_array[self.run_starts],
            suffix_array[self.run_ends],
        )
        self._separator_rows = inverse_suffix_array[self._ends]

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

        The statistics of all texts are concatenated, each terminated by a zero.
        """
        return np.maximum(*self._neighbour_matches)

    def long_matches(self, window: int) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) for each span of `window`-byte windows that also occur elsewhere."""
        return self._stretches(self.matching_statistics() >= window, window)

    def first_copies(self, window: int) -> Iterator[tuple[int, int, int]]:
        """Return spans that together contain each distinct `window`-byte window exactly once."""
        return self._stretches(
            (self._neighbour_matches[0] < window) & (self._remaining >= window), window
        )

    @cached_property
    def _neighbour_matches(self) -> tuple[np.ndarray, np.ndarray]:
        """Each position's longest common prefix (LCP) lengths with the previous and next suffixes in sorted order.

        All texts are processed in lockstep from right to left, one byte per iteration.
        """
        lf_table = self._step_table()
        longest_first = np.argsort(-self._sizes, kind="stable")
        rows = self._separator_rows[longest_first]
        positions = self._ends[longest_first]
        lcp_prev = lcp_next = np.zeros(len(rows), np.int32)
        all_lcp_prev, all_lcp_next = np.zeros((2, len(self._joined)), np.int32)
        for active_count in np.searchsorted(
            -self._sizes[longest_first], -np.arange(self._sizes.max())
        ).tolist():
            rows = rows[:active_count]
            positions = positions[:active_count] - 1
            run_start, run_end, lf_offset, start_lcp, end_lcp = lf_table[
                self.run_ends.searchsorted(rows)
            ].T
            all_lcp_prev[positions] = lcp_prev = np.where(
                rows == run_start, start_lcp, lcp_prev[:active_count] + 1
            )
            all_lcp_next[positions] = lcp_next = np.where(
                rows == run_end, end_lcp, lcp_next[:active_count] + 1
            )
            rows = rows + lf_offset
        return all_lcp_prev, all_lcp_next

    @cached_property
    def _remaining(self) -> np.ndarray:
        """The number of bytes from each position to the end of its text."""
        return (
            np.repeat(self._ends, self._sizes + 1) - np.arange(len(self._joined))
        ).astype(np.int32)

    def _stretches(
        self, mask: np.ndarray, window: int
    ) -> Iterator[tuple[int, int, int]]:
        boundaries = np.flatnonzero(np.diff(np.r_[False, mask]))
        first_positions = boundaries[::2]
        last_positions = boundaries[1::2] - 1
        text_ids = self._ends.searchsorted(first_positions)
        text_offsets = self._ends[text_ids] - self._sizes[text_ids]
        return zip(
            text_ids.tolist(),
            (first_positions - text_offsets).tolist(),
            (last_positions - text_offsets + window).tolist(),
        )

    def _step_table(self) -> np.ndarray:
        """Build the LF table: each run's first and last row, LF offset, and boundary LCP lengths after mapping.

        The LF mapping orders runs by symbol, so a run's first row maps directly after the last row of the
        preceding run in that order. Both rows have suffix array samples.
        """
        lf_order = np.argsort(self.run_symbols, kind="stable")
        run_lengths = (self.run_ends - self.run_starts + 1)[lf_order]
        lf_table = np.zeros((len(lf_order), 5), np.int32)
        lf_table[:, 0], lf_table[:, 1] = self.run_starts, self.run_ends
        lf_table[lf_order, 2] = (
            np.cumsum(run_lengths) - run_lengths - self.run_starts[lf_order]
        )
        prev_positions = self._end_samples[lf_order[:-1]] - 1
        next_positions = self._start_samples[lf_order[1:]] - 1
        lf_table[lf_order[1:], 3] = lf_table[lf_order[:-1], 4] = self._common_extension(
            prev_positions, next_positions
        )
        return lf_table

    def _common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common extension, in bytes, of each pair of positions.

        Compares eight bytes at a time and stops at the end of either text.
        """
        words = np.ndarray(
            len(self._joined), "<u8", self._joined + bytes(7), strides=(1,)
        )
        max_lengths = np.minimum(self._remaining[left], self._remaining[right])
        match_lengths = np.zeros(len(left), np.int32)
        active = np.flatnonzero(max_lengths)
        while len(active):
            diff_bits = (
                words[left[active] + match_lengths[active]]
                ^ words[right[active] + match_lengths[active]]
            )
            match_lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            active = active[
                (diff_bits == 0) & (match_lengths[active] < max_lengths[active])
            ]
        return np.minimum(match_lengths, max_lengths)
