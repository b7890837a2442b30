"""An FM-index over a sequence of integer symbols, with vectorized search for batches of phrases.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000, and Claude,
Navarro and Ordóñez, "The Wavelet Matrix", 2015.
"""

import numpy as np

from rxtally.llm.arrays import lengths_to_offsets, concat_ranges, is_run_start

SUFFIX_SAMPLE_INTERVAL = 16


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )


class WaveletTree:
    """Supports rank queries over a symbol sequence. The nodes of each level share one bit vector."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for level in range(max(alphabet_size - 1, 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bits in enumerate(self._levels):
            is_set = bits.get(positions)
            ranks = bits.rank(positions)
            symbols += is_set * (1 << level)
            positions = np.where(is_set, bits.zeros + ranks, positions - ranks)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, bits in enumerate(self._levels):
            ranks = bits.rank(positions)
            positions = np.where(
                symbols >> level & 1, bits.zeros + ranks, positions - ranks
            )
        return positions


class FMIndex:
    """Phrase index over `symbols`, which must end in a unique 0 sentinel. The input is not stored."""

    def __init__(
        self, symbols: np.ndarray, sample_every: int = SUFFIX_SAMPLE_INTERVAL
    ) -> None:
        suffix_array = build_suffix_array(symbols)
        counts = np.bincount(symbols)
        self._first_rows = lengths_to_offsets(counts)
        self._preceding = WaveletTree(symbols[suffix_array - 1], len(counts))
        is_sampled = suffix_array // sample_every * sample_every == suffix_array
        self._sampled_rows = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for phrases, given as ranges of `symbols`.

        Phrases must be non-empty, and those containing a negative symbol never match. Returns the
        first matching suffix array row and the match count for each phrase.
        """
        ends = starts + lengths
        cumulative_negatives = lengths_to_offsets(symbols < 0)
        active = np.flatnonzero(
            cumulative_negatives[starts] == cumulative_negatives[ends]
        )
        row_ranges = np.zeros((2, len(starts)), np.int64)
        row_ranges[:, active] = self._first_rows[symbols[ends[active] - 1] + [[0], [1]]]
        for n_matched in range(1, lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched)
                & (row_ranges[0, active] < row_ranges[1, active])
            ]
            symbol = symbols[ends[active] - 1 - n_matched]
            row_ranges[:, active] = self._first_rows[symbol] + self._preceding.rank(
                symbol, row_ranges[:, active]
            )
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, first_rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the start positions of `search` matches by LF-mapping back to sampled suffixes."""
        rows = concat_ranges(first_rows, counts)
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled_rows.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled_rows.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    keys = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied_rows):
        keys, order = _sort_with_indices(keys)
        sorted_suffixes = suffix_array[tied_rows[order]]
        is_group_start = is_run_start(keys)
        group_ranks = np.maximum.accumulate(tied_rows * is_group_start)
        suffix_array[tied_rows], ranks[sorted_suffixes] = sorted_suffixes, group_ranks
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied_rows = tied_rows[still_tied]
        keys = (
            group_ranks[still_tied] * size
            + ranks[sorted_suffixes[still_tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Packing each index into the low bits of its key is several times faster than `argsort`.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
