"""Sets of word shingles and their MinHash signatures."""

import numpy as np

from rxtally.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    splitmix64,
    is_run_start,
)
from rxtally.llm.words import TokenizedTexts

SHINGLE_WORDS = 5


class ShingleSets:
    """The distinct shingles of each text, stored as sorted 64-bit hashes.

    `values` holds the hashes of all texts, and `bounds` holds each text's offsets into it. A text
    with fewer than `width` words has a single shingle of all its words; one with no words has none.
    """

    def __init__(self, words: TokenizedTexts, width: int = SHINGLE_WORDS) -> None:
        word_counts = words.counts()
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        # Zero-pad each text so that a short one still fills a complete shingle.
        padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
        window_hashes = np.zeros(max(len(padded_hashes) - width, 0), np.uint64)
        for position, multiplier in enumerate(_hash_multipliers(width)):
            window_hashes += (
                padded_hashes[position : position + len(window_hashes)] * multiplier
            )
        shingle_hashes = splitmix64(
            window_hashes[
                concat_ranges(
                    words.bounds[:-1] + np.arange(len(word_counts)) * width,
                    shingle_counts,
                )
            ]
        )
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingle_hashes[start:end].sort()
        is_first_occurrence = is_run_start(shingle_hashes)
        is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
        self.sizes = reduce_rows(np.add, is_first_occurrence, offsets)
        self.values, self.bounds = shingle_hashes[
            is_first_occurrence
        ], lengths_to_offsets(self.sizes)

    def signatures(self, num_permutations: int) -> np.ndarray:
        """Return each set's MinHash signature: its minimum hash under each 64-bit permutation."""
        multipliers = _hash_multipliers(num_permutations)
        min_hashes = [
            reduce_rows(np.minimum, self.values * multiplier, self.bounds)
            for multiplier in multipliers
        ]
        return np.column_stack(min_hashes)

    def digests(self) -> np.ndarray:
        """Return a fingerprint of each set as two 64-bit integers."""
        hashes = self.values, splitmix64(self.values)
        return np.column_stack(
            [reduce_rows(np.add, values, self.bounds) for values in hashes]
        )


def _hash_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
