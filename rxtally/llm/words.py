"""Vectorized word tokenization for batches of texts, without a Python object per word."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash

from rxtally.llm.arrays import lengths_to_offsets, offsets_to_row_indices, splitmix64

# Word separator bytes. Non-ASCII characters are never separators.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_VECTORISED_BYTES = 32


class TokenizedTexts:
    """The words in a batch of texts, stored as byte ranges of one buffer. Null text has no words.

    Text `i` contains the words from `bounds[i]` to `bounds[i + 1]`, exclusive. With `fold_case`,
    ASCII letters are lowercased.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes, fold_case: bool = True
    ) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        upper, lower = (ascii_uppercase, ascii_lowercase) if fold_case else ("", "")
        spaces = b" " * len(separators)
        table = bytes.maketrans(upper.encode() + separators, lower.encode() + spaces)
        # Delimit texts with spaces, and pad the end so an 8-byte read is safe anywhere in a word.
        self._buffer = b" ".join([b"", *encoded, b" " * 8]).translate(table)
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        in_word = np.frombuffer(self._buffer, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.lengths = boundaries[1::2] - boundaries[0::2]
        self.bounds = np.searchsorted(self.starts, self._text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_row_indices(self.bounds)

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        buffers = lengths_to_offsets(self.lengths), self._buffer.translate(None, b" ")
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word or its byte prefix, stable across processes."""
        lengths = (
            np.minimum(self.lengths, prefix_length) if prefix_length else self.lengths
        )
        uint64_view = np.ndarray(
            len(self._buffer) - 7, "<u8", self._buffer, strides=(1,)
        )
        hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        chunk = uint64_view[self.starts] & _LOW_BYTES.take(lengths, mode="clip")
        hashes = splitmix64(hashes ^ chunk)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORISED_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = uint64_view[self.starts[pending] + offset] & _LOW_BYTES.take(
                remaining, mode="clip"
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        spans = zip(self.starts[pending].tolist(), lengths[pending].tolist())
        long_word_hashes = (
            xxhash.xxh3_64_intdigest(self._buffer[start : start + size])
            for start, size in spans
        )
        hashes[pending] = np.fromiter(long_word_hashes, np.uint64, len(pending))
        return hashes

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each run of words in a text where `mask` is true."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        is_first = mask & ~continues_run[:-1]
        is_last = mask & ~continues_run[1:]
        return np.flatnonzero(is_first), np.flatnonzero(is_last) + 1

    def character_spans(
        self, run_starts: np.ndarray, run_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word index ranges to code point ranges within their texts."""
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self._buffer, np.uint8) >> 6 == 0b10
        )
        text_start = self._text_starts[
            np.searchsorted(self.bounds, run_starts, "right") - 1
        ]
        end_byte = self.starts[run_ends - 1] + self.lengths[run_ends - 1]
        byte_offsets = np.stack([text_start, self.starts[run_starts], end_byte])
        text_start, start, stop = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return start - text_start, stop - text_start
