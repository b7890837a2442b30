"""Arithmetic coding of token ids using an adaptive mix of order-0, order-1 and order-2 models.

Each block is encoded with a fresh model and stores its own alphabet and checksums, so it can be
decoded and verified independently. Its ids are split into lanes: contiguous chunks that each have
their own range coder. The lanes advance in lockstep, one id per step, and share one model. Each
step is therefore a few vectorised operations, and the model learns from the whole block.

Block layout (little-endian): the id count, alphabet size and directory size in bytes; the CRC-32 of
the ids as 32-bit integers; the zlib-compressed directory, which holds the delta-encoded alphabet
and the word count of each lane; the lanes' 32-bit words; the CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from rxtally.llm.arrays import lengths_to_offsets

MAX_BLOCK_IDS = 1 << 21
LANE_IDS = 512

_HEADER, _HEADER_BYTES = "<4I", 16
_WORD_BITS = np.uint64(32)
_WORD_BASE = np.uint64(1 << 32)
_ROW_BITS = 23
_WEIGHT_BITS = 8
_WEIGHT_CONTEXTS = 16
_BITMAP_WORDS = 1 << 20


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids do not match their checksum."""


class ContextMixer:
    """Predicts the distribution of each lane's next symbol as a weighted sum of three models.

    Order 0 uses the unigram frequencies seen so far. Order 1 uses frequencies conditioned on the
    previous symbol; each symbol has a sparse row of counts, stored as sorted bigrams. The two are
    interpolated with Witten-Bell smoothing each time the input seen so far doubles. Order 2
    predicts the symbol that last followed the previous two. Its weight is learnt by expectation
    maximisation, separately for each hit/miss pattern over the lane's last four steps.

    Interval bounds are integers, so decoding is deterministic across machines.
    """

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        self._alphabet = alphabet_size
        self._slot_bits = min(max(alphabet_size.bit_length() + 4, 12), 22)
        self.total_bits = np.uint64(_ROW_BITS + _WEIGHT_BITS)
        self._seen = [np.zeros(num_lanes, np.intp)]
        self._followers = np.zeros(1 << min(num_lanes.bit_length() + 8, 17), np.int32)
        self._context, self._record = np.zeros((2, num_lanes), np.intp)
        self._credit = np.full(_WEIGHT_CONTEXTS, 32)
        self._trials = np.ones(_WEIGHT_CONTEXTS, int)
        self._weights = self._credit.astype(np.int32)
        self._blend_counts()
        self._predict()

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain `targets`."""
        if self._slot_owners is None:
            self._index_intervals()
        bigram_indices = self._pairs_before(self._row_start + self._guess)
        prediction_start = (
            self._start_in_row(self._guess, bigram_indices) * self._count_weight
        )
        targets = targets - np.minimum(
            np.maximum(targets - prediction_start, 0), self._guess_weight
        )
        targets = (targets / self._count_weight).astype(np.int64)
        self._found = bigram_indices = _searchsorted_left(
            self._pair_ends, (self._seen[-1] << _ROW_BITS) + targets
        )
        # After subtracting the preceding bigrams, a target falls in order 0 or in the next bigram.
        targets -= self._pair_bounds[bigram_indices] - self._row_base
        slots = ((((targets + 1) << self._slot_bits) - 1) / self._escape).astype(
            np.intp
        )
        slot_symbols = self._slot_owners.take(slots, mode="clip")
        return np.minimum(slot_symbols, self._pairs[bigram_indices] - self._row_start)

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, and update the model by one step."""
        current = symbols.astype(np.intp)
        is_hit = symbols == self._guess
        bigram_keys = self._row_start + current
        order2_mass = self._guess_weight * is_hit
        bigram_indices = (
            self._pairs_before(bigram_keys) if self._found is None else self._found
        )
        starts = self._start_in_row(current, bigram_indices)
        ends = self._start_in_row(
            current + 1, bigram_indices + (self._pairs[bigram_indices] == bigram_keys)
        )
        sizes = (ends - starts) * self._count_weight + order2_mass
        starts = starts * self._count_weight + self._guess_weight * (
            symbols > self._guess
        )
        step = len(self._seen)
        if step % 8 == 0:
            self._reweigh_guesses(order2_mass * np.int64(255) // sizes)
        self._followers[self._context] = symbols
        self._record = (self._record + self._record + is_hit) & (_WEIGHT_CONTEXTS - 1)
        self._context = (self._seen[-1] * 40503 + current) & (len(self._followers) - 1)
        self._seen.append(current)
        if step & (step - 1) == 0 and step < LANE_IDS:
            self._blend_counts()
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _pairs_before(self, bigram_keys: np.ndarray) -> np.ndarray:
        if self._bitmap is None:
            return _searchsorted_left(self._pairs, bigram_keys)
        word_indices = bigram_keys >> 6
        remaining_in_word = np.bitwise_count(
            self._bitmap[word_indices] >> (bigram_keys & 63).view(np.uint64)
        )
        return self._word_ends[word_indices] - remaining_in_word

    def _start_in_row(
        self, symbols: np.ndarray, bigram_indices: np.ndarray
    ) -> np.ndarray:
        """Return the cumulative frequency of all smaller symbols in each lane's row.

        The bigrams of those symbols end just before `bigram_indices`.
        """
        order0_cumulative = self._slot_bounds[symbols] * self._escape >> self._slot_bits
        return order0_cumulative + self._pair_bounds[bigram_indices] - self._row_base

    def _predict(self) -> None:
        row, self._found = self._seen[-1], None
        self._row_start = row * self._alphabet
        self._row_base, self._escape = self._row_bases[row], self._escapes[row]
        self._guess = self._followers[self._context]
        self._guess_weight = self._weights[self._record]
        self._count_weight = (1 << _WEIGHT_BITS) - self._guess_weight
        self._guess_weight <<= _ROW_BITS

    def _reweigh_guesses(self, responsibilities: np.ndarray) -> None:
        np.add.at(self._credit, self._record, responsibilities)
        self._trials += np.bincount(self._record, minlength=_WEIGHT_CONTEXTS)
        self._weights = np.maximum(self._credit // self._trials, 1).astype(np.int32)

    def _blend_counts(self) -> None:
        """Split each row's probability mass between its bigrams and the order-0 model.

        Every symbol keeps at least one order-0 slot.
        """
        history = np.array(self._seen)
        num_slots = 1 << self._slot_bits
        symbols = np.arange(self._alphabet + 1)
        unigram_counts = np.bincount(history[1:].ravel(), minlength=self._alphabet)
        order0_cumulative = lengths_to_offsets(
            (unigram_counts << 18) // max(unigram_counts.sum(), 1) + 1
        )
        self._slot_bounds = (
            order0_cumulative * (num_slots - self._alphabet) // order0_cumulative[-1]
            + symbols
        )
        bigrams, bigram_counts = np.unique(
            history[:-1] * self._alphabet + history[1:], return_counts=True
        )
        row_offsets = np.searchsorted(bigrams, symbols * self._alphabet)
        distinct_per_row = np.diff(row_offsets)
        row_totals = (
            np.diff(lengths_to_offsets(bigram_counts)[row_offsets])
            + distinct_per_row
            + 1
        )
        bigram_freqs = (
            bigram_counts
            * ((1 << _ROW_BITS) - num_slots)
            // row_totals.repeat(distinct_per_row)
        )
        self._pairs, self._pair_bounds = np.append(
            bigrams, self._alphabet**2
        ), lengths_to_offsets(bigram_freqs)
        self._row_bases = self._pair_bounds[row_offsets]
        self._escapes = (1 << _ROW_BITS) - np.diff(self._row_bases)
        self._slot_owners = self._pair_ends = self._bitmap = None
        # If a bitmap of all possible bigrams fits, popcount is faster than binary search.
        if (num_words := self._alphabet**2 // 64 + 1) <= _BITMAP_WORDS:
            self._bitmap = np.zeros(num_words, np.uint64)
            np.add.at(
                self._bitmap,
                bigrams >> 6,
                np.uint64(1) << (bigrams & 63).view(np.uint64),
            )
            self._word_ends = np.bitwise_count(self._bitmap).cumsum(dtype=np.intp)

    def _index_intervals(self) -> None:
        """Build the decoding tables: each order-0 slot's symbol and each bigram's interval end."""
        symbols = np.arange(self._alphabet, dtype=np.min_scalar_type(self._alphabet))
        self._slot_owners = symbols.repeat(np.diff(self._slot_bounds))
        rows, next_symbols = np.divmod(self._pairs[:-1], self._alphabet)
        order0_cumulative = (
            self._slot_bounds[next_symbols + 1] * self._escapes[rows] >> self._slot_bits
        )
        ends_in_row = order0_cumulative + self._pair_bounds[1:] - self._row_bases[rows]
        self._pair_ends = (rows << _ROW_BITS) + ends_in_row - 1


def _searchsorted_left(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's left insertion index, searching in sorted order for cache locality."""
    order = np.argsort(values)
    indices = np.empty(len(values), np.intp)
    indices[order] = np.searchsorted(sorted_array, values[order])
    return indices


def encode_block(ids: np.ndarray) -> bytes:
    """Compress up to `MAX_BLOCK_IDS` unsigned 32-bit ids."""
    if len(ids) > MAX_BLOCK_IDS:
        raise ValueError(f"A block holds at most {MAX_BLOCK_IDS} ids")
    ids = np.ascontiguousarray(ids, "<u4")
    alphabet, symbols = _factorize_ids(ids)
    num_lanes, num_steps = _lane_grid_shape(len(ids))
    grid = np.pad(symbols, (0, num_lanes * num_steps - len(ids))).reshape(
        num_lanes, num_steps
    )
    words, word_counts = _encode_lanes(grid.T.copy(), max(len(alphabet), 1))
    directory_entries = np.concatenate([np.diff(alphabet, prepend=0), word_counts])
    directory = zlib.compress(directory_entries.astype("<u4").tobytes(), 1)
    header = struct.pack(
        _HEADER, len(ids), len(alphabet), len(directory), zlib.crc32(ids)
    )
    body = header + directory + words.tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into its ids. Raises `CorruptBlockError` if a checksum does not match."""
    body = memoryview(block)[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if len(body) < _HEADER_BYTES or zlib.crc32(body) != checksum:
        raise CorruptBlockError("The block's bytes do not match their checksum")
    num_ids, alphabet_size, directory_bytes, ids_checksum = struct.unpack_from(
        _HEADER, body
    )
    words_offset = _HEADER_BYTES + directory_bytes
    directory_entries = np.frombuffer(
        zlib.decompress(body[_HEADER_BYTES:words_offset]), "<u4"
    )
    words = np.frombuffer(body[words_offset:], "<u4")
    grid = _decode_lanes(
        words,
        directory_entries[alphabet_size:],
        _lane_grid_shape(num_ids)[1],
        max(alphabet_size, 1),
    )
    ids = directory_entries[:alphabet_size].cumsum(dtype="<u4")[
        grid.T.ravel()[:num_ids]
    ]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return ids


def _factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the index of each input id in that array."""
    if ids.max(initial=0) >= MAX_BLOCK_IDS:
        alphabet, symbols = np.unique(ids, return_inverse=True)
        return alphabet, symbols.astype(np.int32)
    is_used = np.bincount(ids) > 0
    return np.flatnonzero(is_used), (is_used.cumsum(dtype=np.int32) - 1)[ids]


def _lane_grid_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps for `num_ids` ids. The last lane is padded to fit."""
    num_lanes = max(-(-num_ids // LANE_IDS), 1)
    return num_lanes, -(-num_ids // num_lanes)


def _encode_lanes(
    grid: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-code all lanes and return their concatenated words and per-lane word counts."""
    num_steps, num_lanes = grid.shape
    model = ContextMixer(alphabet_size, num_lanes)
    low, width = np.zeros(num_lanes, np.uint64), np.full(
        num_lanes, 2**64 - 1, np.uint64
    )
    words, carry = np.empty((num_lanes, num_steps + 2), "<u4"), np.zeros(
        num_lanes, bool
    )
    flat_words = words.ravel()
    lane_starts = np.arange(num_lanes) * (num_steps + 2)
    cursor = lane_starts.copy()

    def emit_words(lane_indices: np.ndarray) -> None:
        positions = cursor[lane_indices]
        value = low[lane_indices]
        carry_positions = positions[carry[lane_indices]] - 1
        while len(carry_positions):
            flat_words[carry_positions] += 1
            carry_positions = carry_positions[flat_words[carry_positions] == 0] - 1
        flat_words[positions], low[lane_indices] = (
            value >> _WORD_BITS,
            value << _WORD_BITS,
        )
        cursor[lane_indices], carry[lane_indices] = positions + 1, False
        width[lane_indices] <<= _WORD_BITS

    for symbols in grid:
        offsets, sizes = model.advance(symbols)
        width >>= model.total_bits
        offsets *= width
        width *= sizes
        low += offsets
        carry |= low < offsets
        emit_words(np.flatnonzero(width < _WORD_BASE))
    for _ in range(2):
        emit_words(np.arange(num_lanes))
    word_counts = cursor - lane_starts
    return words[np.arange(num_steps + 2) < word_counts[:, None]], word_counts


def _decode_lanes(
    words: np.ndarray, word_counts: np.ndarray, num_steps: int, alphabet_size: int
) -> np.ndarray:
    num_lanes = len(word_counts)
    model = ContextMixer(alphabet_size, num_lanes)
    words = np.append(words, np.uint32(0))
    cursor = lengths_to_offsets(word_counts)[:-1] + 2
    code = words[cursor - 2].astype(np.uint64) << _WORD_BITS | words[cursor - 1]
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    grid = np.empty((num_steps, num_lanes), np.int32)
    for symbols in grid:
        scale = width >> model.total_bits
        symbols[:] = model.symbols_at((code // scale).astype(np.int32))
        starts, sizes = model.advance(symbols)
        code -= scale * starts
        width = scale * sizes
        refill_lanes = np.flatnonzero(width < _WORD_BASE)
        positions = cursor[refill_lanes]
        code[refill_lanes], cursor[refill_lanes] = (
            code[refill_lanes] << _WORD_BITS | words[positions],
            positions + 1,
        )
        width[refill_lanes] <<= _WORD_BITS
    return grid
