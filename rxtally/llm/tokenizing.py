"""Token ids of whole texts from a vocabulary file of the `tokenizers` library."""

import os
from functools import partial
from itertools import chain
from string import ascii_letters, ascii_lowercase, ascii_uppercase, printable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from rxtally.llm.arrays import lengths_to_offsets, concat_ranges
from rxtally.llm.columns import text_chunk_slices
from rxtally.llm.words import WHITE_SPACE

MAX_CACHED_PIECES = 1_000_000

_WHITESPACE_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_CASE_FOLD_TABLE = _WHITESPACE_TABLE.translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
)
# A piece ends between two bytes if the high bits of the first meet the low bits of the second:
# between anything visible and a space, and between a letter and one of these marks.
_PUNCTUATION = b'.,;:!?)"%$#*&'
_SPLIT_FLAGS_TABLE = bytes(
    (
        0b0001
        if code == 32
        else 0b0100 | (code in _PUNCTUATION) << 1 | (chr(code) in ascii_letters) << 3
    )
    for code in range(256)
)
_PIECES_PER_CALL = 5000
_WORDS_PER_RUN = 100


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class TextEncoder:
    """Encodes texts without special tokens around them, exactly as the library does.

    A vocabulary that marks word ends and ignores case and spacing gives a word the same ids
    wherever it stands. Each distinct word then goes through the library once and is remembered,
    which is several times faster. That is tried on a probe text first; any other vocabulary gets
    whole texts.
    """

    def __init__(
        self, definition: str, remembered_pieces: int = MAX_CACHED_PIECES
    ) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Words of a to z need no normalising, which takes as long as merging them.
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = WhitespaceSplit()
        self._capacity = remembered_pieces
        self._forget()
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = [token.encode().translate(_CASE_FOLD_TABLE) for token in added]
        word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if word_end else {}
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        final_ids = [
            id_ for token, id_ in vocabulary.items() if token.endswith(word_end)
        ]
        self._ends_word[final_ids] = True
        has_added_words = any(token.isalpha() for token in added)
        self.remembers = (
            bool(word_end) and not has_added_words and self._pieces_are_exact(added)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text's. Null is read as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if self.remembers:
            return self._encode_by_piece(texts.to_pylist())
        portions = text_chunk_slices(texts, 1 << 18)
        parts = [
            _encode_batch(self._tokenizer, _decode_utf8(texts[portion]))
            for portion in portions
        ]
        ids, counts = map(np.concatenate, zip(*parts))
        return ids, lengths_to_offsets(counts)

    def _pieces_are_exact(self, added: list[str]) -> bool:
        symbols = [*printable, *"ÉéΣ語́ ", "'s", "'LL", "12"]
        mixed = " ".join(f"Ab{one}cD {one}e f{one}{one}. g.{one}" for one in symbols)
        special = " ".join(f"a{token}. {token.upper()} !{token}b" for token in added)
        return all(
            np.array_equal(
                self._encode_by_piece([text.encode()])[0],
                _encode_batch(self._tokenizer, [text])[0],
            )
            for text in (mixed, special)
        )

    def _encode_by_piece(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces, text_bounds = self._cut(texts)
        entries = self._entries_of(pieces.dictionary)
        piece_of = pieces.indices.to_numpy()
        starts = self._bounds[entries]
        counts = (self._bounds[entries + 1] - starts)[piece_of]
        return (
            self._ids[concat_ranges(starts[piece_of], counts)],
            lengths_to_offsets(counts)[text_bounds],
        )

    def _cut(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pieces of all texts, each word with the space before it, and their bounds by text."""
        joined = b" ".join([b"", *texts])
        buffer = joined.translate(_CASE_FOLD_TABLE)
        if any(token in buffer for token in self._added):
            # Special tokens are matched before the case is folded.
            buffer = joined.translate(_WHITESPACE_TABLE)
        bits = np.frombuffer(buffer.translate(_SPLIT_FLAGS_TABLE), np.uint8)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        is_cut = np.zeros(len(buffer) + 1, bool)
        is_cut[1:-1] = bits[:-1] >> 2 & bits[1:] != 0
        is_cut[text_starts] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(buffer)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)
        return pieces.dictionary_encode(), np.searchsorted(cuts, text_starts)

    def _entries_of(self, pieces: pa.Array) -> np.ndarray:
        """Where each of some distinct pieces is remembered, once the new ones are added."""
        if len(self._pieces) > self._capacity:
            self._forget()
        place = pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        entries = np.full(len(pieces), -1)
        entries[place[place >= 0]] = np.flatnonzero(place >= 0)
        new = np.flatnonzero(entries < 0)
        ids, counts, added = [self._ids], [], []
        for some in np.array_split(new, len(new) // _PIECES_PER_CALL + 1):
            is_plain = pc.match_substring_regex(
                pieces.take(some), "^ [a-z]+$"
            ).to_numpy(False)
            spellings = np.array(_decode_utf8(pieces.take(some)), object)
            is_word = is_plain.copy()
            is_word[~is_plain] = [
                text[0] == " " and text[1:].isalpha() for text in spellings[~is_plain]
            ]
            for chosen, encode in (
                (is_plain, partial(self._encode_words, self._merger)),
                (is_word & ~is_plain, partial(self._encode_words, self._tokenizer)),
                (~is_word, partial(_encode_batch, self._tokenizer)),
            ):
                own_ids, own_counts = encode(spellings[chosen].tolist())
                ids.append(own_ids)
                counts.append(own_counts)
                added.append(some[chosen])
        new = np.concatenate(added)
        entries[new] = len(self._pieces) + np.arange(len(new))
        self._pieces = pa.chunked_array([*self._pieces.chunks, pieces.take(new)])
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.concatenate(counts).cumsum()
        )
        self._ids = np.concatenate(ids)
        return entries

    def _encode_words(
        self, tokenizer: Tokenizer, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Single words are encoded in runs and told apart again by their word ends."""
        runs = range(0, len(words), _WORDS_PER_RUN)
        ids, _ = _encode_batch(
            tokenizer, ["".join(words[at : at + _WORDS_PER_RUN]) for at in runs]
        )
        counts = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (
            (ids, counts)
            if len(counts) == len(words)
            else _encode_batch(tokenizer, words)
        )

    def _forget(self) -> None:
        self._pieces = pa.chunked_array([[]], pa.large_binary())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)


def _encode_batch(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and how many each has."""
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = [encoding.ids for encoding in encodings]
    counts = np.fromiter(map(len, ids), np.int64)
    return np.fromiter(chain.from_iterable(ids), np.uint32), counts


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]
