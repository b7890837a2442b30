"""Interpolated Kneser-Ney models of character 4-grams.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998.
Each n-gram is packed into a 64-bit integer with 16 bits per character, the last character in the
most significant position. Suffixes and contexts can therefore be extracted with shifts and masks,
in both Spark and NumPy.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, shiftrightunsigned

from rxtally.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    splitmix64,
)

ORDER = 4

_SYMBOL_BITS = 16
_SEPARATOR_SYMBOL = ord(" ")


class CharacterNgrams:
    """The n-gram ending at each character of a batch of texts, with per-text offsets in `bounds`.

    Letters are lowercased and keep their accents. Runs of other characters collapse to a single
    separator.
    """

    def __init__(self, texts: pa.Array) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        padded = [
            " " * (ORDER - 1) + text.decode(errors="replace") + " " for text in encoded
        ]
        offsets = lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        symbol_table = np.bincount(code_points).astype(bool).astype("<u2")
        for code_point in np.flatnonzero(symbol_table).tolist():
            symbol_table[code_point] = _char_to_symbol(chr(code_point))
        symbols = symbol_table[code_points]
        is_predicted = symbols != _SEPARATOR_SYMBOL
        is_predicted[1:] |= is_predicted[:-1].copy()
        keep_mask = is_predicted.copy()
        keep_mask[concat_ranges(offsets[:-1], np.full(len(padded), ORDER - 1))] = True
        collapsed_symbols = symbols[keep_mask]
        windows = np.ndarray(
            max(len(collapsed_symbols) - ORDER + 1, 0),
            "<u8",
            collapsed_symbols,
            strides=(2,),
        )
        self.grams = windows.copy()[is_predicted[keep_mask][ORDER - 1 :]]
        self.bounds = lengths_to_offsets(reduce_rows(np.add, is_predicted, offsets))
        self.has_letter = np.array(
            [any(map(str.isalpha, text)) for text in padded], bool
        )


def _char_to_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SEPARATOR_SYMBOL
    code_point = ord(character.lower()[0])
    # Map the rare letters beyond 16 bits into the surrogate range, which no valid character uses.
    return code_point if code_point < 1 << _SYMBOL_BITS else 0xD800 + code_point % 0x800


def with_lower_orders(counts_df: DataFrame, model_cols: list[str]) -> DataFrame:
    """Derive counts for every `order` from the `count` of each highest-order `gram` per model.

    Lower orders use continuation counts: the number of distinct characters preceding the n-gram.
    `total` sums the counts of all n-grams with the same context, so the size of each window
    partition is bounded by the alphabet size.
    """
    lower_order_df = (
        counts_df.withColumn("order", explode(lit(list(range(1, ORDER)))))
        .withColumn(
            "gram",
            expr(f"shiftrightunsigned(gram, {_SYMBOL_BITS} * ({ORDER - 1} - order))"),
        )
        .select(*model_cols, "order", "gram")
        .distinct()
        .groupBy(
            *model_cols, "order", shiftrightunsigned("gram", _SYMBOL_BITS).alias("gram")
        )
        .count()
    )
    context = expr(f"gram & (shiftleft(1L, {_SYMBOL_BITS} * (order - 1)) - 1)")
    total = F.sum("count").over(Window.partitionBy(*model_cols, "order", context))
    return (
        counts_df.withColumn("order", lit(ORDER))
        .unionByName(lower_order_df)
        .withColumn("total", total)
    )


class SortedHashTable:
    """A numeric lookup table, sorted by key hash and queried by binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        hashes = splitmix64(keys)
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], default).astype(np.float32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or the default if it is missing."""
        indices = np.searchsorted(self._hashes, hashes)
        return self._values[np.where(self._hashes[indices] == hashes, indices, -1)]


@dataclass(frozen=True)
class Level:
    """One order of a model: discounted probabilities (`shares`) and backoff weights (`leftovers`)."""

    shares: SortedHashTable
    leftovers: SortedHashTable

    @classmethod
    def of(
        cls,
        order: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        discount: float,
    ) -> "Level":
        """Build a level from counts. Discounted and pruned probability mass goes to the lower order."""
        discounted_probs = (counts - discount) / totals
        contexts, context_indices = np.unique(
            _context(ngrams, order), return_inverse=True
        )
        backoff_weights = 1 - np.bincount(context_indices, discounted_probs)
        return cls(
            SortedHashTable(ngrams, discounted_probs, 0),
            SortedHashTable(contexts, backoff_weights, 1),
        )


def compute_surprisals(models: list[list[Level]], ngrams: np.ndarray) -> np.ndarray:
    """Return, per model, the surprisal in bits of each highest-order n-gram's last character."""
    probabilities = np.full((len(models), len(ngrams)), 0.5**_SYMBOL_BITS)
    for order in range(1, ORDER + 1):
        suffixes = ngrams >> _SYMBOL_BITS * (ORDER - order)
        suffix_hashes, suffix_indices = np.unique(
            splitmix64(suffixes), return_inverse=True
        )
        context_hashes, context_indices = np.unique(
            splitmix64(_context(suffixes, order)), return_inverse=True
        )
        for model_probs, levels in zip(probabilities, models):
            model_probs *= levels[order - 1].leftovers.get(context_hashes)[
                context_indices
            ]
            model_probs += levels[order - 1].shares.get(suffix_hashes)[suffix_indices]
    return -np.log2(probabilities)


def _context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (1 << _SYMBOL_BITS * (order - 1)) - 1
