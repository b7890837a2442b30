"""Per-section or per-field token counts, computed by tokenizing each document once.

Tokenizing sections separately gives wrong counts because tokens merge across section boundaries.
Instead, each token's code point range is range-joined to the section ranges. Both sides are sorted
within a document, so the join is a binary search in the task that tokenized it, and tokens are
never exploded into rows.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, concat_ws, lit, struct

from rxtally.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    reduce_rows,
    is_run_start,
)
from rxtally.llm.columns import (
    limit_arrow_batch_size,
    release_memory,
    text_chunk_slices,
    with_struct_fields,
)

# How to attribute a token that spans several sections: to the first or last section it overlaps,
# or to the one containing most of its code points, with ties going to the earlier section.
ATTRIBUTION_RULES = ("first", "last", "majority")

# Pre-tokenization regex for GPT-2-style byte-level BPE. Whitespace runs are matched in chunks
# because backtracking per character would overflow the regex stack on a million spaces.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256})*\s{1,256}(?!\S)|\s+"
)

_TOKEN_COUNT_SCHEMA = (
    "n_tokens bigint, n_unattributed bigint, section_tokens array<struct<"
    "name: string, start: bigint, end: bigint, n_tokens: bigint, n_crossing: bigint>>"
)


def attribute_tokens(
    docs: DataFrame,
    ranks_path: str,
    sections: Column | None = None,
    rule: str = "majority",
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count the tokens in each `text` using a `tiktoken` rank file and attribute them to sections.

    `sections` is an array of (`name`, `start`, `end`) structs with code point offsets; see also
    `concat_fields_with_sections`. By default each line, including its line break, is a section
    named by its 1-based line number. Adds these columns:

    - `n_tokens`, the total, and `n_unattributed`, the number of tokens that overlap no section;
    - `section_tokens`: the sections sorted by start, each with the `n_tokens` attributed to it by
      `rule` and `n_crossing`, how many of those cross its boundaries. Every token is counted
      exactly once.

    Sections are clipped to the text, and a section that overlaps an earlier one is trimmed to start
    where that one ends. A null bound defaults to the start or end of the text. Null text is treated
    as empty, and a null array as having no sections. Duplicate rows get identical results. Other
    columns are preserved unless their names collide with the added columns.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {ATTRIBUTION_RULES}")
    limit_arrow_batch_size(docs.sparkSession)
    rank_file = Path(ranks_path).read_bytes()

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = OffsetEncoder(rank_file, split_pattern)
        for batch in batches:
            for chunk_slice in text_chunk_slices(batch.field("text")):
                yield _count(encoder, rule, *batch[chunk_slice].flatten())
        release_memory()

    inputs = struct("text", *([] if sections is None else [sections.alias("sections")]))
    return with_struct_fields(
        docs, arrow_udf(count_tokens, _TOKEN_COUNT_SCHEMA).asNondeterministic()(inputs)
    )


def concat_fields_with_sections(
    separator: str, **fields: Column
) -> tuple[Column, Column]:
    """Concatenate fields with `separator` and return the text and one section per field."""
    values = [coalesce(field, lit("")) for field in fields.values()]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return concat_ws(separator, *values), array(*sections)


class OffsetEncoder:
    """A byte-level BPE tokenizer that reports token offsets."""

    def __init__(self, rank_file: bytes, split_pattern: str) -> None:
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "sections", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start and end offsets, and the token count per text.

        Offsets are in code points of the concatenated texts. A token containing only some bytes of
        a code point spans that whole code point.
        """
        ids = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts
        ]
        byte_offsets = lengths_to_offsets(self._token_bytes[np.concatenate(ids)])
        byte_to_code_point = np.cumsum(
            np.frombuffer("".join(texts).encode(), np.uint8) >> 6 != 0b10
        )
        counts = np.fromiter(map(len, ids), np.int64)
        return (
            byte_to_code_point[byte_offsets[:-1]] - 1,
            byte_to_code_point[byte_offsets[1:] - 1],
            counts,
        )


def _count(
    encoder: OffsetEncoder, rule: str, texts: pa.Array, sections: pa.Array | None = None
) -> pa.StructArray:
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    decoded = [text.decode(errors="replace") for text in encoded]
    text_offsets = lengths_to_offsets([len(text) for text in decoded])
    resolved_sections = (
        _line_sections(decoded)
        if sections is None
        else _normalize_sections(sections, text_offsets)
    )
    names, starts, ends, row_offsets = resolved_sections
    token_starts, token_ends, totals = encoder.spans(decoded)
    n_contained, n_crossing = _allocate_tokens(
        token_starts, token_ends, starts, ends, rule
    )
    text_starts = text_offsets[offsets_to_row_indices(row_offsets)]
    counts = n_contained + n_crossing
    section_counts = to_struct_array(
        name=names,
        start=starts - text_starts,
        end=ends - text_starts,
        n_tokens=counts,
        n_crossing=n_crossing,
    )
    return to_struct_array(
        n_tokens=totals,
        n_unattributed=totals - reduce_rows(np.add, counts, row_offsets),
        section_tokens=to_list_array(section_counts, row_offsets),
    )


def _line_sections(
    texts: list[str],
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's name, start and end in the concatenated texts, plus the row offsets."""
    lengths, counts = [], []
    for text in texts:
        *terminated_lengths, tail_length = map(len, text.split("\n"))
        lengths += [length + 1 for length in terminated_lengths] + [tail_length] * bool(
            tail_length
        )
        counts.append(len(terminated_lengths) + bool(tail_length))
    line_offsets = lengths_to_offsets(lengths)
    row_offsets = lengths_to_offsets(counts)
    line_numbers = (
        np.arange(len(lengths)) - row_offsets[offsets_to_row_indices(row_offsets)] + 1
    )
    return (
        pa.array(line_numbers).cast(pa.string()),
        line_offsets[:-1],
        line_offsets[1:],
        row_offsets,
    )


def _normalize_sections(
    sections: pa.Array, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Sort and clip sections and trim overlaps. Returns the same layout as `_line_sections`."""
    row_offsets = lengths_to_offsets(
        pc.list_value_length(sections).fill_null(0).to_numpy()
    )
    row_indices = offsets_to_row_indices(row_offsets)
    text_starts = text_offsets[row_indices]
    text_lengths = np.diff(text_offsets)[row_indices]
    flattened = sections.flatten()
    name, start, end = (
        pc.struct_field(flattened, key) for key in ("name", "start", "end")
    )
    starts = text_starts + start.cast(pa.int64()).fill_null(0).to_numpy().clip(
        0, text_lengths
    )
    ends = text_starts + end.cast(pa.int64()).fill_null(
        int(text_offsets[-1])
    ).to_numpy().clip(0, text_lengths)
    order = np.lexsort([starts, row_indices])
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])
    return name.cast(pa.string()).take(order), starts, ends, row_offsets


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Count each section's fully contained tokens and the crossing tokens attributed to it."""
    contained_start = np.searchsorted(token_starts, starts)
    contained_end = np.searchsorted(token_ends, ends, "right")
    # Only the tokens immediately before and after the contained range can cross a boundary.
    token_idx = np.append(contained_start - 1, contained_end)
    section_idx = np.tile(np.arange(len(starts)), 2)
    in_range = (token_idx >= 0) & (token_idx < len(token_starts))
    token_idx = token_idx[in_range]
    section_idx = section_idx[in_range]
    overlap = np.minimum(token_ends[token_idx], ends[section_idx])
    overlap -= np.maximum(token_starts[token_idx], starts[section_idx])
    sort_key = {"first": section_idx, "last": -section_idx, "majority": -overlap}[rule]
    order = np.lexsort([section_idx, sort_key, token_idx])
    order = order[overlap[order] > 0]
    assigned_sections = section_idx[order[is_run_start(token_idx[order])]]
    return np.maximum(contained_end - contained_start, 0), np.bincount(
        assigned_sections, minlength=len(starts)
    )
