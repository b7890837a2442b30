"""Exact edit-distance similarity join that uses blocking to avoid a cross join.

If a string is split into `max_edits + 1` segments, at least one segment appears unchanged, at a
predictable position, in any similar string (Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings
that share a segment form a block. Names are repetitive, so a block such as "ends in this
patronymic" can still be large. Its members are similar only if they remain so without the shared
segment, so the remainders are split recursively until every block is small.

Every split multiplies the row count. Spark therefore splits only blocks that are too large for a
task, and each task performs the remaining splits in memory, without a shuffle.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    explode,
    floor,
    inline,
    left,
    length,
    levenshtein,
    lit,
    nullif,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from rxtally.operators.frames import broadcast_if_small, union_all
from rxtally.storage import reliable_checkpoint

# Blocks with more candidate pairs are split again. Affects performance only, never the result.
PAIRS_PER_BLOCK = 4096

# Blocks with more texts are split before being sent to a task. Also affects performance only.
TEXTS_PER_TASK = 400_000

# (text, remainder) pairs, where the remainder is the text with its shared segments removed.
_BlockMembers = list[tuple[str, str]]


def find_similar_pairs(
    texts: DataFrame,
    by: Sequence[str] = (),
    max_edits: int = 2,
    pairs_per_block: int = PAIRS_PER_BLOCK,
    texts_per_task: int = TEXTS_PER_TASK,
) -> DataFrame:
    """Return all `left`/`right` pairs with equal `by` keys and a `distance` of at most `max_edits`.

    `texts` must contain distinct rows of `by`, `text` and `is_left`. Right texts are replicated
    more, so put the smaller side on the right. An edit inserts, deletes or replaces a code point.
    """
    # Replicate each right text for every length that a matching left text could have.
    length_diffs = when(col("is_left"), array(lit(0))).otherwise(
        sequence(lit(-max_edits), lit(max_edits))
    )
    members = reliable_checkpoint(texts).select(
        "*", col("text").alias("rest"), explode(length_diffs).alias("surplus")
    )
    members = members.withColumn(
        "block", xxhash64(length("rest") - col("surplus"), *by)
    )
    finalized = []
    while True:
        oversized = reliable_checkpoint(
            _find_oversized_blocks(members, max_edits, texts_per_task)
        )
        if oversized.isEmpty():
            return _verify_candidate_pairs(
                union_all(*finalized, members), by, max_edits, pairs_per_block
            )
        finalized.append(
            members.join(broadcast_if_small(oversized), "block", "left_anti")
        )
        pending = members.join(
            broadcast_if_small(oversized.filter("has_pairs")), "block", "left_semi"
        )
        members = _cut(reliable_checkpoint(pending), max_edits)


def _cut(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each member to one sub-block per candidate segment and remove it from `rest`."""
    segment_shifts = [
        struct(lit(segment).alias("piece"), lit(shift).alias("shift"))
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    segment, shift, length_diff, remainder = map(
        col, ("piece", "shift", "surplus", "rest")
    )
    left_length = length(remainder) - length_diff
    start = floor(segment * left_length / (max_edits + 1)).cast("int") + shift
    end = floor((segment + 1) * left_length / (max_edits + 1)).cast("int") + shift
    # Segment n can be assumed to have n edits before it, leaving max_edits - n for the suffix.
    is_valid_shift = when(col("is_left"), shift == 0).otherwise(
        F.abs(length_diff - shift) <= max_edits - segment
    )
    segment_text = substr(remainder, start + 1, end - start)
    return (
        members.select("*", inline(array(*segment_shifts)))
        .filter(
            is_valid_shift
            & (left_length >= 0)
            & (start >= 0)
            & (end <= length(remainder))
        )
        .withColumn("block", xxhash64("block", left_length, segment, segment_text))
        .withColumn("rest", concat(left(remainder, start), substr(remainder, end + 1)))
        .drop("piece", "shift")
    )


def _find_oversized_blocks(
    members: DataFrame, max_edits: int, texts_per_task: int
) -> DataFrame:
    """Return blocks too large for a task that can be split, or dropped for having only one side."""
    is_left = col("is_left")
    block_stats = members.groupBy("block").agg(
        (count("*") > texts_per_task).alias("is_large"),
        (bool_or(is_left) & bool_or(~is_left)).alias("has_pairs"),
        bool_or(is_left & (length("rest") > max_edits)).alias("can_be_cut"),
    )
    return block_stats.filter("is_large AND (can_be_cut OR NOT has_pairs)").select(
        "block", "has_pairs"
    )


def _verify_candidate_pairs(
    members: DataFrame, by: Sequence[str], max_edits: int, pairs_per_block: int
) -> DataFrame:
    def build_sub_blocks(block: pa.Table) -> pa.Table:
        left_members, right_members = [], []
        columns = block.select(["is_left", "text", "rest"]).to_pydict()
        for is_left, text, remainder in zip(*columns.values()):
            (left_members if is_left else right_members).append(
                (text, text if remainder is None else remainder)
            )
        sub_blocks = list(
            _split_block(left_members, right_members, max_edits, pairs_per_block)
        )
        key_arrays = [pa.repeat(block[key][0], len(sub_blocks)) for key in by]
        text_arrays = [
            pa.array(
                [sub_block[side] for sub_block in sub_blocks], pa.list_(pa.string())
            )
            for side in (0, 1)
        ]
        return pa.table([*key_arrays, *text_arrays], [*by, "left", "right"])

    null_array = lit(None).cast("array<string>")
    schema = members.select(
        *by, null_array.alias("left"), null_array.alias("right")
    ).schema
    left_length = (length("rest") - col("surplus")).alias("left_length")
    remainder = nullif("rest", "text").alias("rest")
    return (
        members.select("block", *by, left_length, "is_left", "text", remainder)
        .groupBy("block", *by, "left_length")
        .applyInArrow(build_sub_blocks, schema)
        .withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .select(
            *by,
            "left",
            "right",
            levenshtein("left", "right", max_edits).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )


def _split_block(
    left_members: _BlockMembers,
    right_members: _BlockMembers,
    max_edits: int,
    pairs_per_block: int,
) -> Iterator[tuple[list[str], list[str]]]:
    """Recursively split a block as in `_cut`, yielding each sub-block's left and right texts."""
    if not (left_members and right_members):
        return
    left_length = len(left_members[0][1])
    if (
        len(left_members) * len(right_members) <= pairs_per_block
        or left_length <= max_edits
    ):
        yield [text for text, _ in left_members], [text for text, _ in right_members]
        return
    for segment in range(max_edits + 1):
        start, end = (
            n * left_length // (max_edits + 1) for n in (segment, segment + 1)
        )
        blocks: dict[str, tuple[_BlockMembers, _BlockMembers]] = {}
        for text, remainder in left_members:
            block = blocks.setdefault(remainder[start:end], ([], []))
            block[0].append((text, remainder[:start] + remainder[end:]))
        for shift in range(-min(segment, start), segment + 1):
            low, high = start + shift, end + shift
            for text, remainder in right_members:
                if abs(
                    len(remainder) - left_length - shift
                ) > max_edits - segment or high > len(remainder):
                    continue
                if block := blocks.get(remainder[low:high]):
                    block[1].append((text, remainder[:low] + remainder[high:]))
        for block in blocks.values():
            yield from _split_block(*block, max_edits, pairs_per_block)
