"""Format conversations for training using a declarative chat template.

The template's roles are the states of a finite-state machine: a turn is in order if its role is an
allowed transition from the previous turn's state. Each turn is rendered as a header, its escaped
text and an end marker, each with a loss flag. Validation and formatting run entirely in Spark SQL
and keep one row per turn.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    asc_nulls_last,
    coalesce,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    isnotnull,
    isnull,
    lag,
    lit,
    replace,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxtally.llm.arrays import is_run_start
from rxtally.llm.columns import limit_arrow_batch_size

START_STATE = "<start>"
CHUNK_TURNS = 1024

_TURN_SCHEMA = (
    "position bigint, is_last boolean, output string, learnt string, violates boolean"
)
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_violations bigint"
)


@dataclass(frozen=True)
class Role:
    """A role's header, allowed previous states, loss flag and whether it may end a conversation."""

    header: str
    follows: tuple[str, ...]
    has_loss: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Declarative definition of a chat format.

    In message text, `escape` is doubled and the n-th string in `controls` is replaced by `escape`
    followed by the digit n, which prevents marker injection. A role missing from `roles` is written
    between the prefix and suffix in `other_role`.
    """

    roles: Mapping[str, Role]
    end_of_turn: str
    other_role: tuple[str, str]
    controls: tuple[str, ...]
    escape: str = "\\"
    end_has_loss: bool = False

    def __post_init__(self) -> None:
        headers = [role.header for role in self.roles.values()] + [self.other_role[0]]
        end_markers = self.end_of_turn, self.other_role[1]
        if len(self.escape) != 1 or self.escape.isdigit() or len(self.controls) > 10:
            raise ValueError(
                "A template has one escape character and at most ten control strings"
            )
        if any(
            not text or self.escape in text or text[0].isdigit()
            for text in self.controls
        ):
            raise ValueError(
                "A control string is empty, holds the escape or starts with a digit"
            )
        if not all(
            marker.startswith(self.controls) for marker in (*headers, *end_markers)
        ):
            raise ValueError("Every marker must start with a control string")
        if any(
            end.startswith(end[i:]) for end in end_markers for i in range(1, len(end))
        ):
            raise ValueError("A closing marker cannot end as it begins")
        if sum(
            header.startswith(other) for header in headers for other in headers
        ) > len(headers):
            raise ValueError("No header may begin with another")
        previous_states = {
            state for role in self.roles.values() for state in role.follows
        }
        if not previous_states <= {START_STATE, *self.roles}:
            raise ValueError("A role can only follow START or another role")

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in `text`. Null is treated as an empty string."""
        text = coalesce(text, lit(""))
        for raw, code in self._codes().items():
            text = replace(text, lit(raw), lit(code))
        return text

    def unescaped(self, text: str) -> str:
        """Reverse `escaped` and return the original text."""
        if self.escape not in text:
            return text
        raw_by_code = {code: raw for raw, code in self._codes().items()}
        return re.sub(
            re.escape(self.escape) + ".", lambda match: raw_by_code[match[0]], text
        )

    def parse(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Yield `(role, text)` for each turn of a formatted conversation streamed in chunks."""
        remainder = ""
        for chunk in chunks:
            *turns, remainder = (remainder + chunk).split(self.end_of_turn)
            yield from map(self._parse_turn, turns)
        if remainder:
            raise ValueError("The last turn has no end marker")

    def _parse_turn(self, turn: str) -> tuple[str, str]:
        for name, role in self.roles.items():
            if turn.startswith(role.header):
                return name, self.unescaped(turn.removeprefix(role.header))
        prefix, suffix = self.other_role
        name, separator, text = turn.removeprefix(prefix).partition(suffix)
        if not (turn.startswith(prefix) and separator):
            raise ValueError("A turn has no header")
        return self.unescaped(name), self.unescaped(text)

    def _codes(self) -> dict[str, str]:
        control_codes = {
            control: f"{self.escape}{n}" for n, control in enumerate(self.controls)
        }
        return {self.escape: self.escape * 2, **control_codes}


HEADING_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("### System: ", follows=(START_STATE,)),
        "user": Role("### User: ", follows=(START_STATE, "system", "assistant")),
        "assistant": Role(
            "### Assistant: ", follows=("user", "tool"), has_loss=True, may_end=True
        ),
        "tool": Role("### Tool: ", follows=("assistant", "tool")),
    },
    end_of_turn="</turn>\n",
    other_role=("### <role>", "</role>: "),
    controls=("###", "</turn>", "</role>"),
)


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = HEADING_TEMPLATE,
    chunk_turns: int = CHUNK_TURNS,
) -> DataFrame:
    """Validate and format `turns_df` (`conv_id`, `turn`, `role`, `text`), adding these columns:

    - `position` (1-based, ordered by `turn`) and `is_last`;
    - `segments`: the (`text`, `loss`) structs that make up the turn;
    - `violation`: null, or the first match among `unknown_role`, `unnumbered`, `repeated_number`,
      `out_of_order` and `unfinished` (a last turn whose role may not end a conversation).

    Conversations are partitioned into chunks of `chunk_turns` turn numbers. Only the final state
    carries over between chunks, so even a very long conversation is spread across tasks.

    Invalid rows are flagged, never dropped. Null text is treated as empty, and a null role as an
    unknown role with an empty name. Null turn numbers sort last, and ties are broken by role and
    then text. Rows with a null `conv_id` form a single conversation. Other columns are preserved
    unless their names collide with the added columns.
    """
    chunk_key = struct("conv_id", expr(f"turn div {chunk_turns}").alias("number"))
    # `text` is a separate sort key column, so blank it in the struct to avoid shuffling it twice.
    payload = struct("*").withField("text", lit("")).alias("row")
    chunked_df = turns_df.select(
        chunk_key.alias("stretch"), "turn", "role", "text", payload
    )
    chunk_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    row_num = row_number().over(chunk_window)
    state = when(row_num == 1, F.col("entry_state")).otherwise(
        lag("role").over(chunk_window)
    )
    with_state_df = chunked_df.join(
        _compute_chunk_states(chunked_df), "stretch"
    ).withColumns(
        {
            "position": F.col("turns_before") + row_num,
            "is_last": F.col("turns_before") + row_num == F.col("all_turns"),
            "state": state,
            "is_repeat": F.col("turn") == lag("turn").over(chunk_window),
        }
    )
    formatted_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("position", F.col("position"))
        .withField("is_last", F.col("is_last"))
        .withField("segments", _build_segments(template))
        .withField("violation", _detect_violation(template))
    )
    return with_state_df.select(formatted_row.alias("row")).select("row.*")


def build_training_examples(formatted_df: DataFrame, max_turns: int = 256) -> DataFrame:
    """Aggregate formatted turns into one row per conversation: `text`, `segments`, `n_violations`.

    Conversations longer than `max_turns` turns are split into multiple rows, numbered by `part`.
    """
    part = expr(f"(position - 1) div {max_turns}").alias("part")
    segments = flatten(
        array_sort(collect_list(struct("position", "segments")))["segments"]
    )
    return formatted_df.groupBy("conv_id", part).agg(
        array_join(segments["text"], "").alias("text"),
        segments.alias("segments"),
        count("violation").alias("n_violations"),
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = HEADING_TEMPLATE
) -> DataFrame:
    """Re-parse and hash the formatted text to verify that it round-trips.

    Returns one row per conversation: `n_turns`; `turns_sha256`, over each turn's role and text,
    both newline-terminated; `loss_chars` and `loss_sha256`, over the unescaped text under the loss
    mask; `formatted_chars`; and `n_violations`.

    A conversation that is complete and sorted within one batch, as nearly all are after
    `format_turns`, is hashed map-side so its text is not shuffled again. Hashing is sequential, so
    each remaining conversation is streamed through a single task, one batch at a time.
    """
    limit_arrow_batch_size(formatted_df.sparkSession)
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    turns_df = formatted_df.select(
        "conv_id",
        "position",
        "is_last",
        array_join("segments.text", "").alias("output"),
        array_join(loss_segments["text"], "").alias("learnt"),
        isnotnull("violation").alias("violates"),
    )
    digest_schema = StructType(
        [turns_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    combined_schema = StructType([*digest_schema, *StructType.fromDDL(_TURN_SCHEMA)])
    partial_df = turns_df.mapInArrow(
        partial(
            _digest_complete_conversations, template, to_arrow_schema(combined_schema)
        ),
        combined_schema,
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_df.mapInArrow(
        partial(
            _digest_remaining_conversations, template, to_arrow_schema(digest_schema)
        ),
        digest_schema,
    )


def _compute_chunk_states(chunked_df: DataFrame) -> DataFrame:
    """Return each chunk's entry state, preceding turn count and conversation turn count."""
    chunk_stats_df = chunked_df.groupBy("stretch").agg(
        count("*").alias("size"),
        F.max(struct("turn", "role"))["role"].alias("exit_state"),
    )
    conversation_window = Window.partitionBy("stretch.conv_id")
    ordered_window = conversation_window.orderBy(asc_nulls_last("stretch.number"))
    return chunk_stats_df.select(
        "stretch",
        lag("exit_state", 1, START_STATE).over(ordered_window).alias("entry_state"),
        (F.sum("size").over(ordered_window) - F.col("size")).alias("turns_before"),
        F.sum("size").over(conversation_window).alias("all_turns"),
    )


def _detect_violation(template: ChatTemplate) -> Column:
    is_allowed = _lookup_by_role(
        template, lambda role: F.col("state").isin(list(role.follows))
    )
    may_end = _lookup_by_role(template, lambda role: lit(role.may_end))
    return (
        when(may_end.isNull(), "unknown_role")
        .when(isnull("turn"), "unnumbered")
        .when(F.col("is_repeat"), "repeated_number")
        .when(~is_allowed.eqNullSafe(True), "out_of_order")
        .when(F.col("is_last") & ~may_end, "unfinished")
    )


def _build_segments(template: ChatTemplate) -> Column:
    prefix, suffix = map(lit, template.other_role)
    default_header = concat(prefix, template.escaped(F.col("role")), suffix)
    header = _lookup_by_role(template, lambda role: lit(role.header))
    has_loss = _lookup_by_role(template, lambda role: lit(role.has_loss)).eqNullSafe(
        True
    )
    segments = (
        (coalesce(header, default_header), lit(False)),
        (template.escaped(F.col("text")), has_loss),
        (lit(template.end_of_turn), has_loss & template.end_has_loss),
    )
    return array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _lookup_by_role(template: ChatTemplate, getter: Callable[[Role], Column]) -> Column:
    """Apply `getter` to the row's role; null if the role is not in the template."""
    cases = (
        when(F.col("role") == name, getter(role))
        for name, role in template.roles.items()
    )
    return coalesce(*cases)


def _digest_complete_conversations(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each conversation complete in its batch with a digest; pass other turns through."""
    for batch in batches:
        turns, rows = _rows(batch), []
        conv_codes = batch["conv_id"].dictionary_encode("encode").indices.to_numpy()
        position_offsets = batch["position"].to_numpy() - np.arange(len(batch))
        offsets = [
            *np.flatnonzero(is_run_start(conv_codes, position_offsets)).tolist(),
            len(batch),
        ]
        for run in (turns[start:end] for start, end in pairwise(offsets)):
            is_complete = run[0]["position"] == 1 and run[-1]["is_last"]
            rows += (
                [{"conv_id": run[0]["conv_id"], **_compute_digest(template, run)}]
                if is_complete
                else run
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _digest_remaining_conversations(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one digest per conversation from sorted rows holding either its digest or its turns."""

    def get_digest(rows: Iterator[dict]) -> dict:
        first_row = next(rows)
        if first_row["position"] is None:
            return first_row
        return {
            "conv_id": first_row["conv_id"],
            **_compute_digest(template, chain([first_row], rows)),
        }

    conversations = groupby(
        chain.from_iterable(map(_rows, batches)), itemgetter("conv_id")
    )
    for rows in batched((get_digest(group) for _, group in conversations), 10_000):
        yield pa.RecordBatch.from_pylist(list(rows), schema)


def _rows(batch: pa.RecordBatch) -> list[dict]:
    """Convert a batch like `to_pylist`, but use the much faster NumPy path where it is lossless."""
    names = batch.schema.names
    columns = (
        col.to_pylist() if col.null_count else col.to_numpy(False).tolist()
        for col in batch
    )
    return [dict(zip(names, row)) for row in zip(*columns)]


def _compute_digest(
    template: ChatTemplate, turns: Iterable[dict]
) -> dict[str, int | str]:
    counts = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_violations"], 0
    )
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()

    def iter_formatted_turns() -> Iterator[str]:
        for turn in turns:
            loss_text = template.unescaped(turn["learnt"])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
            counts["formatted_chars"] += len(turn["output"])
            counts["n_violations"] += turn["violates"]
            yield turn["output"]

    for role, text in template.parse(iter_formatted_turns()):
        turns_hash.update(f"{role}\n{text}\n".encode())
        counts["n_turns"] += 1
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
