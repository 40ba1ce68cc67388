"""Split conversations into training windows that fit a token budget.

Each turn is formatted and tokenised once. Window boundaries are then found by binary search over
prefix sums of the token counts. A window contains whole turns: the system turn, a short history
overlapping an earlier window, and as many new turns as fit. Only new assistant turns contribute
to the loss, so each response is trained on exactly once.
"""

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartloom.functions.columns import ColumnOrName, column
from chartloom.llm.chat_template import (
    AFTER_TURN,
    TURN_END,
    TURN_START,
    escape_turn_texts,
    parse_turns,
    role_line,
    unescape_turn_text,
)
from chartloom.llm.conversations import (
    ASSISTANT,
    PART_BYTES,
    SYSTEM,
    TurnColumns,
    map_parts,
    split_into_parts,
)
from chartloom.llm.tokens import TOKEN_BYTES, default_tokenizer_path, make_text_encoder
from chartloom.operators.frames import union_all

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_WINDOWS_SCHEMA = (
    "windows array<struct<text: string, token_ids: binary, n_tokens: int, n_repeated: int, "
    f"n_lead_tokens: int, loss_spans: {_SPANS_TYPE}, loss_token_spans: {_SPANS_TYPE}>>"
)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits and loss settings for a training window.

    Attributes:
        max_tokens: Maximum tokens per window, including special tokens.
        history_turns, history_tokens: Limits on repeated history, excluding the system turn.
        learn_turn_end: Whether an assistant's end-of-turn token contributes to the loss.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    learn_turn_end: bool = False

    def __post_init__(self):
        if self.max_tokens < 1 or min(self.history_turns, self.history_tokens) < 0:
            raise ValueError(
                "A window needs room for a token, and history cannot be negative."
            )


class WindowSpan(NamedTuple):
    """The indices of a window's ``repeated`` context turns and its ``new`` turns."""

    repeated: list[int]
    new: range


def plan_window_spans(
    token_counts: Sequence[int],
    is_assistant: Sequence[bool],
    budget: WindowBudget,
    has_system: bool = False,
    first_new: int = 0,
) -> Iterator[WindowSpan]:
    """Yield window spans covering the turns from ``first_new`` on. Earlier turns are context only.

    Each window has at least one new turn besides the system turn, and history is trimmed to make
    room for it. Every window but the last ends on an assistant turn where possible, so that the
    next prompt stays in the same window as its response.
    """
    offsets = [0, *accumulate(token_counts)]
    n_turns = len(token_counts)
    n_system = int(has_system)
    capacity = budget.max_tokens - offsets[n_system]
    while first_new < n_turns:
        start = max(first_new, n_system)
        min_end = min(start + 1, n_turns)
        history_budget = max(
            min(budget.history_tokens, capacity - (offsets[min_end] - offsets[start])),
            0,
        )
        min_history_start = max(start - budget.history_turns, n_system)
        history_start = bisect_left(
            offsets, offsets[start] - history_budget, min_history_start, start
        )
        end = max(bisect_right(offsets, offsets[history_start] + capacity) - 1, min_end)
        if end < n_turns:
            end = next(
                (idx for idx in range(end, start, -1) if is_assistant[idx - 1]), end
            )
        repeated = [*range(min(n_system, first_new)), *range(history_start, start)]
        yield WindowSpan(repeated, range(first_new, end))
        first_new = end


class _FormattedTurn(NamedTuple):
    """A formatted turn with its loss span in code points and tokens (used for assistant turns)."""

    text: str
    token_ids: bytes
    loss: tuple[int, int]
    token_loss: tuple[int, int]


def _pack_token_ids(*token_ids: int) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@dataclass(frozen=True)
class _ChatFormatter:
    """Executor-side formatter. ``start``, ``end`` and ``after`` hold turn delimiter token ids."""

    budget: WindowBudget
    encode: Callable[[pa.Array], pa.Array]
    start: bytes
    end: bytes
    after: bytes

    def with_tokens(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Add columns for each row's ``role_line``, escaped ``body`` and their token ids."""
        roles = batch["role"].dictionary_encode()
        role_lines = pa.array(
            map(role_line, roles.dictionary.to_pylist()), batch["text"].type
        )
        bodies = escape_turn_texts(batch["text"])
        token_ids = self.encode(pa.concat_arrays([role_lines, bodies]))
        new_columns = {
            "role_line": role_lines.take(roles.indices),
            "role_ids": token_ids.take(roles.indices),
            "body": bodies,
            "body_ids": token_ids[len(role_lines) :],
        }
        return pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | new_columns
        )

    def format_part(self, rows: list[dict]) -> dict:
        """Build windows covering the rows that are not marked ``is_context``."""
        turns = [self._turn(row) for row in rows]
        is_assistant = [row["role"] == ASSISTANT for row in rows]
        spans = plan_window_spans(
            [len(turn.token_ids) // TOKEN_BYTES for turn in turns],
            is_assistant,
            self.budget,
            has_system=rows[0]["role"] == SYSTEM and not rows[0].get("position"),
            first_new=sum(bool(row.get("is_context")) for row in rows),
        )
        return {"windows": [_build_window(turns, is_assistant, span) for span in spans]}

    def _turn(self, row: dict) -> _FormattedTurn:
        header = TURN_START + row["role_line"]
        header_ids = self.start + row["role_ids"]
        n_loss_chars = len(row["body"]) + self.budget.learn_turn_end * len(TURN_END)
        n_loss_tokens = len(row["body_ids"]) // TOKEN_BYTES + self.budget.learn_turn_end
        n_header_tokens = len(header_ids) // TOKEN_BYTES
        return _FormattedTurn(
            header + row["body"] + TURN_END + AFTER_TURN,
            header_ids + row["body_ids"] + self.end + self.after,
            (len(header), len(header) + n_loss_chars),
            (n_header_tokens, n_header_tokens + n_loss_tokens),
        )


def _build_window(
    turns: Sequence[_FormattedTurn], is_assistant: Sequence[bool], span: WindowSpan
) -> dict:
    turn_indices = [*span.repeated, *span.new]
    loss_spans = []
    loss_token_spans = []
    n_chars = n_tokens = 0
    for idx in turn_indices:
        turn = turns[idx]
        n_lead_tokens = n_tokens + turn.token_loss[0]
        if is_assistant[idx] and idx in span.new:
            loss_spans.append(tuple(n_chars + offset for offset in turn.loss))
            loss_token_spans.append(
                tuple(n_tokens + offset for offset in turn.token_loss)
            )
        n_chars += len(turn.text)
        n_tokens += len(turn.token_ids) // TOKEN_BYTES
    return {
        "text": "".join(turns[idx].text for idx in turn_indices),
        "token_ids": b"".join(turns[idx].token_ids for idx in turn_indices),
        "n_tokens": n_tokens,
        "n_repeated": len(span.repeated),
        "n_lead_tokens": n_lead_tokens,
        "loss_spans": loss_spans,
        "loss_token_spans": loss_token_spans,
    }


def _replicate_context_turns(turns_df: DataFrame, history_turns: int) -> DataFrame:
    """Replicate the system turn to all later parts, and each part's last turns to the next part."""
    part = F.col("part")
    last_part = F.col("n_parts") - 1
    is_system = (F.col("position") == 0) & (F.col("role") == SYSTEM)
    system_df = turns_df.filter(is_system).withColumn(
        "part", F.explode(F.sequence(part + 1, last_part))
    )
    latest_first = Window.partitionBy("conv_id", "part").orderBy(F.desc("position"))
    history_df = (
        turns_df.filter(~is_system & (part < last_part))
        .withColumn("rank_no", F.row_number().over(latest_first))
        .filter(F.col("rank_no") <= history_turns)
        .withColumn("part", part + 1)
    )
    return system_df.union(history_df.drop("rank_no")).withColumn(
        "is_context", F.lit(True)
    )


def format_chats(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    columns: TurnColumns = TurnColumns(),
    *,
    tokenizer_path: str | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Apply ``chat_template`` and split conversations into windows with token ids and loss spans.

    Rows are ordered by turn number (nulls first), with ties broken by role and text. Duplicate
    rows count as separate turns, a null role or text is treated as empty, and rows with a null id
    form one conversation. A leading ``system`` turn starts every window. Turns are never truncated
    or dropped: one that exceeds the budget gets its own window, which ``build_training_examples``
    splits. Other columns are ignored, and empty input produces empty output.

    Args:
        tokenizer_path: Path to a ``tokenizers`` file. Missing special tokens are assigned the
            next available ids.
        part_bytes: Approximate maximum bytes of input text per output row, and therefore per task
            at a time. Each part starts a new window, with history from the previous part.

    Returns:
        One row per conversation, or per ``part`` (of ``n_parts``) for very long ones, with
        ``conv_id`` and ``windows``. Each window has ``text``; ``token_ids``, packed as
        little-endian 32-bit integers; ``n_tokens``; ``n_repeated``, the number of leading turns
        repeated from an earlier window; ``n_lead_tokens``, the number of tokens before the last
        turn's text; and zero-based ``loss_spans`` (code points) and ``loss_token_spans`` (tokens).
    """
    path = tokenizer_path or default_tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    formatter = _ChatFormatter(
        budget,
        make_text_encoder(turns_df.sparkSession, path),
        start=_pack_token_ids(tokenizer.token_to_id(TURN_START)),
        end=_pack_token_ids(tokenizer.token_to_id(TURN_END)),
        after=_pack_token_ids(
            *tokenizer.encode(AFTER_TURN, add_special_tokens=False).ids
        ),
    )
    parts_df, long_parts_df = split_into_parts(turns_df, columns, part_bytes)
    if long_parts_df is not None:
        parts_df = union_all(
            [
                parts_df,
                long_parts_df,
                _replicate_context_turns(long_parts_df, budget.history_turns),
            ]
        )
    return map_parts(
        parts_df, formatter.format_part, _WINDOWS_SCHEMA, formatter.with_tokens
    )


def explode_windows(chats_df: DataFrame) -> DataFrame:
    """Explode ``format_chats`` output to one row per window, with a per-part ``window_no``."""
    windows_df = chats_df.select(
        "conv_id", "part", F.posexplode("windows").alias("window_no", "window")
    )
    return windows_df.select("conv_id", "part", "window_no", "window.*")


def extract_original_turns(windows: ColumnOrName) -> Column:
    """Parse each turn's ``role`` and ``text`` from the windows, skipping repeated context."""

    def extract_new_turns(window: Column) -> Column:
        return F.filter(
            parse_turns(window["text"]), lambda _, idx: idx >= window["n_repeated"]
        )

    return F.flatten(F.transform(column(windows), extract_new_turns))


def extract_loss_texts(windows: ColumnOrName) -> Column:
    """Return the unescaped text of each loss span in the windows, in order."""

    def extract_window_loss_texts(window: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return window["text"].substr(span["start"] + 1, span["end"] - span["start"])

        return F.transform(
            window["loss_spans"], lambda span: unescape_turn_text(extract_span(span))
        )

    return F.flatten(F.transform(column(windows), extract_window_loss_texts))
