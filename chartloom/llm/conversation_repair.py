"""Detect faults in conversations and repair them with minimum-cost edits.

``role_grammar`` computes the edits. A multi-part conversation needs two extra steps. Each part is
first reduced to a matrix of best paths between states, and those matrices alone then determine
every part's entry and exit states. The result is identical to repairing the whole conversation at
once, although no task sees all of it.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from chartloom.functions.columns import zero_if_null
from chartloom.llm.conversations import (
    PART_BYTES,
    TurnColumns,
    map_parts,
    split_into_parts,
)
from chartloom.llm.role_grammar import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    NO_PATH,
    TRUNCATED,
    EditCosts,
    RoleGrammar,
    State,
    Symbol,
    transition_on_keep,
    next_turn,
    role_to_symbol,
)
from chartloom.operators.frames import union_all
from chartloom.operators.lookup import lookup, with_group_values
from chartloom.workspace import LARGE_WRITE_OPTIONS, materialize

WHITESPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = ".!?"
# Allowed pairs of consecutive roles, identified by their initials.
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

_COUNT_COLUMNS = [*FAULTS, "illegal", "cost"]
_REPAIR_SCHEMA = (
    f"gaps long, {', '.join(f'{name} long' for name in _COUNT_COLUMNS)}, audit string, "
    "turns array<struct<turn: long, role: string, text: string>>"
)
_PART_SUMMARY_SCHEMA = "costs array<array<double>>, preferences array<array<int>>, turn long, initial string"
_BOUNDARY_SCHEMA = (
    "part long, entry int, exit int, turn_before long, initial_before string"
)
_MAX_LONG = 2**63 - 1


def _classify_turns(rows: Sequence[dict]) -> Iterator[Symbol]:
    seen = set()
    for row in rows:
        dedup_key = (row["role"], row["text"])
        stripped = row["text"].rstrip(WHITESPACE)
        if not stripped:
            fault = BLANK
        elif dedup_key in seen or row.get("is_repeat"):
            fault = DUPLICATE
        else:
            fault = None if stripped[-1] in SENTENCE_TERMINATORS else TRUNCATED
        seen.add(dedup_key)
        yield role_to_symbol(row["role"], fault)


def _apply_edits(rows: Sequence[dict], edits: str, state: int) -> Iterator[tuple]:
    """Apply the edits and yield the ``turn``, ``role`` and ``text`` of each resulting turn."""
    row_iter = iter(rows)
    for edit in edits:
        row = {"turn": None, "text": ""} if edit == INSERT else next(row_iter)
        if edit == DELETE:
            continue
        if edit == KEEP:
            role = row["role"]
            state = transition_on_keep(state, row["role"][0])
        else:
            role, state = next_turn(state)
        yield row["turn"], role, row["text"]


def _repair_part(grammar: RoleGrammar, rows: list[dict]) -> dict:
    """Repair a whole conversation, or one part whose rows have the ``_BOUNDARY_SCHEMA`` columns."""
    boundary = rows[0]
    symbols = list(_classify_turns(rows))
    entry_state = boundary.get("entry") or State.NOTHING
    exit_state = boundary.get("exit")
    paths = grammar.ways(entry_state, symbols)
    cost, edits = grammar.finish(paths) if exit_state is None else paths[exit_state]

    turn_numbers = [boundary.get("turn_before"), *(row["turn"] for row in rows)]
    turn_pairs = pairwise(number for number in turn_numbers if number is not None)
    initials = filter(
        None, [boundary.get("initial_before"), *(symbol.initial for symbol in symbols)]
    )
    return {
        "gaps": min(
            sum(max(curr - prev - 1, 0) for prev, curr in turn_pairs), _MAX_LONG
        ),
        **{fault: sum(symbol.fault == fault for symbol in symbols) for fault in FAULTS},
        "illegal": sum(
            pair not in VALID_ROLE_TRANSITIONS for pair in pairwise(initials)
        ),
        "cost": cost,
        "audit": edits,
        "turns": list(_apply_edits(rows, edits, entry_state)),
    }


def _summarize_part(grammar: RoleGrammar, rows: list[dict]) -> dict:
    """Return a part's cost matrix, edit sequence ordering per entry state, and last turn."""
    symbols = list(_classify_turns(rows))
    last_row = rows[-1]
    matrix = [grammar.ways(state, symbols) for state in State]
    if last_row["part"] == last_row["n_parts"] - 1:
        matrix = [
            [grammar.finish(paths), *[NO_PATH] * (len(State) - 1)] for paths in matrix
        ]
    return {
        "costs": [[cost for cost, _ in paths] for paths in matrix],
        "preferences": [
            sorted(State, key=lambda target: paths[target][1]) for paths in matrix
        ],
        "turn": last_row["turn"],
        "initial": symbols[-1].initial,
    }


def _resolve_boundary_states(summaries: list[dict]) -> Iterator[dict]:
    """Yield each part's boundary states on the minimum-cost path, breaking ties by edit order."""
    suffix_costs = [[0] * len(State)]
    for summary in reversed(summaries[1:]):
        suffix_costs.append(
            [min(map(add, costs, suffix_costs[-1])) for costs in summary["costs"]]
        )

    state = State.NOTHING
    prev_summary = {"turn": None, "initial": None}
    for summary, remaining_costs in zip(summaries, reversed(suffix_costs)):
        total_costs = dict(
            enumerate(map(add, summary["costs"][state], remaining_costs))
        )
        next_state = min(summary["preferences"][state], key=total_costs.get)
        yield summary | {
            "entry": state,
            "exit": None if summary is summaries[-1] else next_state,
            "turn_before": prev_summary["turn"],
            "initial_before": prev_summary["initial"],
        }
        state, prev_summary = next_state, summary


def _with_boundary_states(rows: DataFrame, grammar: RoleGrammar) -> DataFrame:
    """Add boundary states and cross-part duplicate flags to multi-part conversations."""
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256))
    rows = with_group_values(
        rows.withColumn("content", content_hash), "content", at=F.min("position")
    )
    rows = rows.withColumn("is_repeat", F.col("position") > F.col("at")).drop(
        "content", "at"
    )
    rows = materialize(rows, "long-turns", **LARGE_WRITE_OPTIONS)
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(_BOUNDARY_SCHEMA)])

    def resolve_boundaries(summaries: pa.Table) -> pa.Table:
        boundaries = _resolve_boundary_states(summaries.sort_by("part").to_pylist())
        return pa.Table.from_pylist(list(boundaries), to_arrow_schema(schema))

    # Groups stay small: each part's megabytes of turns are summarized in a few numbers.
    summaries = map_parts(rows, partial(_summarize_part, grammar), _PART_SUMMARY_SCHEMA)
    boundaries = materialize(
        summaries.groupBy("conv_id").applyInArrow(resolve_boundaries, schema),
        "part-borders",
    )
    return lookup(rows, boundaries, ["conv_id", "part"], "inner", null_safe=True)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    columns: TurnColumns = TurnColumns(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Repair each conversation into an optional system turn followed by user/assistant pairs.

    Rows are ordered by turn number (nulls first), then by role and text. A null role or text is
    treated as empty, and rows with a null id form one conversation. Each row gets the first fault
    that applies: ``blank`` if it has only whitespace, ``duplicate`` if its role and text occurred
    earlier (as in a duplicate row), or ``truncated`` if it does not end in one of
    ``SENTENCE_TERMINATORS``. Texts are never shortened, regardless of length. Other columns are
    ignored, and empty input produces an empty result.

    Args:
        part_bytes: Approximate limit on the text in one output row, and therefore on the text that
            a task holds at a time.

    Returns:
        One row per conversation, or per ``part`` of ``n_parts`` for a very long one. Each row has
        ``conv_id``; ``gaps``, the count of missing turn numbers, capped at the maximum long; a row
        count for each fault; ``illegal``, the count of adjacent role pairs not in
        ``VALID_ROLE_TRANSITIONS``; the repair ``cost``; ``audit``, the minimum-cost edit sequence
        with one initial per Keep, Rerole, Delete or Insert, ties broken by ASCII order; and the
        repaired ``turns``. An inserted turn has a null ``turn`` number and an empty ``text``.
    """
    grammar = RoleGrammar(costs)
    rows, multi_part_rows = split_into_parts(turns, columns, part_bytes)
    if multi_part_rows is not None:
        rows = union_all([rows, _with_boundary_states(multi_part_rows, grammar)])
    return map_parts(rows, partial(_repair_part, grammar), _REPAIR_SCHEMA)


def aggregate_repair_stats(repaired: DataFrame) -> DataFrame:
    """Sum the counts and cost from ``repair_conversations`` per conversation."""
    gaps = F.coalesce(F.try_sum("gaps"), F.lit(_MAX_LONG)).alias("gaps")
    return repaired.groupBy("conv_id").agg(
        gaps, *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode a materialized ``repair_conversations`` result into turns, renumbered from 0."""
    n_turns = F.size("turns").cast("long")
    running_total = F.sum("n_turns").over(Window.partitionBy("conv_id").orderBy("part"))
    sizes = repaired.where(F.col("n_parts") > 1).select(
        "conv_id", "part", n_turns.alias("n_turns")
    )
    offsets = sizes.select(
        "conv_id", "part", (running_total - F.col("n_turns")).alias("n_before")
    )
    joined = lookup(repaired, offsets, ["conv_id", "part"], null_safe=True)
    rows = joined.select(
        "conv_id", "n_before", F.posexplode("turns").alias("at", "repaired")
    )
    turn = (zero_if_null("n_before") + F.col("at")).alias("turn")
    return rows.select("conv_id", turn, "repaired.role", "repaired.text")
