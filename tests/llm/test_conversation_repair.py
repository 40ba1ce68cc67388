"""Tests for conversation repair. All test turns and their faults are synthetic."""

import re
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm import role_grammar
from chartloom.llm.conversation_repair import (
    repair_conversations,
    aggregate_repair_stats,
    explode_repaired_turns,
)
from chartloom.llm.conversations import TurnColumns
from chartloom.llm.jobs import read_conversations, repaired_conversations
from chartloom.llm.role_grammar import EditCosts, RoleGrammar, State, Symbol
from chartloom.session import overridden
from chartloom.workspace import materialize
from tests.llm.chats import (
    make_malformed_turns,
    group_sorted_turns,
    reference_repair,
    make_turns_df,
)
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import NO_BROADCAST_CONF, assert_rows, make_df

symbols = st.builds(
    Symbol, st.sampled_from("sua?"), st.sampled_from([None, "blank", "truncated"])
)
costs = st.builds(EditCosts, *(st.integers(min_cost, 4) for min_cost in (1, 0, 1, 0)))


def brute_force_repair(rows: list[Symbol], costs: EditCosts) -> tuple[int, str]:
    """Return the minimum cost and its edit script by exhaustive search.

    Three consecutive insertions are never needed, since two of them could be omitted.
    """
    inserts = [
        (len(roles) * costs.insert, "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua")
    ]
    steps = [inserts]
    for initial, fault in rows:
        penalty = costs.truncated * (fault == "truncated")
        edits = [
            (penalty, "K", initial),
            *((costs.rerole + penalty, "R", role) for role in "ua"),
        ]
        steps += [[(costs.delete, "D", ""), *edits * (fault != "blank")], inserts]
    scripts = (zip(*script) for script in product(*steps))
    return min(
        (sum(edit_costs), "".join(edits))
        for edit_costs, edits, roles in scripts
        if re.fullmatch("(s?(ua)+)?", "".join(roles))
    )


def min_cost_repair(
    rows: list[Symbol], costs: EditCosts = EditCosts()
) -> tuple[int, str]:
    grammar = RoleGrammar(costs)
    return grammar.finish(grammar.ways(State.NOTHING, rows))


def reassemble_conversations(repaired) -> dict:
    conversations = defaultdict(dict)
    for part in repaired.orderBy("part").collect():
        values = part.asDict() | {"turns": list(map(tuple, part.turns))}
        merged = conversations[part.conv_id]
        for name in repaired.columns[3:]:
            merged[name] = (
                merged[name] + values[name] if name in merged else values[name]
            )
    return conversations


@settings(deadline=None, max_examples=60)
@given(st.lists(symbols, max_size=3), costs)
def test_audit_is_lexicographically_smallest_min_cost_script(rows, costs):
    assert min_cost_repair(rows, costs) == brute_force_repair(rows, costs)


@settings(deadline=None)
@given(st.lists(st.tuples(symbols, st.integers(1, 21)), max_size=5))
def test_run_exponentiation_matches_row_by_row_reference(runs):
    rows = [symbol for symbol, length in runs for _ in range(length)]
    templates = {None: "{}.", "blank": "", "truncated": "{}"}
    turns = [
        (n, row.initial, templates[row.fault].format(n)) for n, row in enumerate(rows)
    ]
    expected = reference_repair(turns)
    assert min_cost_repair(rows) == (expected["cost"], expected["audit"])


def test_long_run_needs_few_advance_calls(monkeypatch):
    advance, calls = role_grammar.advance, []
    monkeypatch.setattr(
        role_grammar, "advance", lambda *args: calls.append(1) or advance(*args)
    )
    assert min_cost_repair([Symbol("u", None)] * 100_000) == (150_000, "KR" * 50_000)
    assert len(calls) < 100


def test_example_conversations_have_expected_stats_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 4, "user", "Because"),
        (1, 5, "assistant", " \n"),
        (2, None, "assistant", "Hello! "),
        (3, -(2**63), "user", None),
        (3, 2**63 - 1, None, ""),
    ]
    repaired = (
        repair_conversations(make_turns_df(spark, rows)).orderBy("conv_id").collect()
    )
    assert [row[3:-1] for row in repaired] == [
        (2, 1, 1, 1, 2, 14, "KKDRD"),
        (0, 0, 0, 0, 0, 3, "IK"),
        (2**63 - 1, 2, 0, 0, 1, 8, "DD"),
    ]
    assert [list(map(tuple, row.turns)) for row in repaired] == [
        [(0, "system", "Be brief."), (1, "user", "Why?"), (4, "assistant", "Because")],
        [(None, "user", ""), (None, "assistant", "Hello! ")],
        [],
    ]


@pytest.mark.parametrize(
    ("part_bytes", "routes"), [(2**22, {}), (900, NO_BROADCAST_CONF)]
)
def test_repair_matches_reference_regardless_of_part_size(spark, part_bytes, routes):
    sizes = {None: 30, -1: 500, **{n: n % 12 for n in range(60)}}
    rows = [
        row
        for conv_id, size in sizes.items()
        for row in make_malformed_turns(conv_id, size, EDGE_CASE_TEXTS)
    ]
    rows += [(-1, 7, "user", "Again.")] * 300
    with overridden(spark, routes):
        repaired = repair_conversations(
            make_turns_df(spark, rows), part_bytes=part_bytes
        )
        repaired = materialize(repaired, "repaired")
    expected = {
        conv_id: reference_repair(turns)
        for conv_id, turns in group_sorted_turns(rows).items()
    }
    assert reassemble_conversations(repaired) == expected
    max_rows_per_part = max(
        len(row.audit.replace("I", "")) for row in repaired.collect()
    )
    assert max_rows_per_part <= part_bytes / 256 + 1
    assert_rows(
        aggregate_repair_stats(repaired),
        [(n, *list(e.values())[:6]) for n, e in expected.items()],
    )
    assert_rows(
        explode_repaired_turns(repaired),
        [
            (n, pos, *turn[1:])
            for n, e in expected.items()
            for pos, turn in enumerate(e["turns"])
        ],
    )


def test_supports_custom_columns_and_empty_input_and_rejects_zero_insert_cost(spark):
    turns = make_df(
        spark, "`a.b` string, n int, who string, role string", [("x", 0, "user", "Hi.")]
    )
    columns = TurnColumns("a.b", "n", "who", "role")
    repaired = repair_conversations(turns, columns=columns)
    assert_rows(repaired.select("conv_id", "audit"), [("x", "KI")])
    assert repair_conversations(turns.limit(0), columns=columns).isEmpty()
    with pytest.raises(ValueError, match="must cost something"):
        EditCosts(insert=0)


def test_job_renumbers_repaired_turns(spark, medium_tables):
    conversations = group_sorted_turns(
        read_conversations(spark, medium_tables).collect()
    )
    expected = [
        (conv_id, turn_no, role, text)
        for conv_id, turns in conversations.items()
        for turn_no, (_, role, text) in enumerate(reference_repair(turns)["turns"])
    ]
    assert_rows(repaired_conversations(spark, medium_tables), expected)
