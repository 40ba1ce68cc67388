"""Synthetic test conversations and a reference implementation of conversation repair."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tests.llm.texts import with_conflicting_columns
from tests.support import make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    conflicting_names = [
        "part",
        "n_parts",
        "position",
        "is_repeat",
        "is_context",
        "entry",
        "body",
    ]
    return with_conflicting_columns(
        make_df(spark, TURN_SCHEMA, rows).repartition(3), *conflicting_names
    )


def make_malformed_turns(
    conv_id: int | None, n_turns: int, texts: list[str | None]
) -> list[tuple]:
    """Generate turns with repeated or invalid roles, duplicate texts, and tied or null numbers."""
    rng = random.Random(str(conv_id))
    rows = []
    role = "system"
    for turn_no in range(n_turns):
        if rng.random() < 0.6:
            role = rng.choice(["user", "assistant"] * 5 + ["system", "tool", "", None])
        turn = rng.choice([turn_no] * 8 + [turn_no - 1, None])
        text = rng.choice(
            [f"Turn {turn_no}."] * 6 + [f"Turn {turn_no}", rng.choice(texts)]
        )
        rows.append((conv_id, turn, role, text))
    return rows


def group_sorted_turns(rows: Iterable[tuple]) -> dict[int | None, list[tuple]]:
    """Group rows by conversation into sorted ``(turn, role, text)`` tuples."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return conversations


def find_faults(turns: list[tuple]) -> list[str | None]:
    faults = []
    for index, (_, role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = (role, text) in [previous[1:] for previous in turns[:index]]
        if not non_whitespace or is_duplicate:
            faults.append("duplicate" if non_whitespace else "blank")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def reference_repair(turns: list[tuple]) -> dict:
    """Compute the minimum-cost repair by dynamic programming, one row at a time in reverse.

    The state is the previous role's initial, and ``best`` holds its cheapest suffix repair.
    """
    faults = find_faults(turns)
    next_role = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    def apply_insertions(best: dict) -> dict:
        for state, role in [*next_role.items()] * 3:
            if role[0] in best:
                cost, audit, repaired_turns = best[role[0]]
                candidate = (cost + 3, "I" + audit, [(None, role, ""), *repaired_turns])
                best[state] = min(
                    best.get(state, candidate), candidate, key=lambda path: path[:2]
                )
        return best

    best = apply_insertions({"": (0, "", []), "a": (0, "", [])})
    for (turn, role, text), fault in reversed(list(zip(turns, faults))):
        suffix, best, penalty = best, {}, 3 * (fault == "truncated")
        for state, expected_role in next_role.items():
            edits = [(4, "D", state, [])]
            if fault in (None, "truncated"):
                edits.append(
                    (3 + penalty, "R", expected_role[0], [(turn, expected_role, text)])
                )
                if role[:1] == expected_role[0] or (state, role[:1]) == ("", "s"):
                    edits.append((penalty, "K", role[0], [(turn, role, text)]))
            best[state] = min(
                (
                    cost + suffix[target][0],
                    edit + suffix[target][1],
                    repaired_turns + suffix[target][2],
                )
                for cost, edit, target, repaired_turns in edits
            )
        best = apply_insertions(best)

    turn_numbers = {turn for turn, _, _ in turns} - {None}
    transitions = (
        prev_role[:1] + role[:1] for (_, prev_role, _), (_, role, _) in pairwise(turns)
    )
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            transition not in ("su", "ua", "au") for transition in transitions
        ),
        **dict(zip(["cost", "audit", "turns"], best[""])),
    }
