"""Tests for slicing training windows into examples. All test turns are synthetic."""

from array import array

import pytest
from tokenizers import Tokenizer

from chartloom.llm.chat_examples import IGNORE_INDEX, build_training_examples
from chartloom.llm.chat_template import TURN_END, TURN_START
from chartloom.llm.chat_windows import WindowBudget, format_chats, explode_windows
from chartloom.llm.jobs import chat_examples, read_conversations
from chartloom.llm.tokens import default_tokenizer_path
from tests.llm.chats import make_malformed_turns, make_turns_df
from tests.llm.texts import EDGE_CASE_TEXTS, make_unique_text, with_conflicting_columns
from tests.support import assert_rows

SORT_COLUMNS = ["conv_id", "part", "window_no", "slice_no"]


@pytest.fixture(scope="module")
def decode():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    return lambda ids: tokenizer.decode(
        [n for n in ids if n != IGNORE_INDEX], skip_special_tokens=False
    )


def reference_slices(window, budget: WindowBudget) -> list[tuple]:
    ids = array("I", window.token_ids).tolist()
    max_tokens = budget.max_tokens
    loss_positions = {
        pos for start, end in window.loss_token_spans for pos in range(start, end)
    }
    prefix = (
        ids[: window.n_lead_tokens] if 2 * window.n_lead_tokens <= max_tokens else []
    )
    slices = [([], [])]
    for pos, token in enumerate(ids):
        if len(slices[-1][0]) == max_tokens:
            context = (
                prefix + ids[pos - min(budget.history_tokens, max_tokens // 4) : pos]
            )
            slices.append((context, [IGNORE_INDEX] * len(context)))
        slices[-1][0].append(token)
        slices[-1][1].append(token if pos in loss_positions else IGNORE_INDEX)
    return [
        (*window[:3], slice_no, *example) for slice_no, example in enumerate(slices)
    ]


@pytest.mark.parametrize(
    "budget", [WindowBudget(1), WindowBudget(23, 1, 0), WindowBudget(60)]
)
def test_slices_match_reference(spark, budget):
    texts = [*EDGE_CASE_TEXTS, *(make_unique_text(n, 10 * n) for n in range(12))]
    rows = [
        row
        for conv_id in (None, 1, 2, 3)
        for row in make_malformed_turns(conv_id, 30, texts)
    ]
    rows += [
        (4, n, role, make_unique_text(role, 90))
        for n, role in enumerate(["system", "assistant"])
    ] * 2
    windows = explode_windows(format_chats(make_turns_df(spark, rows), budget))
    expected = [
        row for window in windows.collect() for row in reference_slices(window, budget)
    ]
    assert_rows(
        build_training_examples(
            with_conflicting_columns(windows, "labels", "slice_no"), budget
        ),
        expected,
    )


def test_long_answer_is_labeled_once_and_slices_repeat_system_turn(spark, decode):
    answer = make_unique_text("long", 20_000)
    budget = WindowBudget(128)
    rows = [
        (1, 0, "system", "Rules"),
        (1, 1, "user", "Go on"),
        (1, 2, "assistant", answer),
    ]
    windows = explode_windows(format_chats(make_turns_df(spark, rows), budget))
    _, *slices = (
        build_training_examples(windows, budget).orderBy(*SORT_COLUMNS).collect()
    )
    prefix = f"{TURN_START}system\nRules{TURN_END}\n{TURN_START}assistant\n"
    assert all(decode(row.input_ids).startswith(prefix) for row in slices)
    assert {len(row.input_ids) for row in slices[:-1]} == {128}
    assert decode(label for row in slices for label in row.labels) == answer


def test_empty_input_yields_no_examples_and_null_window_yields_empty_example(spark):
    windows = explode_windows(format_chats(make_turns_df(spark, [])))
    assert build_training_examples(windows).isEmpty()
    null_window_df = windows.unionByName(
        spark.range(1).toDF("conv_id"), allowMissingColumns=True
    )
    assert_rows(build_training_examples(null_window_df), [(0, None, None, 0, [], [])])


def test_job_respects_small_token_budget_and_labels_all_answers(
    spark, small_tables, decode
):
    examples = (
        chat_examples(spark, small_tables, max_tokens=32)
        .orderBy(*SORT_COLUMNS)
        .collect()
    )
    turns = read_conversations(spark, small_tables).orderBy("conv_id", "turn").collect()
    label_text = decode(label for row in examples for label in row.labels)
    assert label_text == "".join(row.text for row in turns if row.role == "assistant")
    assert max(len(row.input_ids) for row in examples) == 32
    assert any(row.slice_no for row in examples)
