"""Tests for connected components. All document numbers are synthetic."""

import random

from chartloom.operators.components import assign_group_ids, shared_value_edges
from tests.support import assert_rows, make_df

PERSON_SCHEMA = "id string, card string, licence string"
DOCUMENT_COLUMNS = ["card", "licence"]


def test_long_chain_and_clique_each_form_one_component(spark):
    ids = random.Random(3).sample([f"c{n:03}" for n in range(200)], 200)
    chain = [(id_, f"x{n // 2}", f"y{(n + 1) // 2}") for n, id_ in enumerate(ids)]
    clique = [(f"d{n:03}", "placeholder", None) for n in range(300)]
    expected = [(row[0], "c000", 200) for row in chain] + [
        (row[0], "d000", 300) for row in clique
    ]
    assert_rows(
        assign_group_ids(
            make_df(spark, PERSON_SCHEMA, chain + clique), "id", DOCUMENT_COLUMNS
        ),
        expected,
    )


def test_blank_values_and_cross_column_matches_do_not_link_records(spark):
    document_pairs = [
        ("1", None),
        (None, "1"),
        ("1 ", None),
        ("", " "),
        ("", " "),
        (None, None),
    ]
    people = [(f"p{n}", *documents) for n, documents in enumerate(document_pairs)]
    groups = assign_group_ids(
        make_df(spark, PERSON_SCHEMA, people), "id", DOCUMENT_COLUMNS
    )
    assert_rows(groups, [(id_, id_, 1) for id_, *_ in people])


def test_shared_value_edge_count_is_linear_not_quadratic(spark):
    people = make_df(
        spark, PERSON_SCHEMA, [(f"p{n}", "placeholder", None) for n in range(100)]
    )
    assert shared_value_edges(people, "id", DOCUMENT_COLUMNS).count() == 99
