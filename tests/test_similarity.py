"""Tests that the edit-distance join matches a brute-force search. All names are fictional."""

import random
import re
from itertools import combinations, groupby

import pyarrow as pa
import pytest

from tests.support import assert_rows, select
from tillhouse.audits.accounts import similar_customers
from tillhouse.operators import similarity
from tillhouse.operators.similarity import find_similar_text_pairs


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", "a", "é", "\U0001f6d2"])
        text = text[:position] + replacement + text[position + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(("crowd", "max_edits"), [(3, 2), (6, 1)])
def test_finds_all_similar_pairs_in_oversized_blocks(
    spark, monkeypatch, crowd, max_edits
):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    rng = random.Random(3)
    originals = [
        "",
        "ab",
        "aaaaaa",
        "ann lee",
        "walk-in account 7",
        "walk-in account 1234",
    ]
    texts = sorted(
        {(rng.randrange(2), add_typos(rng, t)) for t in originals for _ in range(70)}
    )
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in combinations(texts, 2)
        if block == other_block and (distance := edit_distance(a, b)) <= max_edits
    ]
    df = spark.createDataFrame(pa.table(list(zip(*texts)), ["block", "name"]))
    assert_rows(find_similar_text_pairs(df, ["block"], "name", max_edits), expected)


def test_similar_customers_match_brute_force(spark, tables):
    def ascii_lower(text):
        return text.encode().lower().decode()

    accounts = sorted(
        (
            (birth_date, ascii_lower(postal).replace(" ", "")),
            customer_id,
            re.sub(" +", " ", ascii_lower(name).strip(" ")),
        )
        for customer_id, birth_date, postal, name in select(
            tables,
            "SELECT customer_id, birth_date, customer_postal, customer_name FROM customers",
        )
    )
    expected = [
        (left_id, right_id, distance)
        for _, block in groupby(accounts, lambda account: account[0])
        for (_, left_id, left_name), (_, right_id, right_name) in combinations(block, 2)
        if (distance := edit_distance(left_name, right_name)) <= 2
    ]
    assert_rows(similar_customers(spark, tables), expected)
