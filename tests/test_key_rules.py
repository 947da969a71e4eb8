"""Key discovery against trying every set of columns."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from claimsflow.operators import key_rules
from claimsflow.operators.key_rules import record_keys


def all_rules(rows, columns, max_share):
    """Every smallest set that settles a column or the record, by counting groups one rule at a time."""
    held = {}
    places = range(len(columns))
    for size in range(1, len(columns) + 1):
        for chosen in combinations(places, size):
            for dependent in [*places, None]:
                if dependent in chosen or any(d == dependent and set(c) <= set(chosen) for c, d in held):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[p] for p in chosen)][None if dependent is None else row[dependent]] += 1
                n = sum(sum(g.values()) - (1 if dependent is None else max(g.values())) for g in groups.values())
                if n <= max_share * len(rows):
                    held[chosen, dependent] = n
    return {(tuple(columns[p] for p in chosen), "record" if d is None else columns[d], n)
            for (chosen, d), n in held.items()}


def found(spark, rows, columns, max_share):
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return {(tuple(r["columns"]), r["dependent"], r["n_exceptions"])
            for r in record_keys(table, columns, max_share).collect()}


@pytest.mark.parametrize("max_share", [0.0, 0.02, 0.25])
def test_rules_equal_trying_every_set(spark, max_share):
    draw = random.Random(5)
    rows = []
    for i in range(400):
        person, drug = draw.randrange(60), draw.randrange(9)
        state = None if person % 7 == 0 else f"s{person % 5}"
        code = "odd" if i % 97 == 0 else f"f{person % 5}"
        rows.append((f"p{person}", state, code, f"d{drug}", f"g{drug // 2}", "same"))
    columns = ["person", "state", "code", "brand", "generic", "source"]
    result = found(spark, rows, columns, max_share)
    assert result == all_rules(rows, columns, max_share)
    assert (("brand",), "generic", 0) in result


def test_repeated_records_and_empty_table(spark):
    assert found(spark, [("a", "x")] * 3, ["k", "v"], 0.0) == {(("k",), "v", 0), (("v",), "k", 0)}
    assert found(spark, [], ["k", "v"], 0.0) == {
        (("k",), "v", 0), (("v",), "k", 0), (("k",), "record", 0), (("v",), "record", 0)}


def test_sets_with_many_valued_columns_stay_in_place(spark, monkeypatch):
    """Rules equal trying every set, and no count shuffles more than a few rows per record."""
    draw = random.Random(7)
    rows = []
    for i in range(1500):
        person, drug = draw.randrange(300), draw.randrange(12)
        city = None if person % 90 == 0 else f"c{person // 3}"
        rows.append((f"p{person}", city, "odd" if i % 211 == 0 else f"s{person // 60}", f"d{drug}", f"g{drug // 2}"))
    columns = ["person", "city", "state", "brand", "generic"]
    shuffled, count = [], key_rules._exceptions

    def watched(codes, rules, first, end):
        shuffled.append((len(rules) * (end - first) / 1024, {rule.columns for rule in rules}))
        return count(codes, rules, first, end)

    monkeypatch.setattr(key_rules, "_exceptions", watched)
    monkeypatch.setattr(key_rules, "ROWS_AT_ONCE", 0, raising=False)
    result = found(spark, rows + rows[:40], columns, 0.01)
    assert result == all_rules(rows + rows[:40], columns, 0.01)
    assert (("person",), "city", 0) in result
    assert max(share for share, _ in shuffled) <= 4
    assert not any(chosen & 0b11 for _, sets in shuffled for chosen in sets)


def test_block_with_more_combinations_than_a_long_holds():
    draw = np.random.default_rng(3)
    columns = [draw.integers(0, 4000, 5000) for _ in range(6)]
    columns = [np.concatenate([column, column[:70]]) for column in columns]
    columns[5][-20:] = 4001
    assert list(key_rules._block_exceptions(columns, 0b11111, [5, 6])) == [20, 70]
