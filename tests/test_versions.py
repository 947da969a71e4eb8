"""Comparing table versions: the planted changes, all of them and nothing else."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from claimsflow.operators.versions import bucket_digests, differing_records

SCHEMA = "id int, a string, b string, amount decimal(10,2)"


def changes(spark, old, new, buckets=64):
    found = differing_records(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), buckets)
    return {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}


def test_planted_changes(spark):
    base = [(i, f"name {i}", None, None) for i in range(500)]
    new = list(base)
    new[7] = (7, None, "name 7", None)     # moved to the next column
    new[8] = (8, "", None, None)           # altered
    new.append(base[9])                    # repeated
    new.append((900, None, None, None))    # added
    new.remove(base[10])                   # lost
    random.Random(1).shuffle(new)
    assert changes(spark, base, new) == {
        base[7]: (1, 0), (7, None, "name 7", None): (0, 1), base[8]: (1, 0), (8, "", None, None): (0, 1),
        base[9]: (1, 2), (900, None, None, None): (0, 1), base[10]: (1, 0)}
    assert changes(spark, new, base) == {k: v[::-1] for k, v in changes(spark, base, new).items()}


@pytest.mark.parametrize("buckets", [1, 5, 1 << 16])
def test_random_versions_against_counting(spark, buckets):
    draw = random.Random(buckets)
    values = [None, "", "x", "X"]
    old, new = ([(draw.choice([None, 1, 2]), draw.choice(values), draw.choice(values), None) for _ in range(300)]
                for _ in range(2))
    want, other = Counter(old), Counter(new)
    assert changes(spark, old, new, buckets) == {
        r: (want[r], other[r]) for r in want.keys() | other.keys() if want[r] != other[r]}


def test_order_files_and_empty_tables(spark):
    rows = [(i % 40, "a", None, None) for i in range(200)]
    table = spark.createDataFrame(rows, SCHEMA)
    other = table.select("amount", "b", "a", "id").repartition(7)
    assert differing_records(table, other).isEmpty()
    assert differing_records(table.limit(0), table.limit(0)).isEmpty()
    assert differing_records(table, table.limit(0)).count() == 40
    with pytest.raises(ValueError):
        differing_records(table, table.drop("b"))


def test_only_changed_buckets_are_compared(spark):
    table = spark.range(10_000).selectExpr("id", "id % 7 AS a")
    later = table.selectExpr("id", "IF(id = 5, 100, a) AS a")
    first, second = ({r.bucket: r.digest for r in bucket_digests(t, 1000).collect()} for t in (table, later))
    assert 1 <= sum(first.get(b) != second.get(b) for b in first.keys() | second.keys()) <= 2


def test_records_are_shuffled_once(spark):
    table = spark.createDataFrame([(1, "a", "b", None)], SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = differing_records(table, table.union(table))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [line for line in plan.splitlines() if "Join" in line and "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
