"""Exact order statistics against a brute-force sort, including a hot group."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from claimsflow.operators.order_stats import near_ranks, nearest_rank
from claimsflow.session import session_conf


def brute(values, q):
    s = sorted(values)
    return s[math.ceil(q * len(s)) - 1]


def test_matches_sort_with_skew_and_ties(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 2000))) for _ in range(30000)]
    rows += [("small", float(rnd.random())) for _ in range(7)]
    rows += [(None, float(v)) for v in (5, 1, 3)]
    rows += [("nulls", None), ("one", 2.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in nearest_rank(df, ["g"], "v", {"p50": Fraction(1, 2), "p90": 0.9}).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        assert got[g]["p50"] == brute(vals, 0.5)
        assert got[g]["p90"] == brute(vals, 0.9)


def test_a_large_group_is_ordered_only_near_the_wanted_ranks(spark):
    df = spark.range(40_000).selectExpr("if(id % 10 = 0, id, -1) as g", "(id * 7919) % 40009 / 8 as v")
    with session_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        near = near_ranks(df, ["g"], "v", [0.5]).where("g = -1")
        assert 0 < near.count() < 12_000
        got = nearest_rank(df, ["g"], "v", {"p50": 0.5}).where("g = -1").first()
    assert (got["n"], got["p50"]) == (36_000, brute([i * 7919 % 40009 / 8 for i in range(40_000) if i % 10], 0.5))
