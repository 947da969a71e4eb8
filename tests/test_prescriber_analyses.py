"""Reach, cost intervals, combinations and lineage on small tables. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from claimsflow.operators.combinations import drug_combinations
from claimsflow.operators.intervals import avg_cost_interval, poisson_weights
from claimsflow.operators.lineage import row_fetch_lineage
from claimsflow.plans.reach import add_releases, prescriber_reach


def test_adding_a_release_equals_building_anew(spark, scratch_dir):
    draw = random.Random(2)
    rows = [(f"r{y}", str(draw.randint(0, 3000)), draw.choice(["OH", "NY", None])) for y in (1, 2, 3) for _ in range(3000)]
    table = spark.createDataFrame(rows, "release_id string, Prscrbr_NPI string, Prscrbr_State_Abrvtn string")
    years = spark.createDataFrame([("r1", 2001), ("r2", 2002), ("r3", 2004)], "release_id string, data_year int")
    add_releases(table, f"{scratch_dir}/all")
    add_releases(table.where("release_id != 'r3'"), f"{scratch_dir}/steps")
    add_releases(table.where("release_id = 'r3'"), f"{scratch_dir}/steps")
    one, other = ({tuple(r) for r in prescriber_reach(spark, f"{scratch_dir}/{d}", years).collect()} for d in ("all", "steps"))
    assert one == other and len(one) == 6 * 4
    exact = len({npi for r, npi, _ in rows if r != "r1"})
    assert abs(next(r[4] for r in one if r[:3] == (2002, 2004, True)) - exact) <= 0.05 * exact


SALES = "Brnd_Name string, Prscrbr_NPI string, Tot_Clms bigint, Tot_Drug_Cst decimal(18,2), is_suppressed boolean"


def test_interval_against_plain_draws(spark):
    draw = np.random.default_rng(8)
    data = {brand: [(str(i), int(c), round(float(c * p), 2)) for i, (c, p) in enumerate(zip(
        draw.integers(11, 400, n), draw.lognormal(3, 0.6, n)))] for brand, n in (("A", 400), (None, 45))}
    rows = [(brand, *r, False) for brand, own in data.items() for r in own]
    rows += [("A", "0", None, 9.0, True), ("one", "1", 20, 50.0, False), ("free", "1", 20, None, False), ("none", "1", 0, 1.0, False)]
    table = spark.createDataFrame([(b, n, c, None if p is None else round(p * 100), s) for b, n, c, p, s in rows],
                                  SALES.replace("decimal(18,2)", "bigint")).selectExpr(
        "Brnd_Name", "Prscrbr_NPI", "Tot_Clms", "CAST(Tot_Drug_Cst / 100.0 AS decimal(18,2)) AS Tot_Drug_Cst", "is_suppressed")
    got = {r.Brnd_Name: r for r in avg_cost_interval(table).collect()}
    assert got.keys() == {"A", None, "one"} and tuple(got["one"])[1:] == (1, 2.5, 2.5, 2.5)
    for brand, own in data.items():
        claims, cost = np.array([r[1] for r in own]), np.array([r[2] for r in own])
        taken = draw.integers(0, len(own), (20_000, len(own)))
        ratios = cost[taken].sum(axis=1) / claims[taken].sum(axis=1)
        r = got[brand]
        assert r.n_prescribers == len(own) and abs(r.avg_cost_per_claim - cost.sum() / claims.sum()) < 1e-9
        assert 0.005 <= (ratios <= r.low).mean() and (ratios < r.low).mean() <= 0.05
        assert 0.005 <= (ratios >= r.high).mean() and (ratios > r.high).mean() <= 0.05
    again = {r.Brnd_Name: r for r in avg_cost_interval(table.repartition(5, "Tot_Clms"), salts=3).collect()}
    assert again == got


def test_intervals_hold_the_true_price(spark):
    """Of 200 brands with the same true price, about 95 % have it within their interval."""
    draw = np.random.default_rng(3)
    rows = [(f"b{b}", str(b * 1000 + i), int(c), float(round(c * p, 2)), False) for b in range(200) for i, (c, p) in enumerate(
        zip(draw.integers(50, 150, 80), draw.uniform(5, 15, 80)))]
    table = spark.createDataFrame(rows, SALES.replace("decimal(18,2)", "double")).selectExpr(
        "* EXCEPT (Tot_Drug_Cst)", "CAST(Tot_Drug_Cst AS decimal(18,2)) AS Tot_Drug_Cst")
    held = [r.low <= 10 <= r.high for r in avg_cost_interval(table).collect()]
    assert len(held) == 200 and 0.88 <= np.mean(held) <= 0.99


def test_weights_are_poisson():
    weights = poisson_weights(np.arange(2000), 1001)
    assert weights.shape == (2000, 1001)
    assert abs(weights.mean() - 1) < 0.005 and abs(weights.var() - 1) < 0.01
    assert np.abs(np.corrcoef(weights[:5].astype(float)) - np.eye(5)).max() < 0.15


def test_combinations_against_brute_force(spark):
    draw = random.Random(6)
    drugs = ["A", "B", "C", "D", "E", None]
    rows = [(str(n), d) for n in range(60) for d in draw.sample(drugs, draw.randint(1, 5))] + [("0", "A"), ("99", None)]
    rows += [(str(n), "Z") for n in range(3)] + [(str(n), "Y") for n in range(3)]  # exactly 5 % of 60
    used = {}
    for npi, drug in rows:
        if drug:
            used.setdefault(npi, set()).add(drug)
    base = len(used)
    single = Counter(d for own in used.values() for d in own)
    want = {}
    for size in range(2, 8):
        for found, n in Counter(c for own in used.values() for c in combinations(sorted(own), size)).items():
            if n * 20 >= base:
                want[found] = (n, n / base, n / base / np.prod([single[d] / base for d in found]))
    got = drug_combinations(spark.createDataFrame(rows, "Prscrbr_NPI string, Gnrc_Name string"))
    found = {tuple(r.drugs): tuple(r)[1:] for r in got.collect()}
    assert found.keys() == want.keys() and ("Y", "Z") in found
    assert all(np.allclose(found[k], v, rtol=1e-12) for k, v in want.items())
    assert drug_combinations(got.sparkSession.createDataFrame([], "Prscrbr_NPI string, Gnrc_Name string")).isEmpty()


def test_lineage_by_hand(spark):
    def at(minute):
        return dt.datetime(2024, 1, 1, 0, minute)

    fetches = [(1, "r", 0, at(1), 200), (2, "r", 0, at(3), 200), (3, "r", 0, at(3), 200), (4, "r", 0, at(4), 500),
               (5, "r", 0, at(9), 200), (6, "r", 5, at(9), 200)]
    rows = [("a", "r", 0, at(5)), ("a", "r", 0, at(5)), ("b", "r", 0, at(2)), ("c", "r", 0, at(0)), ("d", "r", 5, at(9)),
            ("e", "s", 0, at(5)), ("f", None, None, None)]
    got = row_fetch_lineage(
        spark.createDataFrame(rows, "id string, release_id string, page_offset bigint, landed_at timestamp"),
        spark.createDataFrame(fetches, "fetch_id bigint, release_id string, page_offset bigint, fetched_at timestamp, http_status int"))
    assert got.columns == ["id", "release_id", "page_offset", "landed_at", "fetch_id", "fetched_at"]
    assert sorted((r.id, r.fetch_id) for r in got.collect()) == [
        ("a", 3), ("a", 3), ("b", 1), ("c", None), ("d", 6), ("e", None), ("f", None)]


def test_combinations_read_the_table_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(name):
        read.add(1)
        return name

    rows = [(str(i), drug) for i in range(10) for drug in ("A", "B")]
    table = spark.createDataFrame(rows, "Prscrbr_NPI string, Gnrc_Name string") \
        .withColumn("Gnrc_Name", F.udf(count, "string")("Gnrc_Name"))
    table.where(F.col("Gnrc_Name").isNotNull()).groupBy("Prscrbr_NPI").agg(F.collect_set("Gnrc_Name")).collect()
    once = read.value
    assert [tuple(r)[:2] for r in drug_combinations(table).collect()] == [(["A", "B"], 10)]
    assert read.value == 2 * once
