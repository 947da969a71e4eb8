"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from claimsflow.operators import approx, cleaning, reports
from claimsflow.sources.tables import raw_claims


def test_distinct_estimates_within_five_percent(spark, sf001):
    clean = cleaning.clean_claims(raw_claims(spark, sf001))
    a = approx.approx_table_overview(clean).first()
    e = reports.table_overview(clean).first()
    for col in ("unique_prescribers", "states_represented"):
        assert abs(a[col] - e[col]) <= 0.05 * e[col]
    for col in ("total_rows", "suppressed_rows", "pct_suppressed"):
        assert a[col] == e[col]
    est = {r[0]: r for r in approx.approx_prescribers_by_state(clean).collect()}
    exact = clean.groupBy("Prscrbr_State_Abrvtn").agg(
        F.count("*").alias("n"), F.count_distinct("Prscrbr_NPI").alias("d")).collect()
    for state, n, d in exact:
        assert est[state]["num_records"] == n
        assert abs(est[state]["n_prescribers"] - d) <= 0.05 * d


def test_quantile_ranks_within_one_percent(spark, sf001):
    clean = cleaning.clean_claims(raw_claims(spark, sf001))
    rows = reports.cost_per_claim_rows(clean).select("Gnrc_Name", "cost_per_claim").collect()
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    got = {r[0]: r for r in approx.approx_cost_per_claim_quantiles(clean).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[g]["n_rows"] == n
        for q, v in ((0.5, got[g]["p50"]), (0.9, got[g]["p90"])):
            target = math.ceil(q * n)
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            distance = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert distance <= 0.01 * n
