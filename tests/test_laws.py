"""Laws between reports, a differential test of the number parser, plan shapes."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimsflow.operators import cleaning, reports
from claimsflow.sources.tables import raw_claims

PATTERN = re.compile(r"[ \t\r\n]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[ \t\r\n]*")


def reference_count(text):
    """Plain-Python statement of the count rule."""
    if text is None:
        return None
    m = PATTERN.fullmatch(text)
    if not m:
        return None
    try:
        value = Decimal(m.group(1)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(value) >= Decimal(10) ** 38 or not (-(2 ** 63) <= value < 2 ** 63):
        return None
    return int(value)


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return cleaning.clean_claims(raw_claims(spark, sf001))


def test_brand_totals_add_up(clean):
    total = reports.total_cost_and_claims(clean).first()
    sums = reports.brand_breakdown(clean).agg(F.sum("total_claims"), F.sum("total_cost")).first()
    assert sums[0] == total["total_claims"]
    assert abs(sums[1] - total["total_drug_cost"]) < 0.01


def test_top_k_is_head_of_full_table(clean):
    full = reports.cost_by_state(clean).orderBy(F.desc_nulls_last("total_cost"),
                                                F.asc_nulls_last("Prscrbr_State_Abrvtn"))
    assert full.limit(5).collect() == reports.top_states_by_cost(clean).collect()
    types = reports.claims_by_type(clean).orderBy(F.desc_nulls_last("total_claims"),
                                                  F.asc_nulls_last("Prscrbr_Type"))
    assert types.limit(5).collect() == reports.top_types_by_claims(clean).collect()


def test_drill_down_sums_to_charts(clean):
    pairs = reports.state_type_totals(clean)
    by_state = {r[0]: (r[1], r[2]) for r in pairs.groupBy("Prscrbr_State_Abrvtn")
                .agg(F.sum("total_cost"), F.sum("num_records")).collect()}
    for r in reports.cost_by_state(clean).collect():
        cost, n = by_state[r[0]]
        assert n == r[2]
        assert (cost is None and r[1] is None) or abs(cost - r[1]) < 0.01
    by_type = {r[0]: r[1] for r in pairs.groupBy("Prscrbr_Type").agg(F.sum("total_claims")).collect()}
    assert by_type == {r[0]: r[1] for r in reports.claims_by_type(clean).collect()}


def test_claim_shares_sum_to_100(clean):
    shares = reports.brand_claim_share(clean)
    n, total = shares.agg(F.count("*"), F.sum("pct_claims")).first()
    assert abs(total - 100) <= 0.01 * n


def test_top_k_plan(clean):
    plan = reports.top_states_by_cost(clean)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eE ,$\t\nN/A*", max_size=12), min_size=1, max_size=40))
def test_parse_count_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "Tot_Clms string")
    got = [r[0] for r in cleaning.coerce_numeric(df).collect()]
    assert got == [reference_count(t) for t in texts]


def test_suppressed_rows_are_dropped_before_the_dedup_shuffle(spark, sf001):
    from claimsflow.plans.reports import clean_table
    plan = reports.top_states_by_cost(clean_table(spark, sf001)) \
        ._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    dedup_exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    filters = [i for i, line in enumerate(lines) if "Filter" in line and "Tot_Clms" in line]
    assert filters and min(filters) > dedup_exchange
