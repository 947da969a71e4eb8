"""Each comparison against its reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from claimsflow.operators import comparisons
from claimsflow.operators import comparisons_sql as S
from claimsflow.plans import comparisons as C
from tests.helpers import assert_matches_sql

CASES = [
    ("prescriber_history_job", S.PRESCRIBER_HISTORY_SQL),
    ("dashboard_cube_job", S.DASHBOARD_CUBE_SQL),
    ("release_completeness", S.RELEASE_COMPLETENESS_SQL),
    ("drug_growth_drivers", S.DRUG_GROWTH_DRIVERS_SQL),
    ("drug_cost_change_effects", S.DRUG_COST_CHANGE_EFFECTS_SQL),
    ("prescriber_cost_index", S.PRESCRIBER_COST_INDEX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_comparison_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(C, name)(spark, data_dir), sql, data_dir)


def test_cost_change_effects_by_hand(spark):
    """Brand A goes from 10 claims at 2.00 to 20 at 3.00; B at 5.00 is new; C is lost; the odd rows do not count."""
    rows = [("r1", "G", "A", 10, "20.00", False), ("r1", "G", "C", 10, "40.00", False),
            ("r2", "G", "A", 20, "60.00", False), ("r2", "G", "B", 10, "50.00", False),
            ("r2", "G", "A", None, "99.00", True), ("r2", "G", "A", 5, None, False), ("r2", "new", "A", 1, "1.00", False),
            ("unknown", "G", "A", 1, "1.00", False),
            ("r1", None, None, 8, "1.00", False), ("r2", None, None, 9, "1.00", False)]
    clean = spark.createDataFrame(rows, "release_id string, Gnrc_Name string, Brnd_Name string, Tot_Clms bigint, "
                                  "cost string, is_suppressed boolean").selectExpr("*", "cast(cost AS decimal(18,2)) AS Tot_Drug_Cst")
    releases = spark.createDataFrame([("r1", 2020), ("r2", 2021)], "release_id string, data_year int")
    found = {tuple(r) for r in comparisons.drug_cost_change_effects(clean, releases).collect()}
    # The nameless drug: one claim more at 0.125, and 9 claims cheaper by 1/8 - 1/9 each.
    assert found == {(2021, "G", 50.0, 30.0, 20.0, 0.0), (2021, None, 0.0, 0.13, -0.13, 0.0)}


def test_digests_tell_rows_apart(spark):
    rows = [("a", None), ("a", ""), (None, "a"), ("", "a"), ("a1:b", ""), ("a", "1:b"), ("-", None), (None, "-"), ("ab", "c"), ("a", "bc")]
    df = spark.createDataFrame(rows + rows, "x string, y string")
    assert df.select(comparisons.record_digest(df)).distinct().count() == len(rows)


def test_landed_rows_are_counted_without_shuffling_them(spark, sf001):
    plan = C.release_completeness(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("Prscrbr_City" in line for line in shuffles)
