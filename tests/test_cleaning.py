"""Cleaning rules on a small hand-built table with awkward rows.

All names and values below are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsflow.operators import cleaning, profiling, reports

COLUMNS = ["Prscrbr_NPI", "release_id", "Prscrbr_Last_Org_Name", "Prscrbr_First_Name",
           "Prscrbr_State_Abrvtn", "Prscrbr_Type", "Brnd_Name", "Gnrc_Name", "Tot_Clms",
           "Tot_Drug_Cst", "page_offset"]

# Invented rows: copies that only match after cleaning, blanks, junk numbers.
ROWS = [
    ("1001", "r1", "Adams", "Ann", "TX", "Family", "Alpha", "Drugx", "40", "4000.10", 0),
    ("1001", "r1", "Adams", "Ann", "TX", "Family", "Alpha", "Drugx", "40", "4000.10", 5),
    ("1001", "r1", " adams\t", "ANN", "TX", "Family", "alpha ", "Drugx", "40.0", "4000.1", 10),
    ("1001", "r1", "Adams", "Ann", "TX", "Family", "Beta", "Drugx", "20", "1500.00", 0),
    ("1002", "r1", "Baker", "", "CA", "Internal", "Alpha", "Drugx", "", "900.00", 0),
    ("1002", "r1", "Baker", "", "CA", "Internal", "Alpha", "Drugx", "*", "900.00", 5),
    ("1003", "r1", "Muñoz", "Cy", "CA", "Internal", "Alpha", "Drugx", "40", "1,234", 0),
    ("1004", "r1", "Diaz", None, None, "Endo", "Beta", "Drugx", "1e2", "9000.55", 0),
    ("1005", "r1", "Evans", "Eve", "tx", "Family", "Gamma", "Drugx", "11", "100.00", 0),
    ("1006", "r1", "Fox", "Fay", "NY", "Nurse", "Gamma", "Drugx", "NaN", "50.00", 0),
]
# Two more invented rows that the 'Drugx' slice must leave out.
OUTSIDE = [
    ("1007", "r1", "Gray", "Gil", "FL", "Cardio", "Alpha", "DRUGX", "15", "700.00", 0),
    ("1008", "r1", "Hill", "Hal", "FL", "Cardio", "Delta", "Drugy", "30", "300.00", 0),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"{c} {'bigint' if c == 'page_offset' else 'string'}"
                                                 for c in COLUMNS))


def test_parse_rules(spark):
    texts = ["40", "40.0", " 40 ", "4e1", "\t40\n", "12.5", "-12.5", "", "*", "NaN", "N/A",
             "1,234", "$5", "11 .0", "24.0.0", "1e40", None, "4000.105"]
    df = spark.createDataFrame([(t, t) for t in texts], "Tot_Clms string, Tot_Drug_Cst string")
    got = cleaning.coerce_numeric(df).collect()
    counts = [r["Tot_Clms"] for r in got]
    amounts = [r["Tot_Drug_Cst"] for r in got]
    assert counts == [40, 40, 40, 40, 40, 13, -13, None, None, None, None, None, None, None,
                      None, None, None, 4000]
    assert amounts[0] == Decimal("40.00") and amounts[-1] == Decimal("4000.11")
    assert amounts[5] == Decimal("12.50") and amounts[15] is None


def test_normalize_text(spark):
    values = ["　 straße \t", " alpha ", "", None, "é", "é"]
    df = spark.createDataFrame([(v,) for v in values], "Brnd_Name string")
    got = [r[0] for r in cleaning.normalize_text(df).collect()]
    assert got == ["STRASSE", "ALPHA", "", None, "É", "É"]
    again = [r[0] for r in cleaning.normalize_text(cleaning.normalize_text(df)).collect()]
    assert again == got


def test_clean_claims_collapses_copies(raw):
    clean = cleaning.clean_claims(raw)
    assert clean.columns[0] == "release_id" and clean.columns[-1] == "is_suppressed"
    assert "page_offset" not in clean.columns
    assert clean.count() == 7
    dup = cleaning.duplicate_count(raw).first()
    assert (dup["rows_before"], dup["rows_after"], dup["duplicates_dropped"]) == (10, 7, 3)
    flags = {r["Prscrbr_NPI"]: r["is_suppressed"] for r in clean.collect()}
    assert flags["1002"] and flags["1006"] and not flags["1004"]


def test_clean_is_idempotent_and_partition_independent(raw):
    once = cleaning.clean_claims(raw)
    again = cleaning.clean_claims(once.drop("is_suppressed"))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    spread = cleaning.clean_claims(raw.repartition(5))
    assert spread.exceptAll(once).count() == 0 and once.exceptAll(spread).count() == 0


def test_reports_on_edge_rows(raw):
    clean = cleaning.clean_claims(raw)
    totals = reports.total_cost_and_claims(clean).first()
    assert totals["total_drug_cost"] == 14600.65 and totals["total_claims"] == 211
    assert reports.avg_cost_per_claim(clean).first()[0] == 69.20
    overview = reports.table_overview(clean).first()
    assert tuple(overview) == (7, 6, 4, 2, 28.57)
    states = [tuple(r) for r in reports.top_states_by_cost(clean).collect()]
    assert states == [(None, 9000.55, 1), ("TX", 5500.10, 2), ("tx", 100.00, 1), ("CA", None, 1)]
    share = {r[0]: r[2] for r in reports.brand_claim_share(clean).collect()}
    assert share == {"BETA": 56.87, "ALPHA": 37.91, "GAMMA": 5.21}
    top = [(r[0], r[3]) for r in reports.top_records_by_claims(clean).collect()]
    assert top == [("1004", 100), ("1001", 40), ("1003", 40), ("1001", 20), ("1005", 11)]


def test_missing_claims_column_skips_flag(spark):
    df = spark.createDataFrame([("a", "1")], "Brnd_Name string, Tot_Drug_Cst string")
    assert "is_suppressed" not in cleaning.clean_claims(df).columns


def test_empty_and_all_suppressed(spark, raw):
    empty = cleaning.clean_claims(raw.limit(0))
    assert reports.total_cost_and_claims(empty).first()[0] is None
    assert reports.suppressed_pct(empty).first()[0] is None
    assert reports.cost_by_state(empty).count() == 0
    blanked = cleaning.clean_claims(raw.withColumn("Tot_Clms", F.lit("")))
    assert reports.suppressed_pct(blanked).first()[0] == 100.0
    assert reports.avg_cost_per_claim(blanked).first()[0] is None


def test_cleaning_plan_has_one_exchange_and_no_python(spark, sf001):
    from claimsflow.plans.reports import clean_table
    plan = clean_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_slice_profiles_and_reports_on_edge_table(spark):
    schema = ", ".join(f"{c} {'bigint' if c == 'page_offset' else 'string'}" for c in COLUMNS)
    table = spark.createDataFrame(ROWS + OUTSIDE, schema)
    sliced = profiling.slice_filter(table, "Gnrc_Name", "Drugx")
    assert sliced.count() == 10
    candidates = spark.createDataFrame(
        [("Gnrc_Name", "Drugx"), ("Prscrbr_Type", "Family"), ("Prscrbr_State_Abrvtn", "MD")],
        "filter_field string, filter_value string")
    sizes = {(r[0], r[1]): r[2] for r in profiling.candidate_slice_counts(table, candidates).collect()}
    assert sizes == {("Gnrc_Name", "Drugx"): 10, ("Prscrbr_Type", "Family"): 5,
                     ("Prscrbr_State_Abrvtn", "MD"): 0}
    nulls = {r[0]: (r[1], r[2]) for r in profiling.null_profile(sliced).collect()}
    assert nulls["Prscrbr_First_Name"] == (1, 2)
    assert nulls["Prscrbr_State_Abrvtn"] == (1, 0)
    assert nulls["Tot_Clms"] == (0, 1)
    clean = cleaning.clean_claims(sliced)
    assert clean.count() == 7
    types = [tuple(r) for r in reports.top_types_by_claims(clean).collect()]
    assert types == [("Endo", 100, 1), ("Family", 71, 3), ("Internal", 40, 1)]
    brands = [tuple(r) for r in reports.brand_breakdown(clean).collect()]
    assert brands == [("BETA", 2, 120, 10500.55), ("ALPHA", 2, 80, 4000.10), ("GAMMA", 1, 11, 100.00)]
