"""Profiles and checks against plain pandas computations over the same table."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from claimsflow.functions.text import UNICODE_WHITESPACE
from claimsflow.operators import cleaning, profiling, quality, sampling
from claimsflow.schema import MEASURE_COLUMNS
from claimsflow.sources.tables import raw_claims, slice_candidates, state_codes


@pytest.fixture(scope="module")
def frame(odd):
    return pd.read_parquet(os.path.join(odd, "rx_prescriber_drug.parquet"))


def test_null_profile(spark, odd, frame):
    got = {r[0]: (r[1], r[2]) for r in profiling.null_profile(raw_claims(spark, odd)).collect()}
    want = {}
    for c in frame.columns:
        nulls = int(frame[c].isna().sum())
        blanks = int((frame[c] == "").sum()) if frame[c].dtype == object else 0
        if nulls or blanks:
            want[c] = (nulls, blanks)
    assert got == want


def test_candidate_slice_counts(spark, odd, frame):
    got = {(r[0], r[1]): r[2] for r in profiling.candidate_slice_counts(
        raw_claims(spark, odd), slice_candidates(spark, odd)).collect()}
    cands = pd.read_parquet(os.path.join(odd, "rx_slice_candidates.parquet"))
    for f, v in set(zip(cands.filter_field, cands.filter_value)):
        want = int((frame[f] == v).sum()) if f in frame.columns else None
        assert got[(f, v)] == want
    assert len(got) == len(set(zip(cands.filter_field, cands.filter_value)))


def test_shape_and_flags(spark, odd, frame):
    shape = profiling.shape_profile(raw_claims(spark, odd)).collect()
    assert [r[0] for r in shape] == list(frame.columns)
    assert {r["n_rows"] for r in shape} == {len(frame)}
    flags = {r[0]: tuple(r[1:]) for r in profiling.suppression_flag_profile(raw_claims(spark, odd)).collect()}
    for c in ("GE65_Sprsn_Flag", "GE65_Bene_Sprsn_Flag"):
        col = frame[c]
        assert flags[c] == (int((col.notna() & (col != "")).sum()), int((col == "*").sum()),
                            int((col == "#").sum()))


def test_unparseable_report_adds_up(spark, odd, frame):
    rows = {r[0]: r for r in quality.unparseable_measure_report(raw_claims(spark, odd)).collect()}
    assert set(rows) == set(MEASURE_COLUMNS)
    for c, r in rows.items():
        assert r["n_null"] + r["n_blank"] + r["n_unparseable"] + r["n_parsed"] == len(frame)
    texts = frame["Tot_Clms"].dropna()
    stripped = texts.str.strip(" \t\r\n")
    parses = stripped.str.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
    bad = texts[(texts != "") & ~parses]
    assert rows["Tot_Clms"]["n_unparseable"] == len(bad)
    assert rows["Tot_Clms"]["n_distinct_unparseable"] == bad.nunique()


def test_text_variants(spark, odd, frame):
    got = {(r[0], r[1]): (r[2], r[3]) for r in quality.text_variant_report(raw_claims(spark, odd)).collect()}
    for c in ("Brnd_Name", "Gnrc_Name"):
        vals = frame[c].dropna()
        clean = vals.str.strip(UNICODE_WHITESPACE).str.upper()
        grouped = pd.DataFrame({"raw": vals, "clean": clean}).groupby("clean")
        for key, g in grouped:
            if g.raw.nunique() > 1:
                assert got[(c, key)] == (g.raw.nunique(), len(g))


def test_state_fips_mismatch(spark, odd):
    clean = cleaning.clean_claims(raw_claims(spark, odd)).toPandas()
    ref = pd.read_parquet(os.path.join(odd, "rx_state_codes.parquet"))
    expected = dict(zip(ref.state_abbrev, ref.state_fips))
    got = {(r[0], r[1]): (r[2], r[3]) for r in quality.state_fips_mismatch(
        cleaning.clean_claims(raw_claims(spark, odd)), state_codes(spark, odd)).collect()}
    groups = clean.groupby(["Prscrbr_State_Abrvtn", "Prscrbr_State_FIPS"], dropna=False).size()
    want = {}
    for (s, f), n in groups.items():
        s = None if pd.isna(s) else s
        f = None if pd.isna(f) else f
        e = expected.get(s)
        if f is None or e is None or f != e:
            want[(s, f)] = (e, int(n))
    assert got == want


def test_review_sample(spark, odd):
    clean = cleaning.clean_claims(raw_claims(spark, odd))
    sample = sampling.sample_per_group(clean, ["Prscrbr_State_Abrvtn"], n=20, seed=5)
    sizes = {r[0]: r[1] for r in clean.groupBy("Prscrbr_State_Abrvtn").count().collect()}
    got = {r[0]: r[1] for r in sample.groupBy("Prscrbr_State_Abrvtn").count().collect()}
    assert got == {k: min(20, v) for k, v in sizes.items()}
    assert sample.exceptAll(clean).count() == 0
    assert sample.distinct().count() == sample.count()
    again = sampling.sample_per_group(clean, ["Prscrbr_State_Abrvtn"], n=20, seed=5)
    assert again.exceptAll(sample).count() == 0


def test_slices_compare_values_as_text(spark):
    raw = spark.createDataFrame([(0, "a"), (0, "b"), (10, "a")], "page_offset bigint, name string")
    wanted = [("page_offset", "0"), ("page_offset", "00"), ("page_offset", "abc"), ("name", "a"), ("other", "a")]
    pairs = spark.createDataFrame(wanted + wanted[:1], "filter_field string, filter_value string")
    got = {(r[0], r[1]): r[2] for r in profiling.candidate_slice_counts(raw, pairs).collect()}
    assert got == dict(zip(wanted, [2, 0, 0, 2, None]))
    assert profiling.filtered_count(raw, "page_offset", "00").first()["n_rows"] == 0


def test_sampling_does_not_gather_a_group_before_thinning(spark, odd):
    clean = cleaning.clean_claims(raw_claims(spark, odd))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sampling.sample_per_group(clean, ["Prscrbr_State_Abrvtn"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [line for line in plan.splitlines() if "Join" in line and "LeftOuter" not in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
