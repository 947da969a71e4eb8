"""Stored report totals over several refreshes, and claim bounds worked out by hand.

All claims rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from claimsflow.operators.bounds import suppressed_total_bounds
from claimsflow.plans.report_refresh import read_reports, refresh_totals
from claimsflow.schema import SOURCE_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in ("release_id", *SOURCE_COLUMNS)) + ", landed_at timestamp"


def landed(spark, *rows):
    """Raw rows from the given fields; the rest is null."""
    names = ["release_id", *SOURCE_COLUMNS, "landed_at"]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMA)


def row(release, npi, claims, day=1, **more):
    return {"release_id": release, "Prscrbr_NPI": npi, "Tot_Clms": claims, "Tot_Drug_Cst": "2.50",
            "Brnd_Name": "a", "landed_at": dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc), **more}


def reports(spark, root):
    return {(r.report, r.group_value): tuple(r)[2:] for r in read_reports(spark, root).collect()}


def test_refreshes(spark, scratch_dir):
    first = [row("r1", "1", "20"), row("r1", "1", "20", 2), row("r2", "2", "30"), row("r3", "3", "")]
    assert refresh_totals(landed(spark, *first), scratch_dir) == ["r1", "r2", "r3"]
    assert reports(spark, scratch_dir) == {
        ("total", None): (2, 50, 5.0), ("state", None): (2, 50, 5.0), ("type", None): (2, 50, 5.0),
        ("brand", "A"): (2, 50, 5.0)}

    since = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    later = [*first, row("r2", "4", "11", 5, Prscrbr_State_Abrvtn="OH", Tot_Drug_Cst="")]
    for _ in range(2):  # once more changes nothing
        assert refresh_totals(landed(spark, *later), scratch_dir, since) == ["r2"]
        got = reports(spark, scratch_dir)
        assert got["total", None] == (3, 61, 5.0)
        assert got["state", None] == (2, 50, 5.0) and got["state", "OH"] == (1, 11, None)

    withdrawn = [r for r in later if r["release_id"] != "r2"] + [row("r0", "9", "12")]
    assert refresh_totals(landed(spark, *withdrawn), scratch_dir, dt.datetime(2025, 1, 1)) == ["r0", "r2"]
    assert reports(spark, scratch_dir)["total", None] == (2, 32, 5.0)
    assert ("state", "OH") not in reports(spark, scratch_dir)


def test_bounds_by_hand(spark):
    def seniors(npi, claims, flag=None, count=None):
        return row("r1", npi, claims, GE65_Sprsn_Flag=flag, GE65_Tot_Clms=count)

    rows = [seniors("1", "40", count="15"),      # 40..40, seniors 15..15
            seniors("2", "40", "*"),             # 40..40, seniors 0..10
            seniors("3", "40", "#"),             # 40..40, seniors 30..40
            seniors("4", "12", "#"),             # 12..12, seniors 11..12
            seniors("5", "", "*"),               # 1..10, seniors 0..10
            seniors("6", None, "#"),             # 1..10, seniors 0..10, as the flag can't be right
            seniors("7", "n/a", "*"),            # unreadable
            seniors("8", "*", None), seniors("8", "", None)]  # one record, blanked: 1..10, seniors 0..10
    got = suppressed_total_bounds(landed(spark, *rows)).collect()
    assert [tuple(r) for r in got] == [
        (None, "A", 3, 1, 132 + 3, 132 + 30, 15 + 0 + 30 + 11, 15 + 10 + 40 + 12 + 30)]


def test_bounds_hold_the_true_total(spark):
    """Counts are blanked as the source does it; the totals before that lie within the bounds."""
    truth = [(total, seniors) for total in range(1, 40) for seniors in range(0, total + 1)]
    rows = []
    for i, (total, seniors) in enumerate(truth):
        flag = "*" if 0 < seniors < 11 else "#" if seniors >= 11 and 0 < total - seniors < 11 else None
        rows.append(row("r1", str(i), str(total) if total > 10 else "", GE65_Sprsn_Flag=flag,
                        GE65_Tot_Clms=None if flag else str(seniors)))
    got = suppressed_total_bounds(landed(spark, *rows)).first()
    assert got.min_claims <= sum(t for t, _ in truth) <= got.max_claims
    assert got.min_senior_claims <= sum(s for _, s in truth) <= got.max_senior_claims
