"""Paging rules, page gap report and JSON widening on a hand-built fetch log.

Every fetch, body and value here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from claimsflow.sources import pages

SCHEMA = ("fetch_id bigint, extract_id bigint, release_id string, filter_field string, "
          "filter_value string, page_offset bigint, page_size int, fetched_at timestamp, "
          "http_status int, body string")


def objs(start, n, **extra):
    out = []
    for i in range(start, start + n):
        o = {"Prscrbr_NPI": str(1000 + i), "Gnrc_Name": "Drugx", "Tot_Clms": str(20 + i)}
        o.update(extra)
        out.append(o)
    return out


def body(items):
    return json.dumps(items)


@pytest.fixture()
def fetch_log(spark):
    t0 = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = []

    def add(extract, offset, status, text, minutes):
        rows.append((len(rows) + 1, extract, "rel", "Gnrc_Name", "Drugx", offset, 5,
                     t0 + dt.timedelta(minutes=minutes), status, text))

    # extract 1: pages of 5, 5 and 2; a number literal and a missing key
    p0 = objs(0, 5)
    p0[1]["Tot_Clms"] = 40.0
    del p0[2]["Gnrc_Name"]
    add(1, 0, 200, body(p0).replace('"Tot_Clms": 40.0', '"Tot_Clms": 40.0'), 0)
    add(1, 5, 200, body(objs(5, 5, Prscrbr_Crdntls="MD")), 1)
    add(1, 10, 200, body(objs(10, 2)), 2)
    # extract 2: pages of 5, 5 and an empty page
    add(2, 0, 200, body(objs(0, 5)), 0)
    add(2, 5, 500, None, 1)
    add(2, 5, 200, body(objs(5, 5)), 2)
    add(2, 10, 200, "[]", 3)
    # extract 3: truncated second page
    add(3, 0, 200, body(objs(0, 5)), 0)
    add(3, 5, 200, body(objs(5, 5))[:40], 1)
    # extract 4: a later refetch of page 0 is truncated
    add(4, 0, 200, body(objs(0, 2)), 0)
    add(4, 0, 200, body(objs(0, 2))[:-3], 5)
    # extract 5: stopped after the first page
    add(5, 0, 200, body(objs(0, 5)), 0)
    # extract 6: a body with text after its array
    add(6, 0, 200, body(objs(0, 2)) + "xyz", 0)
    return spark.createDataFrame(rows, SCHEMA)


def test_page_gap_report(fetch_log):
    got = {r["extract_id"]: r for r in pages.page_gap_report(fetch_log).collect()}
    assert (got[1]["ok"], got[1]["n_pages"], got[1]["n_objects"]) == (True, 3, 12)
    assert (got[2]["ok"], got[2]["n_pages"], got[2]["n_objects"], got[2]["n_error_fetches"]) == \
        (True, 3, 10, 1)
    assert (got[3]["ok"], got[3]["first_bad_offset"], got[3]["n_pages"]) == (False, 5, 1)
    assert (got[4]["ok"], got[4]["first_bad_offset"], got[4]["n_refetched_offsets"]) == (False, 0, 1)
    assert (got[5]["ok"], got[5]["first_bad_offset"]) == (False, 5)
    assert got[1]["first_bad_offset"] is None
    assert (got[6]["ok"], got[6]["first_bad_offset"]) == (False, 0)


def test_paged_scan_and_widening(fetch_log):
    scan = pages.paged_scan(fetch_log)
    assert sorted(r[0] for r in scan.select("extract_id").distinct().collect()) == [1, 2]
    assert scan.count() == 22
    wide = pages.json_pages_scan(fetch_log)
    assert wide.columns[:4] == ["extract_id", "release_id", "page_offset", "Prscrbr_NPI"]
    assert wide.columns[-1] == "Prscrbr_Crdntls"
    row = wide.where("extract_id = 1 AND Prscrbr_NPI = '1001'").first()
    assert row["Tot_Clms"] == "40.0"
    missing = wide.where("extract_id = 1 AND Prscrbr_NPI = '1002'").first()
    assert missing["Gnrc_Name"] is None


def test_object_on_two_pages_is_kept_twice(spark, fetch_log):
    repeat = fetch_log.where("extract_id = 1").withColumn(
        "body", pages.F.when(pages.F.col("page_offset") == 5,
                             pages.F.lit(body(objs(4, 5)))).otherwise(pages.F.col("body")))
    scan = pages.paged_scan(repeat)
    assert scan.where("fields['Prscrbr_NPI'] = '1004'").count() == 2


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_page_gap_report_matches_walk_sql(spark, request, folder):
    from claimsflow.plans import pages as runners
    from claimsflow.sources.pages_sql import PAGE_GAP_REPORT_SQL
    from tests.helpers import assert_matches_sql
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(runners.page_gap_report(spark, data_dir), PAGE_GAP_REPORT_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_schema_drift_matches_sql(spark, request, folder):
    from claimsflow.plans import pages as runners
    from claimsflow.sources.pages_sql import SCHEMA_DRIFT_REPORT_SQL
    from tests.helpers import assert_matches_sql
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(runners.schema_drift_report(spark, data_dir), SCHEMA_DRIFT_REPORT_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_json_pages_scan_matches_sql(spark, request, folder):
    from claimsflow.plans import pages as runners
    from claimsflow.sources.pages_sql import JSON_PAGES_SCAN_SQL
    from tests.helpers import assert_matches_sql
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(runners.json_pages_scan(spark, data_dir), JSON_PAGES_SCAN_SQL, data_dir)


@pytest.mark.parametrize("text,expected", [
    ('[{"a": 4000.10, "b": 1e2, "c": -7}]', [{"a": "4000.10", "b": "1e2", "c": "-7"}]),
    ('[{"a": ":5 mg", "b": "x\\": 5", "c":null}]', [{"a": ":5 mg", "b": 'x": 5', "c": None}]),
    ('[{"a": "x"}]\n\t', [{"a": "x"}]),
    ("[]", []),
    ('[{"a": "x"}] [9]', None),
    ('[{"a": "x"}]junk]', None),
    ('[{"a": "x"', None),
])
def test_bodies_are_parsed_exactly(spark, text, expected):
    body_frame = spark.createDataFrame([(text,)], "body string")
    assert body_frame.select(pages.parse_body(pages.F.col("body")).alias("o")).first()["o"] == expected
