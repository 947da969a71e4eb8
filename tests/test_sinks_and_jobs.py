"""Sinks round-trip exactly; refreshes are atomic; landing resumes; jobs reconcile.

Values are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from claimsflow.operators import cleaning, profiling
from claimsflow.plans import job_runners, jobs, landing
from claimsflow.sinks import files
from claimsflow.sources import pages as page_source
from claimsflow.sources.tables import api_pages, raw_claims, releases


def test_csv_snapshot_round_trip(spark, scratch_dir):
    rows = [("a", ' lead and trail ', dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
            ("b", "", dt.datetime(2024, 1, 2, 3, 4, 5)),
            ("c", None, None),
            ("d", 'quote " comma , tab \t', dt.datetime(2024, 2, 1)),
            ("e", "line\nbreak\r\n and ü", dt.datetime(2024, 2, 1))]
    df = spark.createDataFrame(rows, "k string, v string, t timestamp")
    back = files.raw_csv_sink(df, f"{scratch_dir}/csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    again = files.raw_csv_sink(df.limit(2), f"{scratch_dir}/csv")
    assert again.count() == 2


def test_odd_rows_round_trip_through_csv(spark, odd, scratch_dir):
    raw = raw_claims(spark, odd)
    back = files.raw_csv_sink(raw, f"{scratch_dir}/csv")
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0


def test_parquet_sink_and_publish(spark, odd, scratch_dir):
    clean = cleaning.clean_claims(raw_claims(spark, odd))
    written = files.parquet_sink(clean, scratch_dir, "Bremouglutide")
    path = files.clean_parquet_path(scratch_dir, "Bremouglutide")
    assert "bremouglutide" in path
    assert written.exceptAll(clean).count() == 0 and clean.exceptAll(written).count() == 0
    published = files.publish_dataset(spark, path, f"{scratch_dir}/pub")
    assert published.count() == clean.count()
    with pytest.raises(Exception):
        files.publish_dataset(spark, f"{scratch_dir}/missing", f"{scratch_dir}/pub2")


def test_refresh_replaces_and_survives_failure(spark, scratch_dir):
    first = spark.createDataFrame([(1, "a")], "id int, v string")
    files.refresh_table(first, "t_refresh", scratch_dir)
    second = spark.createDataFrame([(2, "b", 2.5)], "id int, v string, w double")
    table = files.refresh_table(second, "t_refresh", scratch_dir)
    assert [tuple(r) for r in table.collect()] == [(2, "b", 2.5)]
    files.refresh_table(second, "t_refresh", scratch_dir)
    assert spark.table("t_refresh").count() == 1
    bad = spark.createDataFrame([("x",)], "s string").select(
        F.raise_error(F.lit("write fails")).alias("s"))
    with pytest.raises(Exception):
        files.refresh_table(bad, "t_refresh", scratch_dir)
    assert [tuple(r) for r in spark.table("t_refresh").collect()] == [(2, "b", 2.5)]


def test_require_rows(spark, sf0001):
    raw = raw_claims(spark, sf0001)
    empty = profiling.slice_filter(raw, "Gnrc_Name", "Nonexistent Compound")
    with pytest.raises(profiling.EmptyExtract):
        profiling.require_rows(empty)
    with pytest.raises(ValueError):
        profiling.slice_filter(raw, "Prscrbr_Zip5", "00000")


def test_require_rows_takes_the_largest_slice_of_the_table(spark, scratch_dir):
    path = f"{scratch_dir}/rx_prescriber_drug.parquet"
    rows = [("1", "Oneol"), ("2", "Twopril"), ("2", "Twopril"), *[("3", None)] * 3]
    spark.createDataFrame(rows, "Prscrbr_NPI string, Gnrc_Name string").write.parquet(path)
    assert [tuple(r) for r in job_runners.require_rows(spark, scratch_dir).collect()] == [("2", "Twopril")] * 2
    spark.createDataFrame([("3", None)], "Prscrbr_NPI string, Gnrc_Name string") \
        .write.parquet(f"{scratch_dir}/no/rx_prescriber_drug.parquet")
    with pytest.raises(profiling.EmptyExtract):
        job_runners.require_rows(spark, f"{scratch_dir}/no")


def test_a_large_csv_snapshot_is_read_by_several_tasks(spark, scratch_dir):
    df = spark.range(0, 2 * files.ROWS_PER_FILE + 1, 1, 1).select(F.col("id").cast("string").alias("v"))
    back = files.raw_csv_sink(df, f"{scratch_dir}/large")
    sizes = back.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in sizes) == [1, files.ROWS_PER_FILE, files.ROWS_PER_FILE]


def test_landing_resumes_to_the_same_rows(spark, sf001, scratch_dir, monkeypatch):
    fetches = api_pages(spark, sf001)
    first = fetches.agg(F.min("extract_id")).first()[0]
    landing.land_extracts(fetches.where(F.col("extract_id") <= first + 2), scratch_dir)
    with monkeypatch.context() as stopped:
        def stop(*_):
            raise KeyboardInterrupt
        stopped.setattr(landing, "commit_batch", stop)
        with pytest.raises(KeyboardInterrupt):
            landing.land_extracts(fetches, scratch_dir)
    resumed = landing.extract_resume(fetches, scratch_dir)
    assert landing.land_extracts(fetches, scratch_dir) == 0
    once = page_source.json_pages_scan(fetches)
    assert resumed.columns == once.columns
    assert resumed.exceptAll(once).count() == 0 and once.exceptAll(resumed).count() == 0


def test_reading_an_empty_landing_writes_nothing(spark, scratch_dir):
    root = f"{scratch_dir}/landing"
    assert landing.landed_pages(spark, root).count() == 0
    assert not os.path.exists(root)


def test_load_validate_and_release_refresh(spark, sf0001, scratch_dir):
    raw = raw_claims(spark, sf0001)
    clean = cleaning.clean_claims(raw)
    checks = {r["check"]: r for r in jobs.load_validate(clean, scratch_dir).collect()}
    assert all(r["matches"] for r in checks.values())
    assert checks["row_count"]["actual"] == clean.count()
    rel = releases(spark, sf0001)
    root = f"{scratch_dir}/published"
    jobs.publish_by_release(clean, root)
    before = sorted(map(tuple, jobs.read_published(spark, root, clean.schema).collect()), key=str)
    year = rel.agg(F.max("data_year")).first()[0]
    refreshed = jobs.year_partition_refresh(raw, rel, root, year).count()
    jobs.year_partition_refresh(raw, rel, root, year)
    after = sorted(map(tuple, jobs.read_published(spark, root, clean.schema).collect()), key=str)
    assert after == before
    ids = [r[0] for r in rel.where(F.col("data_year") == year).select("release_id").collect()]
    assert refreshed == clean.where(F.col("release_id").isin(ids)).count()


def test_release_refresh_follows_changed_and_emptied_releases(spark, sf0001, scratch_dir):
    raw, rel = raw_claims(spark, sf0001), releases(spark, sf0001)
    clean = cleaning.clean_claims(raw)
    jobs.publish_by_release(clean, scratch_dir)
    year, release = rel.orderBy(F.desc("data_year")).select("data_year", "release_id").first()
    fewer = raw.where((F.col("release_id") != release) | (F.col("Tot_Clms") == ""))
    wanted = cleaning.clean_claims(fewer)
    jobs.year_partition_refresh(fewer, rel, scratch_dir, year)
    now = jobs.read_published(spark, scratch_dir, clean.schema)
    assert now.exceptAll(wanted).count() == 0 and now.count() == wanted.count() < clean.count()
    assert jobs.year_partition_refresh(raw.where(F.col("release_id") != release), rel, scratch_dir, year).count() == 0
    left = jobs.read_published(spark, scratch_dir, clean.schema)
    assert left.count() == clean.where(F.col("release_id") != release).count()


def test_slices_clean_into_one_table(spark, sf001, scratch_dir):
    fetches = api_pages(spark, sf001)
    slices = page_source.extract_info(fetches)
    objects = page_source.paged_scan(fetches)
    out = jobs.clean_slices(objects.unionByName(objects), slices, scratch_dir)
    rows = page_source.json_pages_scan(fetches).join(slices, "extract_id")
    matching = None
    for field in [r[0] for r in slices.select("filter_field").distinct().collect()]:
        part = rows.where((F.col("filter_field") == field) & (F.col(field) == F.col("filter_value")))
        matching = part if matching is None else matching.unionByName(part)
    wanted = cleaning.clean_claims(matching.select(
        *[c for c in out.columns if c != "is_suppressed"]))
    assert out.columns[-2:] == ["Prscrbr_Crdntls", "is_suppressed"]
    assert out.exceptAll(wanted).count() == 0 and out.count() == wanted.count() > 0
    with pytest.raises(jobs.ExtractFailed):
        jobs.clean_slices(objects.limit(0), slices, f"{scratch_dir}/none")
    assert not os.path.exists(f"{scratch_dir}/none")


def test_national_clean_reconciles(spark, sf0001, scratch_dir):
    raw = raw_claims(spark, sf0001)
    out = jobs.national_clean(raw, releases(spark, sf0001), f"{scratch_dir}/national")
    clean = cleaning.clean_claims(raw)
    assert out.count() == clean.count()
    assert out.drop("data_year").exceptAll(clean).count() == 0
    assert out.columns[-2:] == ["data_year", "is_suppressed"]


def test_failed_or_empty_extract_writes_nothing(spark, sf001, scratch_dir):
    fetches = api_pages(spark, sf001)
    report = {r["extract_id"]: r for r in page_source.page_gap_report(fetches).collect()}
    failed = next(e for e, r in report.items() if not r["ok"])
    target = f"{scratch_dir}/failed"
    with pytest.raises(jobs.ExtractFailed):
        jobs.extract_clean(fetches, failed, target)
    assert not os.path.exists(target)
    good = next(e for e, r in report.items() if r["ok"])
    emptied = fetches.withColumn("filter_value", F.lit("Nothing Matches This"))
    target = f"{scratch_dir}/empty"
    with pytest.raises(jobs.ExtractFailed):
        jobs.extract_clean(emptied, good, target)
    assert not os.path.exists(target)


def test_extract_clean_lands_and_cleans(spark, sf001, scratch_dir):
    fetches = api_pages(spark, sf001)
    report = {r["extract_id"]: r for r in page_source.page_gap_report(fetches).collect()}
    good = min(e for e, r in report.items() if r["ok"])
    out = jobs.extract_clean(fetches, good, scratch_dir)
    field, value = report[good]["filter_field"], report[good]["filter_value"]
    objects = page_source.json_pages_scan(fetches).where(F.col("extract_id") == good)
    expected = cleaning.clean_claims(objects.where(F.col(field) == value))
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    snapshot = spark.read.options(header=True, multiLine=True).csv(
        f"{scratch_dir}/raw_csv/claims_{value.lower()}_raw")
    assert snapshot.count() == objects.where(F.col(field) == value).count()


def test_reconcile_notices_lost_and_altered_rows(spark, sf0001):
    clean = cleaning.clean_claims(raw_claims(spark, sf0001))
    lost = clean.limit(clean.count() - 1)
    assert not jobs.reconcile_row_count(lost, clean.count()).first()["matches"]
    assert jobs.reconcile_row_count(clean, clean.count()).first()["matches"]
    altered = clean.withColumn("Tot_Drug_Cst", F.when(
        F.col("Prscrbr_NPI") == clean.where("NOT is_suppressed").first()["Prscrbr_NPI"],
        F.col("Tot_Drug_Cst") + F.lit(1)).otherwise(F.col("Tot_Drug_Cst")))
    result = {r[0]: r[3] for r in jobs.reconcile_totals(clean, altered).collect()}
    assert result == {"total_claims": True, "total_drug_cost": False}


def test_overlapping_pages_collapse_after_cleaning(spark, sf001):
    fetches = api_pages(spark, sf001)
    objects = page_source.json_pages_scan(fetches)
    doubled = objects.unionByName(objects.where("page_offset = 0"))
    once = cleaning.clean_claims(objects)
    twice = cleaning.clean_claims(doubled)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_reports_need_the_claims_column(spark):
    from claimsflow.operators import reports
    df = spark.createDataFrame([("a", "1")], "Brnd_Name string, Tot_Drug_Cst string")
    clean = cleaning.clean_claims(df)
    with pytest.raises(Exception):
        reports.brand_breakdown(clean).collect()
