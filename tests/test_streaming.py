"""Streaming results equal the batch results, across arrival batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from claimsflow.operators import cleaning, reports
from claimsflow.sources import pages as page_source
from claimsflow.streaming import pipelines


def split_by_time(source: str, column: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in arrival (time) order; returns their paths."""
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, sort_keys=[(column, "ascending")]))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.fixture(scope="module")
def raw_parts(sf001):
    return split_by_time(os.path.join(sf001, "rx_prescriber_drug.parquet"), "landed_at", 4)


def test_clean_dedup_stream_equals_batch_after_restart(spark, raw_parts, scratch_dir):
    schema = spark.read.parquet(raw_parts[0]).schema
    incoming = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for path in raw_parts[:2]:
        os.link(path, os.path.join(incoming, os.path.basename(path)))
    table, checkpoint = f"{scratch_dir}/t", f"{scratch_dir}/c"
    pipelines.run_clean_dedup(stream_of(spark, incoming, schema), table, checkpoint)
    for path in raw_parts[2:]:
        os.link(path, os.path.join(incoming, os.path.basename(path)))
    streamed = pipelines.run_clean_dedup(stream_of(spark, incoming, schema), table, checkpoint)
    batch = cleaning.clean_claims(spark.read.parquet(*raw_parts))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_brand_totals_and_hourly_streams(spark, raw_parts, scratch_dir):
    schema = spark.read.parquet(raw_parts[0]).schema
    folder = os.path.dirname(raw_parts[0])
    totals = pipelines.run_brand_totals(stream_of(spark, folder, schema), "t_brands",
                                        scratch_dir, f"{scratch_dir}/c1")
    batch_raw = spark.read.parquet(*raw_parts)
    expected = reports.brand_breakdown(cleaning.clean_claims(batch_raw))
    assert totals.exceptAll(expected).count() == 0 and expected.exceptAll(totals).count() == 0
    hourly = pipelines.run_hourly_landings(stream_of(spark, folder, schema), "t_hours",
                                           scratch_dir, f"{scratch_dir}/c2")
    assert hourly.agg({"n_rows": "sum"}).first()[0] == batch_raw.count()
    flagged = cleaning.flag_suppressed(batch_raw).where("is_suppressed").count()
    assert hourly.agg({"n_suppressed": "sum"}).first()[0] == flagged


def test_page_landing_stream_equals_batch(spark, sf001, scratch_dir):
    parts = split_by_time(os.path.join(sf001, "rx_api_pages.parquet"), "fetched_at", 5)
    schema = spark.read.parquet(parts[0]).schema
    landed = pipelines.run_page_landing(stream_of(spark, os.path.dirname(parts[0]), schema),
                                        scratch_dir, f"{scratch_dir}/c")
    batch = page_source.json_pages_scan(spark.read.parquet(*parts))
    assert landed.columns == batch.columns
    assert landed.exceptAll(batch).count() == 0 and batch.exceptAll(landed).count() == 0
    failed = {r[0] for r in pipelines.failed_stream_extracts(spark, scratch_dir).collect()}
    expected_failed = {r[0] for r in page_source.failed_extracts(spark.read.parquet(*parts)).collect()}
    assert failed == expected_failed


def test_hourly_landings_match_sql(spark, sf001):
    from claimsflow.operators.reports_sql import HOURLY_LANDINGS_SQL
    from claimsflow.plans import streams
    from tests.helpers import assert_matches_sql
    assert_matches_sql(streams.stream_hourly_landings(spark, sf001), HOURLY_LANDINGS_SQL, sf001)


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch_dir):
    from claimsflow.plans import reports as batch_reports, streams
    for table in ("rx_prescriber_drug", "rx_api_pages"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    streamed = streams.stream_clean_dedup(spark, scratch_dir)
    batch = batch_reports.clean_table(spark, sf0001)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).isEmpty()
    landed = streams.stream_page_landing(spark, scratch_dir)
    assert landed.count() == page_source.json_pages_scan(spark.read.parquet(f"{sf0001}/rx_api_pages.parquet")).count()
