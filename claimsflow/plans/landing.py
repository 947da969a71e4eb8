"""Resumable landing of recorded slice extracts.

All pages not yet landed are written as one batch, in parallel, into a folder of
its own; only after that write commits does one manifest row name the batch. A
run that stops at any point leaves at most one unnamed folder, which readers
ignore, so the next run lands exactly the pages that no named batch holds. A page
is landed at most once, and a finished landing rerun adds nothing.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from claimsflow.sources import pages as page_source

log = logging.getLogger(__name__)

LANDED_SCHEMA = ("extract_id bigint, release_id string, page_offset bigint, "
                 "objs array<map<string,string>>")


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """The pages of every committed batch under ``root``, with their objects."""
    manifest = f"{root.rstrip('/')}/manifest"
    # One name per landing run.
    names = [r[0] for r in spark.read.schema("batch string").parquet(manifest).collect()] \
        if _exists(spark, manifest) else []
    if not names:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).parquet(*[f"{root.rstrip('/')}/pages/{n}" for n in names])


def commit_batch(spark: SparkSession, root: str, batch: str) -> None:
    """Make a written batch visible to readers, by one manifest file."""
    spark.createDataFrame([(batch,)], "batch string").coalesce(1) \
        .write.mode("append").parquet(f"{root.rstrip('/')}/manifest")


def land_extracts(pages: DataFrame, root: str) -> int:
    """Land the pages of successful extracts not yet under ``root``; returns their number."""
    spark = pages.sparkSession
    chosen = page_source.chosen_pages(pages)
    page_source.log_failed_extracts(pages, chosen)
    pending = page_source.landable_pages(pages, chosen).join(
        landed_pages(spark, root).select("extract_id", "page_offset"),
        ["extract_id", "page_offset"], "left_anti").select("extract_id", "release_id", "page_offset", "objs")
    n_pages = pending.count()
    if n_pages:
        batch = uuid.uuid4().hex
        pending.write.parquet(f"{root.rstrip('/')}/pages/{batch}")
        commit_batch(spark, root, batch)
        log.info("landed batch %s (%s pages)", batch, n_pages)
    return n_pages


def extract_resume(pages: DataFrame, root: str) -> DataFrame:
    """Land everything not yet landed, then return all landed objects as the
    all-text table of the page scan (source columns, then extra keys)."""
    land_extracts(pages, root)
    return page_source.widen_objects(page_source.page_objects(landed_pages(pages.sparkSession, root)))
