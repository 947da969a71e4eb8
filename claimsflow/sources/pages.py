"""Recorded API page responses -> landed objects.

An extract asks for every row where one field equals one value, page by
page, at offsets 0, S, 2S, ... (S is the extract's page size) until a page
holds fewer than S objects. The fetch log may hold failed requests,
retries, refetches, truncated bodies and resumed runs. The rules:

* the response for an offset is its latest status-200 fetch (by fetched_at,
  then fetch_id); failed fetches and earlier copies are ignored;
* the scan ends after the first short (or empty) page;
* an extract fails when an offset before that end has no status-200 fetch
  or its chosen body is not a complete JSON array of objects; a failed
  extract yields nothing.

Everything is computed with grouping and joins on (extract, offset), so a
hot extract spreads over many tasks; no extract's pages are walked in order
in one place. The first missing page is found as the smallest page number
that is not good although its predecessor is (or it is page 0).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsflow.schema import SOURCE_COLUMNS
from claimsflow.session import run_folder

log = logging.getLogger(__name__)

PAGE_BODY_SCHEMA = "array<map<string,string>>"

# A JSON string, the colon after it if it is a key, and a bare number after that.
STRING_AND_NUMBER = r'("(?:[^"\\]++|\\.)*+"(?:\s*+:\s*+)?+)(-?\d[\d.eE+-]*+)?+'
# Marks where a number starts and ends; JSON text never holds this character.
MARK = "\u0001"


def parse_body(body: Column) -> Column:
    """A page body as objects with text values, NULL unless it is one complete array.

    Bare numbers are quoted first, so that they keep their literal text. The body
    is read as the first of two elements, so text after its array is an error.
    """
    marked = F.regexp_replace(body, F.lit(STRING_AND_NUMBER), F.lit(f"$1{MARK}$2{MARK}"))
    quoted = F.replace(F.replace(marked, F.lit(MARK * 2), F.lit("")), F.lit(MARK), F.lit('"'))
    pair = F.from_json(F.concat(F.lit("["), quoted, F.lit(",[]]")), f"array<{PAGE_BODY_SCHEMA}>")
    return F.when(~F.contains(body, F.lit(MARK)) & (F.size(pair) == 2), pair[0])


def extract_info(pages: DataFrame) -> DataFrame:
    """One row per extract: its slice, page size and fetch counts."""
    first = F.struct("fetched_at", "fetch_id")
    return pages.groupBy("extract_id").agg(
        F.min_by("filter_field", first).alias("filter_field"),
        F.min_by("filter_value", first).alias("filter_value"),
        F.min_by("page_size", first).cast("bigint").alias("_size"),
        F.count(F.lit(1)).cast("bigint").alias("n_fetches"),
        F.count_if(F.col("http_status") != 200).cast("bigint").alias("n_error_fetches"))


def chosen_pages(pages: DataFrame) -> DataFrame:
    """The chosen response per (extract, offset), parsed once and stored.

    Columns: extract_id, page_offset, release_id, n_ok (status-200 fetches of
    the offset), objs (parsed objects, NULL when the body is not a complete
    array of objects), n_objs, valid. The choice is made from keys alone, and
    only chosen bodies are parsed. The result is written to the shared folder,
    so that verdicts, keys and rows read the columns they need.
    """
    latest = F.struct("fetched_at", "fetch_id")
    winners = pages.where(F.col("http_status") == 200).groupBy("extract_id", "page_offset").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ok"), F.max(latest)["fetch_id"].alias("fetch_id"))
    parsed = pages.select("fetch_id", "release_id", "body").join(winners, "fetch_id") \
        .select("extract_id", "page_offset", "release_id", "n_ok", parse_body(F.col("body")).alias("objs"))
    valid = F.col("objs").isNotNull() & ~F.exists("objs", lambda o: o.isNull())
    parsed = parsed.withColumn("valid", valid) \
        .withColumn("n_objs", F.when(F.col("valid"), F.size("objs")).cast("bigint"))
    path = run_folder(pages.sparkSession, "parsed-pages")
    parsed.write.parquet(path)
    return pages.sparkSession.read.schema(parsed.schema).parquet(path)


def _page_numbers(chosen: DataFrame, info: DataFrame) -> DataFrame:
    """Chosen pages at page positions (offset a multiple of S) with their number k."""
    sized = chosen.join(info.select("extract_id", "_size"), "extract_id")
    return sized.where((F.col("_size") > 0) & (F.col("page_offset") >= 0)
                       & (F.col("page_offset") % F.col("_size") == 0)) \
        .withColumn("k", (F.col("page_offset") / F.col("_size")).cast("bigint"))


def extract_verdicts(pages: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Per extract: ok, last kept page number, first bad offset and counts."""
    info = extract_info(pages)
    chosen = chosen if chosen is not None else chosen_pages(pages)
    numbered = _page_numbers(chosen, info)
    good = numbered.where(F.col("valid")).select("extract_id", "k", "n_objs", "_size")
    ends = good.where(F.col("n_objs") < F.col("_size")).groupBy("extract_id") \
        .agg(F.min("k").alias("end_k"))
    successors = good.select("extract_id", (F.col("k") + 1).alias("k")) \
        .unionByName(info.select("extract_id", F.lit(0).cast("bigint").alias("k")))
    gaps = successors.join(good.select("extract_id", "k"), ["extract_id", "k"], "left_anti") \
        .groupBy("extract_id").agg(F.min("k").alias("gap_k"))
    refetched = chosen.where(F.col("n_ok") > 1).groupBy("extract_id") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_refetched_offsets"))
    verdict = info.join(ends, "extract_id", "left").join(gaps, "extract_id", "left") \
        .join(refetched, "extract_id", "left")
    ok = F.col("end_k").isNotNull() & (F.col("end_k") < F.col("gap_k"))
    verdict = verdict.withColumn("ok", ok) \
        .withColumn("last_k", F.when(ok, F.col("end_k")).otherwise(F.col("gap_k") - 1)) \
        .withColumn("first_bad_offset",
                    F.when(~ok, F.col("gap_k") * F.col("_size")).cast("bigint"))
    kept = good.join(verdict.select("extract_id", "last_k"), "extract_id") \
        .where(F.col("k") <= F.col("last_k")).groupBy("extract_id") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_pages"),
             F.sum("n_objs").cast("bigint").alias("n_objects"))
    return verdict.join(kept, "extract_id", "left").select(
        "extract_id", "filter_field", "filter_value", "_size", "n_fetches", "n_error_fetches",
        F.coalesce("n_refetched_offsets", F.lit(0)).cast("bigint").alias("n_refetched_offsets"),
        F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
        F.coalesce("n_objects", F.lit(0)).cast("bigint").alias("n_objects"),
        "ok", "first_bad_offset", "last_k")


def page_gap_report(pages: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Per extract: fetches, failures, refetched offsets, pages and objects
    kept, whether it can be landed, and the lowest offset that spoils it."""
    return extract_verdicts(pages, chosen).select(
        "extract_id", "filter_field", "filter_value", "n_fetches", "n_error_fetches",
        "n_refetched_offsets", "n_pages", "n_objects", "ok", "first_bad_offset")


def failed_extracts(pages: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Extracts that cannot be landed, with the offset that failed."""
    return page_gap_report(pages, chosen).where(~F.col("ok")) \
        .select("extract_id", "filter_field", "filter_value", "first_bad_offset")


def landable_pages(pages: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Chosen pages of successful extracts up to their end, with parsed objects."""
    chosen = chosen if chosen is not None else chosen_pages(pages)
    verdict = extract_verdicts(pages, chosen).where(F.col("ok")).select("extract_id", "last_k", "_size")
    numbered = chosen.join(verdict, "extract_id") \
        .where(F.col("page_offset") % F.col("_size") == 0) \
        .withColumn("k", (F.col("page_offset") / F.col("_size")).cast("bigint")) \
        .where((F.col("k") >= 0) & (F.col("k") <= F.col("last_k")))
    return numbered.select("extract_id", "release_id", "page_offset", "objs")


def paged_scan(pages: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """One row per object of each chosen page of each successful extract.

    Columns: extract_id, release_id, page_offset, object_index (0-based
    position in its page) and fields (key -> value text). An object served on
    two pages appears twice.
    """
    return page_objects(landable_pages(pages, chosen))


def page_objects(landable: DataFrame) -> DataFrame:
    """One row per object of the given parsed pages."""
    return landable.select(
        "extract_id", "release_id", "page_offset",
        F.posexplode("objs").alias("object_index", "fields")) \
        .select("extract_id", "release_id", "page_offset",
                F.col("object_index").cast("int"), "fields")


def extra_keys(objects: DataFrame, known=SOURCE_COLUMNS) -> list[str]:
    """Keys beyond the known source columns, in order of first appearance.

    This is a schema step, like JSON schema inference: only the distinct key
    names reach the driver.
    """
    keyed = objects.select("extract_id", "page_offset", "object_index",
                           F.posexplode(F.map_keys("fields")).alias("key_pos", "key")) \
        .where(~F.col("key").isin(list(known)))
    firsts = keyed.groupBy("key").agg(
        F.min(F.struct("extract_id", "page_offset", "object_index", "key_pos")).alias("first"))
    return [r["key"] for r in sorted(firsts.collect(), key=lambda r: tuple(r["first"]))]


def widen_objects(objects: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Objects as text columns: the source columns in source order, then extra keys."""
    extra = extra_keys(objects) if keys is None else keys
    columns = list(SOURCE_COLUMNS) + [k for k in extra if k not in SOURCE_COLUMNS]
    return objects.select("extract_id", "release_id", "page_offset",
                          *[F.col("fields")[k].alias(k) for k in columns])


def json_pages_scan(pages: DataFrame) -> DataFrame:
    """All objects of successful extracts as one all-text table."""
    return widen_objects(paged_scan(pages))


def schema_drift_report(pages: DataFrame, releases: DataFrame) -> DataFrame:
    """Keys served per release against the columns the release declares."""
    objects = paged_scan(pages)
    served = objects.select("release_id", F.explode(F.map_keys("fields")).alias("key")) \
        .groupBy("release_id", "key").agg(F.count(F.lit(1)).cast("bigint").alias("n_objects"))
    totals = objects.groupBy("release_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_total_objects"))
    declared = releases.select("release_id", F.explode("source_columns").alias("key")) \
        .distinct().withColumn("declared", F.lit(True))
    return served.join(declared, ["release_id", "key"], "full_outer") \
        .join(totals, "release_id", "left").select(
            "release_id", "key", F.coalesce("declared", F.lit(False)).alias("declared"),
            F.coalesce("n_objects", F.lit(0)).cast("bigint").alias("n_objects"),
            F.coalesce("n_total_objects", F.lit(0)).cast("bigint").alias("n_total_objects"))


def log_failed_extracts(pages: DataFrame, chosen: DataFrame | None = None) -> list[tuple]:
    """Log (and return) failed extracts; their number is bounded by the extract count."""
    failed = [tuple(r) for r in failed_extracts(pages, chosen).collect()]
    for extract_id, field, value, offset in failed:
        log.warning("extract %s (%s = %r) cannot be landed: failed at offset %s",
                    extract_id, field, value, offset)
    return failed
