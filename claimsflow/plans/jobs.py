"""Whole jobs: explore a source, extract and clean a slice, load and validate,
clean the national source, refresh dashboard tables and release partitions.

Each job takes DataFrames and output locations, logs its reports and returns
its main result as a DataFrame. Only small report rows (counts, profiles with
one row per column) are brought to the driver, to be logged.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimsflow.functions.rounding import round_ratio
from claimsflow.operators import cleaning, profiling, quality, reports
from claimsflow.schema import CREDENTIALS, GENERIC, RELEASE, SUPPRESSED
from claimsflow.session import session_conf
from claimsflow.sinks import files
from claimsflow.sources import pages as page_source

log = logging.getLogger(__name__)


def _log_frame(title: str, df: DataFrame) -> list:
    """Log a report whole; reports have one row per column or a fixed few."""
    rows = df.collect()
    log.info("%s:\n%s", title, "\n".join(str(tuple(r)) for r in rows))
    return rows


def _log_profiles(raw: DataFrame) -> None:
    """Log three sample rows and the shape, null and suppression-flag profiles."""
    _log_frame("sample rows", profiling.peek_sample(raw, 3))
    _log_frame("shape", profiling.shape_profile(raw))
    _log_frame("nulls", profiling.null_profile(raw))
    _log_frame("suppression flags", profiling.suppression_flag_profile(raw))


# ---------------------------------------------------------------- explore


@dataclass
class ExploreReport:
    row_count: int
    peek: DataFrame
    candidates: DataFrame


def explore(raw: DataFrame, candidates: DataFrame, peek_rows: int = 10) -> ExploreReport:
    """Size up a source: total rows, every candidate slice and a peek at a few rows."""
    total = raw.count()
    result = profiling.candidate_slice_counts(raw, candidates)
    peek = profiling.peek_sample(raw, peek_rows)
    log.info("source rows: %s", total)
    log.info("peek columns: %s", raw.columns)
    _log_frame("peek", peek)
    return ExploreReport(total, peek, result)


# ---------------------------------------------------------------- extract and clean


class ExtractFailed(RuntimeError):
    """The extract cannot be landed or holds no rows; nothing was written."""


def extract_clean(pages: DataFrame, extract_id: int, out_root: str, chosen: DataFrame | None = None) -> DataFrame:
    """Land one slice extract from its recorded pages, profile, snapshot and clean it.

    Fails before any write when the extract fails under the paging rules or
    no row of the slice remains. Returns the clean rows written as Parquet
    under a folder named by the lower-cased slice value. Page bodies are parsed
    once, or not at all if ``chosen`` gives ``chosen_pages`` of ``pages``.
    """
    spark = pages.sparkSession
    chosen = page_source.chosen_pages(pages) if chosen is None else chosen
    own = F.col("extract_id") == extract_id
    info = page_source.page_gap_report(pages.where(own), chosen.where(own)).collect()
    if not info:
        raise ExtractFailed(f"extract {extract_id} has no fetches")
    verdict = info[0]
    if not verdict["ok"]:
        raise ExtractFailed(f"extract {extract_id} failed at offset {verdict['first_bad_offset']}")
    field, value = verdict["filter_field"], verdict["filter_value"]

    objects = page_source.paged_scan(pages, chosen)
    columns = page_source.extra_keys(objects)
    landed = page_source.widen_objects(objects.where(F.col("extract_id") == extract_id), columns)
    sliced = profiling.slice_filter(landed, field, value)
    if sliced.isEmpty():
        raise ExtractFailed(f"extract {extract_id} holds no rows with {field} = {value!r}")

    raw_path = f"{out_root}/landed/extract_id={extract_id}"
    sliced.write.mode("overwrite").parquet(raw_path)
    raw = spark.read.schema(sliced.schema).parquet(raw_path)

    files.write_csv_snapshot(raw, f"{out_root}/raw_csv/claims_{files.folder_name(value)}_raw")
    _log_profiles(raw)

    before, after = Observation("raw_rows"), Observation("clean_rows")
    clean = cleaning.clean_claims(raw.observe(before, F.count(F.lit(1)).alias("n"))) \
        .observe(after, F.count(F.lit(1)).alias("n"))
    written = files.parquet_sink(clean, f"{out_root}/clean", value)
    n_before, n_after = before.get["n"], after.get["n"]
    log.info("rows before %s, duplicates dropped %s, rows after %s",
             n_before, n_before - n_after, n_after)
    return written


# ---------------------------------------------------------------- pull, land and clean many slices


def clean_slices(objects: DataFrame, slices: DataFrame, out_root: str,
                 table_name: str = "api_claims") -> DataFrame:
    """Land, look over and clean the served objects of many slices as one table.

    ``objects`` holds extract_id, release_id, page_offset, object_index and fields,
    from recorded pages or from ``paged_api.pull_slices``; it is read more than once. ``slices``
    holds extract_id, filter_field and filter_value. Slices without a matching row
    are logged and written to ``failed_slices``. If no slice has one, the job fails
    before any write. A record that several slices served is kept once.
    """
    spark = objects.sparkSession
    asked = slices.select("extract_id", "filter_field", "filter_value")
    matching = objects.join(asked, "extract_id") \
        .where(F.col("fields")[F.col("filter_field")] == F.col("filter_value"))
    if matching.isEmpty():
        raise ExtractFailed("no slice holds a row")
    keys = page_source.extra_keys(objects)
    widened = page_source.widen_objects(matching, [CREDENTIALS] + [k for k in keys if k != CREDENTIALS])
    landed = f"{out_root}/landed"
    widened.write.mode("overwrite").parquet(landed)
    raw = spark.read.schema(widened.schema).parquet(landed)

    asked.join(raw.select("extract_id").distinct(), "extract_id", "left_anti") \
        .write.mode("overwrite").parquet(f"{out_root}/failed_slices")
    _log_frame("slices without rows", spark.read.parquet(f"{out_root}/failed_slices"))
    files.write_csv_snapshot(raw, f"{out_root}/raw_csv")
    _log_profiles(raw)
    return files.refresh_table(cleaning.clean_claims(raw), table_name, f"{out_root}/clean")


# ---------------------------------------------------------------- load and validate


def load_validate(clean: DataFrame, out_root: str, table_name: str = "claims_clean") -> DataFrame:
    """Publish clean data, fully refresh the named table, run the validation
    reports and reconcile row count and totals.

    Returns one row per check (row_count, total_claims, total_drug_cost) with
    expected (before loading), actual (from the table) and matches. A
    mismatch is logged as a warning; it does not fail the job. The row count,
    suppression share and totals of the table come from one conditional
    aggregate, which also serves as the loaded side of the reconciliation.
    """
    spark = clean.sparkSession
    staged = f"{out_root}/staged"
    clean.write.mode("overwrite").parquet(staged)
    clean = spark.read.schema(clean.schema).parquet(staged)
    version = files.new_version(table_name, f"{out_root}/published")
    files.publish_dataset(spark, staged, version)
    table = files.switch_table(spark, table_name, version)

    loaded = _check_totals(table).first()
    log.info("row_count: %s", int(loaded["row_count"]))
    log.info("pct_suppressed: %s", loaded["pct_suppressed"])
    log.info("total_drug_cost: %s, total_claims: %s",
             loaded["total_drug_cost"], loaded["total_claims"])
    _log_frame("top_states_by_cost", reports.top_states_by_cost(table))
    _log_frame("top_types_by_claims", reports.top_types_by_claims(table))

    checks = _compare(_check_totals(clean).first(), loaded,
                      ["row_count", "total_claims", "total_drug_cost"], spark,
                      "check string, expected double, actual double, matches boolean")
    for row in checks.where(~F.col("matches")).collect():
        log.warning("load check %s does not match: expected %s, actual %s",
                    row["check"], row["expected"], row["actual"])
    return checks


def _check_totals(df: DataFrame) -> DataFrame:
    """Rows, suppressed share, counted claims and exact counted cost, in one scan."""
    counted = ~F.col(SUPPRESSED)
    return df.agg(
        F.count(F.lit(1)).cast("double").alias("row_count"),
        F.count_if(F.col(SUPPRESSED)).alias("_suppressed"),
        F.sum(F.when(counted, F.col("Tot_Clms"))).cast("double").alias("total_claims"),
        F.round(F.sum(F.when(counted, F.col("Tot_Drug_Cst"))), 2).cast("double")
        .alias("total_drug_cost")
    ).withColumn("pct_suppressed", round_ratio(F.col("_suppressed"), F.col("row_count"), 2, 100))


def _compare(before, after, names, spark: SparkSession, schema: str) -> DataFrame:
    rows = [(n, before[n], after[n], (before[n] is None and after[n] is None) or before[n] == after[n])
            for n in names]
    return spark.createDataFrame(rows, schema)


def reconcile(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row count, claim total and cost total on both sides, in one scan each."""
    return _compare(_check_totals(before).first(), _check_totals(after).first(),
                    ["row_count", "total_claims", "total_drug_cost"], before.sparkSession,
                    "check string, expected double, actual double, matches boolean")


def reconcile_row_count(table: DataFrame, expected: int, fail: bool = False) -> DataFrame:
    """Loaded rows against an expected count; warns (or raises) on mismatch."""
    actual = table.count()
    matches = actual == expected
    if not matches:
        message = f"loaded {actual} rows, expected {expected}"
        if fail:
            raise AssertionError(message)
        log.warning(message)
    return table.sparkSession.createDataFrame(
        [(int(expected), int(actual), matches)], "expected bigint, actual bigint, matches boolean")


def reconcile_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Claim and cost totals of counted rows before and after a load."""
    result = _compare(_check_totals(before).first(), _check_totals(after).first(),
                      ["total_claims", "total_drug_cost"], before.sparkSession,
                      "measure string, value_before double, value_after double, matches boolean")
    for row in result.where(~F.col("matches")).collect():
        log.warning("total %s differs after load: %s != %s", row[0], row[1], row[2])
    return result


# ---------------------------------------------------------------- national clean


def with_data_year(clean: DataFrame, release_table: DataFrame) -> DataFrame:
    """Add data_year from the releases table (NULL for an unknown release)."""
    years = release_table.select(RELEASE, F.col("data_year").cast("int").alias("data_year"))
    joined = clean.join(years, RELEASE, "left")
    cols = [c for c in clean.columns if c != SUPPRESSED]
    return joined.select(*cols, "data_year", SUPPRESSED)


def national_clean(raw: DataFrame, release_table: DataFrame, out_path: str) -> DataFrame:
    """Clean every landed row into one table partitioned by data year and
    cleaned generic name, replacing the previous output.

    Partitions are written through a REBALANCE on the partition columns:
    each folder gets few files, and AQE splits the hot generic over several
    writers instead of one. The generic name is partitioned on
    a copy, so '' and NULL names keep their own values inside the files.
    Rows before, duplicates dropped and rows after are observed in the same
    job; rows after is the number of rows handed to the writer.
    """
    spark = raw.sparkSession
    before, after = Observation("national_raw"), Observation("national_clean")
    clean = cleaning.clean_claims(raw.observe(before, F.count(F.lit(1)).alias("n")))
    dated = with_data_year(clean, release_table).observe(after, F.count(F.lit(1)).alias("n"))
    writers = 2 * spark.sparkContext.defaultParallelism
    out = dated.withColumn("generic_partition", F.col(GENERIC)) \
        .hint("rebalance", writers, "data_year", "generic_partition")
    # Small outputs would otherwise be coalesced into one writer that creates
    # every folder in turn; skewed partitions are still split.
    with session_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        out.write.mode("overwrite").partitionBy("data_year", "generic_partition").parquet(out_path)
    n_before, n_after = before.get["n"], after.get["n"]
    log.info("rows before %s, duplicates dropped %s, rows after %s",
             n_before, n_before - n_after, n_after)
    stored = spark.read.schema(out.schema).option("basePath", out_path).parquet(out_path)
    return stored.select(*dated.columns)


# ---------------------------------------------------------------- dashboard tables


def dashboard_refresh(clean: DataFrame, root: str) -> DataFrame:
    """Rebuild the three dashboard tables, each replacing its previous version whole."""
    spark = clean.sparkSession
    built = {
        "cost_by_state": reports.cost_by_state(clean),
        "claims_by_type": reports.claims_by_type(clean),
        "brand_claim_share": reports.brand_claim_share(clean),
    }
    rows = []
    for name, report in built.items():
        observed = Observation(f"rows_{name}")
        table = files.refresh_table(report.observe(observed, F.count(F.lit(1)).alias("n")),
                                    name, root)
        rows.append((name, int(observed.get["n"])))
        log.info("table %s rewritten with %s rows", name, table.count())
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def quarantine_publish(raw: DataFrame, state_codes: DataFrame, root: str) -> DataFrame:
    """Publish the clean records that pass all data checks; set the others aside with the reasons.

    Replaces the tables ``claims_published`` and ``claims_quarantine``, logs how many
    records went where, and returns the quarantine. The checked rows are written once
    first, so the source is cleaned once and both tables come from the same rows.
    """
    spark = raw.sparkSession
    checked_path = files.new_version("claims_checked", root)
    quality.clean_with_reasons(raw, state_codes).write.parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    passed = F.size("reasons") == 0
    files.refresh_table(checked.where(passed).drop("reasons"), "claims_published", root)
    quarantine = files.refresh_table(checked.where(~passed), "claims_quarantine", root)
    per_reason = checked.select(F.explode_outer("reasons").alias("reason")).groupBy("reason").count()
    for row in per_reason.orderBy("reason").collect():
        log.info("%s: %s records", row["reason"] or "published", row["count"])
    return quarantine


# ---------------------------------------------------------------- release refresh


PUBLISHED_SCHEMA = "release_id string, batch string, published_at bigint"


def publish_by_release(clean: DataFrame, root: str, release_ids: Iterable[str] = ()) -> None:
    """Replace the releases found in ``clean``, and those named, in the table at ``root``.

    The rows go to a folder of their own. One small manifest file then points each
    release at it, also a release that has no rows left, so readers see either the
    previous rows or all of the new ones. Folders that no release points at any more
    can be removed at any time.
    """
    spark = clean.sparkSession
    batch = uuid.uuid4().hex
    path = f"{root}/rows/batch={batch}"
    writers = 2 * spark.sparkContext.defaultParallelism
    clean.hint("rebalance", writers, RELEASE).write.partitionBy(RELEASE).parquet(path)
    found = spark.read.schema(clean.schema).parquet(path).select(RELEASE).distinct().collect()
    now = time.time_ns()
    pointers = [(i, batch, now) for i in sorted({r[0] for r in found} | set(release_ids))]
    spark.createDataFrame(pointers, PUBLISHED_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{root}/manifest")


def read_published(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The published rows of every release, with the declared schema."""
    current = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root}/manifest").groupBy(RELEASE) \
        .agg(F.max_by("batch", "published_at").alias("batch"))
    stored = StructType(schema.fields + [StructField("batch", StringType())])
    rows = spark.read.schema(stored).option("basePath", f"{root}/rows").parquet(f"{root}/rows")
    # One pointer per release; the condition prunes the folders that are read.
    wanted = [(F.col("batch") == r["batch"]) & (F.col(RELEASE) == r[RELEASE]) for r in current.collect()]
    return rows.where(reduce(or_, wanted, F.lit(False))).select(*schema.names)


def year_partition_refresh(raw: DataFrame, release_table: DataFrame, root: str,
                           data_year: int) -> DataFrame:
    """Replace one release's rows in the published table with a fresh clean.

    Every other release is untouched, and readers switch only after the write has
    committed. Running it twice gives the same table. Returns the refreshed
    release's rows, none if the release has no landed rows left.
    """
    ids = [r[0] for r in release_table.where(F.col("data_year") == data_year)
           .select(RELEASE).distinct().collect()]
    if not ids:
        raise ValueError(f"no release has data year {data_year}")
    fresh = cleaning.clean_claims(raw.where(F.col(RELEASE).isin(ids)))
    publish_by_release(fresh, root, ids)
    return read_published(raw.sparkSession, root, fresh.schema).where(F.col(RELEASE).isin(ids))
