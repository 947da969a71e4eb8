"""Job runners over a data folder; outputs go below the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsflow.operators import cleaning, profiling
from claimsflow.plans import jobs, landing
from claimsflow.plans.profiles import DEFAULT_SLICE_FIELD, DEFAULT_SLICE_VALUE
from claimsflow.plans.reports import clean_table, materialized_clean
from claimsflow.schema import STATE_CODES_TABLE
from claimsflow.session import run_folder
from claimsflow.sinks import files
from claimsflow.sources import pages as page_source
from claimsflow.sources.tables import api_pages, raw_claims, read_table, releases, slice_candidates


def explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.explore(raw_claims(spark, data_dir), slice_candidates(spark, data_dir)).candidates


def default_extract(pages: DataFrame, chosen: DataFrame | None = None) -> int:
    """The landable extract with the lowest id."""
    ok = page_source.page_gap_report(pages, chosen).where(F.col("ok")).agg(F.min("extract_id")).first()[0]
    if ok is None:
        raise jobs.ExtractFailed("no extract can be landed")
    return int(ok)


def extract_clean_job(spark: SparkSession, data_dir: str, extract_id: int | None = None) -> DataFrame:
    pages = api_pages(spark, data_dir)
    chosen = page_source.chosen_pages(pages)
    landed = default_extract(pages, chosen) if extract_id is None else extract_id
    return jobs.extract_clean(pages, landed, run_folder(spark, "extract"), chosen)


def api_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every recorded slice into one table."""
    pages = api_pages(spark, data_dir)
    chosen = page_source.chosen_pages(pages)
    page_source.log_failed_extracts(pages, chosen)
    return jobs.clean_slices(page_source.paged_scan(pages, chosen), page_source.extract_info(pages),
                             run_folder(spark, "slices"))


def load_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_validate(clean_table(spark, data_dir), run_folder(spark, "load"))


def extract_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.extract_resume(api_pages(spark, data_dir), run_folder(spark, "landing"))


def national_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.national_clean(raw_claims(spark, data_dir), releases(spark, data_dir),
                               run_folder(spark, "national"))


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.dashboard_refresh(materialized_clean(spark, data_dir),
                                  run_folder(spark, "dashboard"))


def quarantine_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.quarantine_publish(raw_claims(spark, data_dir), read_table(spark, data_dir, STATE_CODES_TABLE),
                                   run_folder(spark, "quarantine"))


def year_partition_refresh(spark: SparkSession, data_dir: str, data_year: int | None = None) -> DataFrame:
    """Publish every release, then refresh one (by default the latest) year."""
    raw = raw_claims(spark, data_dir)
    rel = releases(spark, data_dir)
    root = run_folder(spark, "published")
    jobs.publish_by_release(cleaning.clean_claims(raw), root)
    year = data_year if data_year is not None else rel.agg(F.max("data_year")).first()[0]
    return jobs.year_partition_refresh(raw, rel, root, int(year))


def raw_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.raw_csv_sink(raw_claims(spark, data_dir), run_folder(spark, "raw-csv"))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.parquet_sink(clean_table(spark, data_dir), run_folder(spark, "clean"),
                              DEFAULT_SLICE_VALUE)


def publish_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "publish")
    files.parquet_sink(clean_table(spark, data_dir), root, DEFAULT_SLICE_VALUE)
    return files.publish_dataset(spark, files.clean_parquet_path(root, DEFAULT_SLICE_VALUE),
                                 f"{root}/published")


def table_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "refresh")
    published = files.publish_dataset(
        spark, _staged_clean(spark, data_dir, root), f"{root}/published")
    return files.refresh_table(published, "claims_clean", f"{root}/warehouse")


def _staged_clean(spark: SparkSession, data_dir: str, root: str) -> str:
    path = f"{root}/staged"
    clean_table(spark, data_dir).write.mode("overwrite").parquet(path)
    return path


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's largest slice by drug; fails if there is none."""
    raw = raw_claims(spark, data_dir)
    largest = profiling.largest_slice(raw, DEFAULT_SLICE_FIELD)
    return profiling.require_rows(profiling.slice_filter(raw, DEFAULT_SLICE_FIELD, largest))


def reconcile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_claims(spark, data_dir)
    counts = cleaning.duplicate_count(raw).first()
    root = run_folder(spark, "reconcile")
    published = files.publish_dataset(spark, _staged_clean(spark, data_dir, root),
                                      f"{root}/published")
    table = files.refresh_table(published, "claims_clean", f"{root}/warehouse")
    return jobs.reconcile_row_count(table, counts["rows_before"] - counts["duplicates_dropped"])


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "reconcile")
    published = files.publish_dataset(spark, _staged_clean(spark, data_dir, root),
                                      f"{root}/published")
    table = files.refresh_table(published, "claims_clean", f"{root}/warehouse")
    return jobs.reconcile_totals(clean_table(spark, data_dir), table)
