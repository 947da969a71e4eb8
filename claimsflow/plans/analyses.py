"""Runners of the analyses over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsflow.operators import bounds, clustering, combinations, intervals, key_rules, lineage, name_matches
from claimsflow.plans import reach, report_refresh
from claimsflow.plans.reports import clean_table, materialized_clean
from claimsflow.session import run_folder
from claimsflow.sources.tables import raw_claims, read_table, releases

REFRESH_SINCE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def suppressed_total_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounds.suppressed_total_bounds(raw_claims(spark, data_dir))


def drug_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_matches.drug_name_matches(clean_table(spark, data_dir))


def incremental_report_refresh(spark: SparkSession, data_dir: str, since: dt.datetime = REFRESH_SINCE) -> DataFrame:
    """Reports on the rows landed before ``since``, then brought up to date with the rest."""
    raw, root = raw_claims(spark, data_dir), run_folder(spark, "report-totals")
    report_refresh.refresh_totals(raw.where(F.col("landed_at") < F.lit(since)), root)
    report_refresh.refresh_totals(raw, root, since)
    return report_refresh.read_reports(spark, root)


def prescriber_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sketches of every release, then answer every choice from them."""
    root = run_folder(spark, "reach")
    reach.add_releases(raw_claims(spark, data_dir), root)
    return reach.prescriber_reach(spark, root, releases(spark, data_dir))


def row_fetch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.row_fetch_lineage(raw_claims(spark, data_dir), read_table(spark, data_dir, "rx_release_fetches"))


def avg_cost_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.avg_cost_interval(clean_table(spark, data_dir))


def drug_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return combinations.drug_combinations(clean_table(spark, data_dir))


def clustered_slice_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table clustered for slices; report how many files each slice needs."""
    return clustering.files_per_slice(clustering.write_clustered(
        materialized_clean(spark, data_dir), run_folder(spark, "clustered")))


def record_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_rules.record_keys(clean_table(spark, data_dir))
