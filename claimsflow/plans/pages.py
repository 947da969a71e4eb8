"""Runners over the recorded page responses of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsflow.sources import pages
from claimsflow.sources.tables import api_pages, releases


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects of every successful extract; failed extracts are logged."""
    fetches = api_pages(spark, data_dir)
    chosen = pages.chosen_pages(fetches)
    pages.log_failed_extracts(fetches, chosen)
    return pages.paged_scan(fetches, chosen)


def json_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.json_pages_scan(api_pages(spark, data_dir))


def page_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_gap_report(api_pages(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.schema_drift_report(api_pages(spark, data_dir), releases(spark, data_dir))
