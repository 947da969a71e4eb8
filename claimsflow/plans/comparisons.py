"""Runners of the comparisons over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsflow.operators import comparisons
from claimsflow.plans.reports import clean_table
from claimsflow.session import run_folder
from claimsflow.sinks import files
from claimsflow.sources.tables import raw_claims, read_table, releases


def prescriber_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the prescriber dimension and return it."""
    history = comparisons.prescriber_history(clean_table(spark, data_dir), releases(spark, data_dir))
    return files.refresh_table(history, "prescriber_history", run_folder(spark, "history"))


def dashboard_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the table behind the linked dashboard charts and return it."""
    cube = comparisons.dashboard_cube(clean_table(spark, data_dir))
    return files.refresh_table(cube, "dashboard_cube", run_folder(spark, "cube"))


def release_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.release_completeness(read_table(spark, data_dir, "rx_release_fetches"),
                                            raw_claims(spark, data_dir), releases(spark, data_dir))


def drug_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.drug_growth_drivers(clean_table(spark, data_dir), releases(spark, data_dir))


def prescriber_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.prescriber_cost_index(clean_table(spark, data_dir))


def drug_cost_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.drug_cost_change_effects(clean_table(spark, data_dir), releases(spark, data_dir))
