"""Report runners over a data folder: raw rows -> clean table -> report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsflow.operators import cleaning, reports
from claimsflow.session import run_folder
from claimsflow.sources.tables import raw_claims, releases


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean claims table over every landed row of the folder."""
    return cleaning.clean_claims(raw_claims(spark, data_dir))


def materialized_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table written once as Parquet below the shared folder.

    For queries that pass over the clean rows several times: the scan and the
    deduplicating shuffle run once, later passes read only the columns they
    use, and the written table cuts the lineage, so a lost executor re-reads
    files instead of re-cleaning.
    """
    clean = clean_table(spark, data_dir)
    path = run_folder(spark, "clean-table")
    clean.write.parquet(path)
    return spark.read.schema(clean.schema).parquet(path)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_numeric(raw_claims(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_text(raw_claims(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_claims(spark, data_dir)
    return cleaning.drop_duplicate_rows(cleaning.normalize_text(cleaning.coerce_numeric(raw)))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_count(raw_claims(spark, data_dir))


def flag_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.flag_suppressed(raw_claims(spark, data_dir))


def exclude_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.exclude_suppressed(clean_table(spark, data_dir))


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.row_count(clean_table(spark, data_dir))


def suppressed_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.suppressed_pct(clean_table(spark, data_dir))


def total_cost_and_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_cost_and_claims(clean_table(spark, data_dir))


def top_states_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_states_by_cost(clean_table(spark, data_dir))


def top_types_by_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_types_by_claims(clean_table(spark, data_dir))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_overview(clean_table(spark, data_dir))


def brand_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.brand_breakdown(clean_table(spark, data_dir))


def avg_cost_per_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_cost_per_claim(clean_table(spark, data_dir))


def top_records_by_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_records_by_claims(clean_table(spark, data_dir))


def cost_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_by_state(clean_table(spark, data_dir))


def claims_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claims_by_type(clean_table(spark, data_dir))


def brand_claim_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.brand_claim_share(clean_table(spark, data_dir))


def yearly_brand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_brand_trend(clean_table(spark, data_dir), releases(spark, data_dir))


def state_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_type_totals(clean_table(spark, data_dir))


def top_prescribers_by_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_prescribers_by_claims(clean_table(spark, data_dir))


def claims_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claims_concentration(clean_table(spark, data_dir))


def suppression_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.suppression_by_state(clean_table(spark, data_dir))


def senior_share_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.senior_share_by_brand(clean_table(spark, data_dir))


def cost_per_claim_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_per_claim_by_brand(clean_table(spark, data_dir))


def cost_per_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_per_claim_quantiles(clean_table(spark, data_dir))


def cost_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_outlier_rows(materialized_clean(spark, data_dir))


def top_generics_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_generics_by_cost(clean_table(spark, data_dir))


def top_drugs_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_drugs_per_type(clean_table(spark, data_dir))


def brand_share_within_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.brand_share_within_generic(clean_table(spark, data_dir))
