"""Profile, quality, sampling and approximate-report runners over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsflow.operators import approx, profiling, quality, sampling
from claimsflow.plans.reports import clean_table, materialized_clean
from claimsflow.schema import GENERIC, STATE
from claimsflow.session import run_folder
from claimsflow.sources.tables import raw_claims, slice_candidates, state_codes

# Default slice: one generic drug, the way extracts are usually cut.
DEFAULT_SLICE_FIELD = GENERIC
DEFAULT_SLICE_VALUE = "Bremouglutide"


def source_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.source_row_count(raw_claims(spark, data_dir))


def peek_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return profiling.peek_sample(raw_claims(spark, data_dir), n)


def filtered_count(spark: SparkSession, data_dir: str, field: str = DEFAULT_SLICE_FIELD,
                   value: str = DEFAULT_SLICE_VALUE) -> DataFrame:
    return profiling.filtered_count(raw_claims(spark, data_dir), field, value)


def slice_filter(spark: SparkSession, data_dir: str, field: str = DEFAULT_SLICE_FIELD,
                 value: str = DEFAULT_SLICE_VALUE) -> DataFrame:
    return profiling.slice_filter(raw_claims(spark, data_dir), field, value)


def candidate_slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.candidate_slice_counts(raw_claims(spark, data_dir),
                                            slice_candidates(spark, data_dir))


def shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.shape_profile(raw_claims(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(raw_claims(spark, data_dir))


def suppression_flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.suppression_flag_profile(raw_claims(spark, data_dir))


def unparseable_measure_report(spark: SparkSession, data_dir: str,
                               quarantine_path: str | None = None) -> DataFrame:
    """The report, after writing rows with unparseable measures to a quarantine folder."""
    raw = raw_claims(spark, data_dir)
    target = quarantine_path or run_folder(spark, "quarantine")
    quarantine = quality.quarantine_rows(raw)
    quarantine.write.mode("overwrite").parquet(target)
    stored = spark.read.schema(quarantine.schema).parquet(target)
    return quality.unparseable_measure_report(raw, quarantined=stored)


def subset_measure_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.subset_measure_violations(clean_table(spark, data_dir))


def state_fips_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.state_fips_mismatch(clean_table(spark, data_dir), state_codes(spark, data_dir))


def text_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.text_variant_report(raw_claims(spark, data_dir))


def npi_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.npi_name_conflicts(clean_table(spark, data_dir))


def review_sample_by_state(spark: SparkSession, data_dir: str, n: int = 20,
                           seed: int = 17) -> DataFrame:
    return sampling.sample_per_group(materialized_clean(spark, data_dir), [STATE], n, seed)


def approx_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_table_overview(clean_table(spark, data_dir))


def approx_prescribers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_prescribers_by_state(clean_table(spark, data_dir))


def approx_cost_per_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_cost_per_claim_quantiles(clean_table(spark, data_dir))
