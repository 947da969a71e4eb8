"""Model runners over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsflow.operators import modeling
from claimsflow.plans.reports import materialized_clean
from claimsflow.sources.tables import raw_claims


def specialty_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.specialty_prediction(materialized_clean(spark, data_dir))


def suppressed_claims_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.suppressed_claims_estimate(raw_claims(spark, data_dir))


def prescriber_drug_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.prescriber_drug_clusters(materialized_clean(spark, data_dir))
