"""Approximate variants of the distinct counts and quantiles.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna style
quantile sketch (``percentile_approx``) keep a fixed-size state per group,
so they merge map-side and never gather a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsflow.functions.rounding import round_ratio
from claimsflow.operators.reports import cost_per_claim_rows
from claimsflow.schema import GENERIC, NPI, STATE, SUPPRESSED

# Relative standard deviation for distinct counts; 5% error is five sigma away.
DISTINCT_RSD = 0.01
# Sketch accuracy for quantiles; rank error is at most n / accuracy.
QUANTILE_ACCURACY = 1_000


def approx_table_overview(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Table overview with estimated distinct prescribers and states."""
    return clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.approx_count_distinct(NPI, rsd).cast("bigint").alias("unique_prescribers"),
        F.approx_count_distinct(STATE, rsd).cast("bigint").alias("states_represented"),
        F.count_if(F.col(SUPPRESSED)).cast("bigint").alias("suppressed_rows"),
    ).withColumn("pct_suppressed",
                 round_ratio(F.col("suppressed_rows"), F.col("total_rows"), 2, 100))


def approx_prescribers_by_state(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and estimated distinct prescribers per state as stored."""
    return clean.groupBy(STATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("num_records"),
        F.approx_count_distinct(NPI, rsd).cast("bigint").alias("n_prescribers"))


def approx_cost_per_claim_quantiles(clean: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketch-based median and 90th percentile of row cost per claim per generic."""
    rows = cost_per_claim_rows(clean)
    return rows.groupBy(GENERIC).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.percentile_approx("cost_per_claim", [0.5, 0.9], accuracy).alias("q")
    ).select(GENERIC, "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
