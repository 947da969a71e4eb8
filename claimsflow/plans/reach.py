"""Distinct prescribers for any choice of years and states, from small sketches.

Distinct counts can't be added up, but the sketches behind them can be merged. One sketch per
release and state is stored; every choice is answered by merging some of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsflow.plans.jobs import publish_by_release, read_published
from claimsflow.schema import NPI, RELEASE, STATE

# 2^14 registers: a standard error of 0.8 % at 16 KB per sketch, less for small groups.
REGISTERS_LOG2 = 14
SUMMARY = StructType().add(RELEASE, "string").add("state", "string").add("prescribers", "binary")


def add_releases(rows: DataFrame, root: str) -> None:
    """Store a sketch per state for each release in ``rows``, in place of earlier ones of that release.

    Landed rows do as well as clean ones, as cleaning keeps every prescriber, release and state.
    """
    sketches = rows.groupBy(RELEASE, F.col(STATE).alias("state")).agg(
        F.hll_sketch_agg(NPI, REGISTERS_LOG2).alias("prescribers"))
    publish_by_release(sketches.select(*SUMMARY.names), root)


def prescriber_reach(spark: SparkSession, root: str, releases: DataFrame) -> DataFrame:
    """Distinct prescribers for each span of data years, by state and for all states together.

    Reads the stored sketches and ``releases`` only. A span runs from one year with rows to the
    same or a later one. Releases without a data year are left out.
    """
    years = releases.select(RELEASE, F.col("data_year").cast("int").alias("year"))
    sketches = read_published(spark, root, SUMMARY).join(years, RELEASE)
    held = sketches.select("year").distinct()
    spans = held.withColumnRenamed("year", "from_year").join(
        held.withColumnRenamed("year", "to_year"), F.col("from_year") <= F.col("to_year"))
    choices = F.array(F.struct(F.lit(True).alias("all_states"), F.lit(None).cast("string").alias("state")),
                      F.struct(F.lit(False).alias("all_states"), F.col("state")))
    return (sketches.select("year", "prescribers", F.inline(choices))
            .join(spans, F.col("year").between(F.col("from_year"), F.col("to_year")))
            .groupBy("from_year", "to_year", "all_states", "state")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("prescribers")).alias("n_prescribers")))
