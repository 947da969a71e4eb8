"""Report totals that are kept per release, so that new rows cost a recount of their release only."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsflow.operators import cleaning
from claimsflow.plans.jobs import PUBLISHED_SCHEMA, publish_by_release, read_published
from claimsflow.schema import BRAND, CLAIMS, COST, RELEASE, SPECIALTY, STATE

log = logging.getLogger(__name__)

TOTALS = (StructType().add(RELEASE, "string").add("report", "string").add("group_value", "string")
          .add("num_records", "long").add("total_claims", "decimal(38,0)").add("total_cost", "decimal(38,2)"))
# Reports by the column whose values are their groups.
GROUPS = {"state": STATE, "type": SPECIALTY, "brand": BRAND}


def release_totals(clean: DataFrame) -> DataFrame:
    """Exact totals of each release, as a whole and by state, specialty and brand."""
    columns = list(GROUPS.values())
    # Grouped once by all columns, few rows are left to be grouped four ways.
    cells = cleaning.exclude_suppressed(clean).groupBy(RELEASE, *columns).agg(
        F.count(F.lit(1)).alias("n"), F.sum(CLAIMS).alias("claims"), F.sum(COST).alias("cost"))
    reports = F.array(F.struct(F.lit("total").alias("report"), F.lit(None).cast("string").alias("group_value")), *[
        F.struct(F.lit(name).alias("report"), F.col(column).alias("group_value")) for name, column in GROUPS.items()])
    return cells.select(RELEASE, "n", "claims", "cost", F.inline(reports)).groupBy(
        RELEASE, "report", "group_value").agg(
            F.sum("n").alias("num_records"), F.sum("claims").cast("decimal(38,0)").alias("total_claims"),
            F.sum("cost").cast("decimal(38,2)").alias("total_cost")).select(*TOTALS.names)


def stored_releases(spark: SparkSession, root: str) -> set[str]:
    """Releases that have totals at ``root``, withdrawn ones included."""
    manifest = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/manifest")
    if not manifest.getFileSystem(spark._jsc.hadoopConfiguration()).exists(manifest):
        return set()
    return {r[0] for r in spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root}/manifest")
            .select(RELEASE).distinct().collect()}


def refresh_totals(raw: DataFrame, root: str, since: dt.datetime | None = None) -> list[str]:
    """Recount the releases that changed and replace their totals at ``root``; returns their ids.

    Changed are releases with a row landed at or after ``since``, those without stored totals
    and those with none of their rows left. Without ``since`` every release is recounted. A
    changed release's totals are replaced as a whole, so running it again changes nothing.
    """
    stored = stored_releases(raw.sparkSession, root)
    latest = {r[0]: r[1] for r in raw.groupBy(RELEASE).agg(
        F.max(F.col("landed_at") >= F.lit(since)) if since else F.lit(True)).collect()}
    changed = sorted({i for i, new in latest.items() if new or i not in stored} | (stored - latest.keys()))
    log.info("releases to recount: %s of %s", changed, len(latest))
    if changed:
        rows = raw.where(F.col(RELEASE).isin(changed))
        publish_by_release(release_totals(cleaning.clean_claims(rows)), root, changed)
    return changed


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The reports over all releases: report, group_value, num_records, total_claims, total_cost."""
    return read_published(spark, root, TOTALS).groupBy("report", "group_value").agg(
        F.sum("num_records").alias("num_records"), F.sum("total_claims").cast("bigint").alias("total_claims"),
        F.sum("total_cost").cast("double").alias("total_cost"))
