"""Which response a landed row came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsflow.schema import RELEASE


def row_fetch_lineage(raw: DataFrame, fetches: DataFrame) -> DataFrame:
    """Landed rows with ``fetch_id`` and ``fetched_at`` of the fetch that brought them.

    That is the latest good fetch of the row's release and page that was not later than the
    landing, on a tie the one with the higher id; both are null if there is none. Every landed
    row stays, repeats included.

    A page was fetched a few times at most, so its good fetches go into one list. The join then
    meets one row per page and never multiplies landed rows.
    """
    pages = fetches.where("http_status = 200").groupBy(RELEASE, "page_offset").agg(
        F.collect_list(F.struct("fetched_at", "fetch_id")).alias("__fetches"))
    in_time = F.filter("__fetches", lambda fetch: fetch["fetched_at"] <= F.col("landed_at"))
    return raw.join(pages, [RELEASE, "page_offset"], "left").withColumn("__fetch", F.array_max(in_time)) \
        .select(*raw.columns, "__fetch.fetch_id", "__fetch.fetched_at")
