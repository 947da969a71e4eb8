"""Streaming jobs over landed rows and recorded page responses.

All of them are exact once every input row has arrived, whatever the
micro-batches were: deduplication keeps state for every record seen (no
watermark, so a repeat arriving weeks later is still removed and nothing is
dropped as late), aggregates keep running totals per key, and page landing
recomputes each touched extract from its complete fetch log. Progress is
checkpointed, so a restarted query neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsflow.functions.rounding import rounded_amount
from claimsflow.operators import cleaning
from claimsflow.schema import BRAND, CLAIMS, COST, RELEASE, SUPPRESSED
from claimsflow.sinks import files
from claimsflow.sources import pages as page_source

# Keep streaming state in RocksDB so it can outgrow executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Store streaming state in RocksDB (set before a query starts)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def clean_dedup(raw_stream: DataFrame) -> DataFrame:
    """Cleaned records of a stream of landed rows, each kept at first arrival."""
    parsed = cleaning.normalize_text(cleaning.coerce_numeric(raw_stream))
    cols = cleaning.record_columns(parsed)
    return cleaning.flag_suppressed(parsed.select(*cols).dropDuplicates(cols))


def run_clean_dedup(raw_stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Append first arrivals of cleaned records to a Parquet table; returns the table."""
    stream = clean_dedup(raw_stream)
    query = stream.writeStream.format("parquet").outputMode("append") \
        .option("path", table_path).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return raw_stream.sparkSession.read.schema(stream.schema).parquet(table_path)


def brand_totals(raw_stream: DataFrame) -> DataFrame:
    """Running per-brand records, claims and exact cost over first arrivals."""
    counted = cleaning.exclude_suppressed(clean_dedup(raw_stream))
    return counted.groupBy(BRAND).agg(
        F.count(F.lit(1)).cast("bigint").alias("num_records"),
        F.sum(CLAIMS).cast("bigint").alias("total_claims"),
        F.sum(COST).alias("_cost"))


def run_brand_totals(raw_stream: DataFrame, table_name: str, root: str,
                     checkpoint: str) -> DataFrame:
    """Keep the brand totals table up to date; each micro-batch publishes the
    complete result as a new table version."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        result = batch.select(BRAND, "num_records", "total_claims",
                              rounded_amount(F.col("_cost")).alias("total_cost"))
        files.refresh_table(result, table_name, root)

    query = brand_totals(raw_stream).writeStream.outputMode("complete") \
        .foreachBatch(publish).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return raw_stream.sparkSession.table(table_name)


def hourly_landings(raw_stream: DataFrame) -> DataFrame:
    """Raw and suppressed rows per release and landing hour (UTC), late rows included."""
    flagged = cleaning.flag_suppressed(raw_stream)
    hour = F.window("landed_at", "1 hour")
    return flagged.groupBy(RELEASE, hour.alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col(SUPPRESSED)).cast("bigint").alias("n_suppressed")
    ).select(RELEASE, F.col("w.start").alias("window_start"), "n_rows", "n_suppressed")


def run_hourly_landings(raw_stream: DataFrame, table_name: str, root: str,
                        checkpoint: str) -> DataFrame:
    """Maintain the hourly landing counts as a table, updated per micro-batch."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        files.refresh_table(batch, table_name, root)

    query = hourly_landings(raw_stream).writeStream.outputMode("complete") \
        .foreachBatch(publish).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return raw_stream.sparkSession.table(table_name)


def run_page_landing(page_stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Land page responses as they arrive; returns the landed all-text rows.

    Each micro-batch appends its fetches to a fetch log partitioned by
    extract (rewritten whole if the batch is replayed after a restart), then
    recomputes the extracts it touched from their complete log, read through
    partition pruning, with the paging rules, replacing those extracts'
    landed rows and status. Extracts that currently fail land
    nothing; they are listed in the status table.
    """
    log_dir, landed_dir, status_dir = f"{root}/fetch_log", f"{root}/landed", f"{root}/status"
    fetch_schema = page_stream.schema

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("extract_id") \
            .parquet(f"{log_dir}/batch_id={batch_id}")
        # Extract ids touched by this micro-batch: at most one per extract.
        touched = [r[0] for r in batch.select("extract_id").distinct().collect()]
        if not touched:
            return
        fetches = spark.read.schema(fetch_schema).option("basePath", log_dir).parquet(log_dir) \
            .where(F.col("extract_id").isin(touched))
        chosen = page_source.chosen_pages(fetches)
        objects = page_source.paged_scan(fetches, chosen)
        files.replace_partitions(objects, landed_dir, ["extract_id"])
        status = page_source.page_gap_report(fetches, chosen).select("extract_id", "ok", "first_bad_offset")
        files.replace_partitions(status, status_dir, ["extract_id"])

    query = page_stream.writeStream.foreachBatch(land) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return landed_pages_table(page_stream.sparkSession, root)


def landed_pages_table(spark: SparkSession, root: str) -> DataFrame:
    """Landed objects of extracts whose latest status is ok, as all-text rows."""
    landed = spark.read.schema(
        "release_id string, page_offset bigint, object_index int, "
        "fields map<string,string>, extract_id bigint"
    ).option("basePath", f"{root}/landed").parquet(f"{root}/landed")
    status = spark.read.schema("ok boolean, first_bad_offset bigint, extract_id bigint") \
        .option("basePath", f"{root}/status").parquet(f"{root}/status")
    good = status.where(F.col("ok")).select("extract_id")
    objects = landed.join(good, "extract_id", "left_semi").select(
        "extract_id", "release_id", "page_offset", "object_index", "fields")
    return page_source.widen_objects(objects)


def failed_stream_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Extracts the stream could not land, with the offset that failed."""
    return spark.read.schema("ok boolean, first_bad_offset bigint, extract_id bigint") \
        .option("basePath", f"{root}/status").parquet(f"{root}/status") \
        .where(~F.col("ok")).select("extract_id", "first_bad_offset")
