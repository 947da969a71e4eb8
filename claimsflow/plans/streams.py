"""Streaming runners: each reads a table of the data folder as a file stream,
runs the query to the end of the available input, and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsflow.session import run_folder
from claimsflow.sources.tables import api_pages, raw_claims, table_path
from claimsflow.schema import PAGES_TABLE, RAW_TABLE
from claimsflow.streaming import pipelines


def _stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """The table's files as a stream, whether it is one file or a folder of them.

    A stream needs a folder or a pattern; this pattern matches the table alone.
    """
    path = table_path(data_dir, name)
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def stream_page_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream-pages")
    stream = _stream(spark, data_dir, PAGES_TABLE, api_pages(spark, data_dir).schema)
    return pipelines.run_page_landing(stream, root, f"{root}/_checkpoint")


def stream_clean_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    pipelines.use_rocksdb_state(spark)
    root = run_folder(spark, "stream-clean")
    stream = _stream(spark, data_dir, RAW_TABLE, raw_claims(spark, data_dir).schema)
    return pipelines.run_clean_dedup(stream, f"{root}/table", f"{root}/_checkpoint")


def stream_brand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    pipelines.use_rocksdb_state(spark)
    root = run_folder(spark, "stream-brands")
    stream = _stream(spark, data_dir, RAW_TABLE, raw_claims(spark, data_dir).schema)
    return pipelines.run_brand_totals(stream, "stream_brand_totals", root, f"{root}/_checkpoint")


def stream_hourly_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream-hours")
    stream = _stream(spark, data_dir, RAW_TABLE, raw_claims(spark, data_dir).schema)
    return pipelines.run_hourly_landings(stream, "stream_hourly_landings", root,
                                         f"{root}/_checkpoint")
