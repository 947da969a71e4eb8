"""Reading the tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsflow.schema import (CANDIDATES_TABLE, PAGES_TABLE, RAW_TABLE, RELEASES_TABLE,
                               STATE_CODES_TABLE)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes its columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed raw rows: every source value as text, plus landing columns."""
    return read_table(spark, data_dir, RAW_TABLE)


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per recorded HTTP fetch of a slice extract."""
    return read_table(spark, data_dir, PAGES_TABLE)


def releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly releases and the columns each one serves."""
    return read_table(spark, data_dir, RELEASES_TABLE)


def slice_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate (field, value) slices for sizing."""
    return read_table(spark, data_dir, CANDIDATES_TABLE)


def state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """State abbreviation to FIPS code reference."""
    return read_table(spark, data_dir, STATE_CODES_TABLE)
