"""File sinks that round-trip exactly and replace their target whole."""

from __future__ import annotations

import logging
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

log = logging.getLogger(__name__)

# CSV settings that keep text exact: RFC 4180 quoting (quotes doubled), no
# trimming, NULL written as \N and '' as a quoted empty string, microsecond
# timestamps with their UTC offset, and rows that may span lines. Text that
# starts with a backslash gets one more, so that a literal \N stays text.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# Rows may span lines, so each file is read by one task. A file holds at most so many rows.
ROWS_PER_FILE = 200_000
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Write uncleaned rows as CSV with a header, replacing the folder."""
    df = df.select(*[F.when(F.startswith(F.col(f.name), F.lit("\\")), F.concat(F.lit("\\"), F.col(f.name)))
                     .otherwise(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
                     else F.col(f.name) for f in df.schema])
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot back with the schema it was written with."""
    read = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return read.select(*[F.when(F.startswith(F.col(f.name), F.lit("\\")), F.substr(F.col(f.name), F.lit(2)))
                         .otherwise(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
                         else F.col(f.name) for f in schema])


def raw_csv_sink(df: DataFrame, path: str) -> DataFrame:
    """Snapshot ``df`` as CSV at ``path`` and return the snapshot read back."""
    write_csv_snapshot(df, path)
    return read_csv_snapshot(df.sparkSession, path, df.schema)


def folder_name(slice_value: str) -> str:
    """The lower-cased slice value with characters unfit for a path as ``~`` and their code."""
    return re.sub(r"[^\w .-]", lambda m: f"~{ord(m[0]):x}", slice_value.lower())


def clean_parquet_path(root: str, slice_value: str) -> str:
    """Folder for a slice's clean data, named by the lower-cased slice value."""
    return f"{root.rstrip('/')}/claims_{folder_name(slice_value)}_clean"


def parquet_sink(df: DataFrame, root: str, slice_value: str) -> DataFrame:
    """Write typed clean rows under a folder named by the slice, replacing it,
    and return the rows read back."""
    path = clean_parquet_path(root, slice_value)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_dataset(spark: SparkSession, source_path: str, target: str) -> DataFrame:
    """Copy clean Parquet data to ``target`` and return what is stored there.

    Reading the source first means a missing source fails before anything is
    written. Any Hadoop-compatible URI works as target.
    """
    data = spark.read.parquet(source_path)
    data.write.mode("overwrite").parquet(target)
    return spark.read.schema(data.schema).parquet(target)


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def new_version(table_name: str, root: str) -> str:
    """A fresh folder for the next version of a table."""
    return f"{root.rstrip('/')}/{table_name}/v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def switch_table(spark: SparkSession, table_name: str, version: str) -> DataFrame:
    """Let the named table read the rows stored at ``version``."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quoted(table_name)} AS SELECT * FROM parquet.`{version}`")
    log.info("table %s now reads %s", table_name, version)
    return spark.table(table_name)


def refresh_table(df: DataFrame, table_name: str, root: str) -> DataFrame:
    """Replace the named table with ``df``; readers never see a partial table.

    The rows go to a new version folder under ``root``; only when that write
    has committed is the name switched to it, so a failed write leaves the
    previous version readable. The schema may differ from the previous version.
    Earlier versions are kept for rollback; a version folder that the table no
    longer reads can be removed at any time.
    """
    version = new_version(table_name, root)
    df.write.mode("errorifexists").parquet(version)
    return switch_table(df.sparkSession, table_name, version)


def replace_partitions(df: DataFrame, root: str, partition_cols: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; others stay untouched.

    Spark stages the new files and swaps each written partition in at job
    commit, so a failed job leaves the previous partitions readable.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_cols).parquet(root)
