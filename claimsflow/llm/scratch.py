"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsflow.session import run_folder


class Scratch:
    """Writes steps of a job as Parquet, so that lost executors cost no earlier step.

    ``drop`` removes tables that this object wrote and that nothing reads any more.
    Shuffle files of finished steps go with them: Spark deletes those only once the
    driver collects its garbage, which an idle driver may never do by itself. Without
    a table, only the shuffle files go.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = run_folder(spark, purpose)
        self.written = 0
        self.tables: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.written}"
        self.written += 1
        df.write.parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        self.tables[id(written)] = written, path  # the reference keeps the id unique
        return written

    def drop(self, *written: DataFrame) -> None:
        for df in written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.tables.pop(id(df))[1])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self.spark._jvm.System.gc()
