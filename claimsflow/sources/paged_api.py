"""A Spark data source that reads an offset-paged JSON API in parallel.

``spark.read.format("paged_api")`` fetches every page of one slice
(``filter[field]=value``) on the executors. With N partitions, partition i
requests pages i, i + N, i + 2N, ... and stops at its first short page, so no
row count is needed up front and N is also the request concurrency. A scan ends at
the first short page of all, which only the partition that read it knows; ``until_end``
drops what others read beyond it. Each
object becomes one row: page_offset, object_index and fields (every value as
text: JSON strings unescaped, numbers as their literal text). A failed
request or a body that is not a JSON array of objects fails the task, which
Spark retries.

Options: ``url``, ``filter_field``, ``filter_value``, ``page_size`` (default
5000), ``partitions`` (default 4), ``timeout`` seconds (default 60), and
``pages_dir``, which reads ``<offset>.json`` files instead of HTTP for replaying
recorded responses. The folder must be readable on every executor. A file may be
missing only after a short page; any other gap fails the task.
"""

from __future__ import annotations

import json
import logging
import os
import urllib.parse
import urllib.request
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from claimsflow.session import run_folder

log = logging.getLogger(__name__)

PAGE_SIZE = 5000
SCHEMA = "page_offset bigint, object_index int, fields map<string,string>"


def _as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value) if isinstance(value, (dict, list)) else str(value)


def parse_page(body: str) -> list[dict]:
    """A page body as objects with text values; raises on anything else."""
    items = json.loads(body, parse_float=str, parse_int=str,
                       parse_constant=lambda name: name)
    if not isinstance(items, list) or not all(isinstance(o, dict) for o in items):
        raise ValueError("page body is not a JSON array of objects")
    return [{k: _as_text(v) for k, v in o.items()} for o in items]


class PageFetcher:
    """Fetches one page body by offset, over HTTP or from recorded files."""

    def __init__(self, options: dict):
        self.url = options.get("url")
        self.pages_dir = options.get("pages_dir")
        self.field = options.get("filter_field")
        self.value = options.get("filter_value")
        self.size = int(options.get("page_size", PAGE_SIZE))
        self.timeout = float(options.get("timeout", 60))
        if not self.url and not self.pages_dir:
            raise ValueError("paged_api needs the url or pages_dir option")

    def _ended_before(self, offset: int) -> bool:
        """Is the last recorded page before ``offset`` a short one?"""
        for earlier in range(offset - self.size, -1, -self.size):
            if os.path.exists(os.path.join(self.pages_dir, f"{earlier}.json")):
                return len(parse_page(self.fetch(earlier))) < self.size
        return False

    def fetch(self, offset: int) -> str:
        if self.pages_dir:
            path = os.path.join(self.pages_dir, f"{offset}.json")
            if not os.path.exists(path) and self._ended_before(offset):
                return "[]"
            with open(path, encoding="utf-8") as handle:
                return handle.read()
        params = {"size": self.size, "offset": offset}
        if self.field:
            params[f"filter[{self.field}]"] = self.value
        request = f"{self.url}?{urllib.parse.urlencode(params)}"
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return response.read().decode("utf-8")


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.n_partitions = max(1, int(self.options.get("partitions", 4)))

    def partitions(self):
        return [InputPartition(i) for i in range(self.n_partitions)]

    def read(self, partition):
        fetcher = PageFetcher(self.options)
        page = partition.value
        while True:
            offset = page * fetcher.size
            objects = parse_page(fetcher.fetch(offset))
            for index, obj in enumerate(objects):
                yield (offset, index, obj)
            if len(objects) < fetcher.size:
                return
            page += self.n_partitions


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api")``: one slice of an offset-paged JSON API."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def register(spark) -> None:
    """Make ``paged_api`` available to ``spark.read.format``."""
    spark.dataSource.register(PagedApiDataSource)


def until_end(rows: DataFrame) -> DataFrame:
    """Rows of each extract up to its first short or empty page.

    ``rows`` has ``extract_id``, ``page_offset`` and ``page_size`` beside the served objects,
    and is read twice. An empty page serves no rows: it is where a full page has no successor.
    """
    pages = rows.groupBy("extract_id", "page_offset", "page_size").count()
    full = pages.where("count >= page_size")
    next_pages = full.select("extract_id", (F.col("page_offset") + F.col("page_size")).alias("page_offset"))
    first_pages = rows.select("extract_id", F.lit(0).cast("bigint").alias("page_offset")).distinct()
    ends = (next_pages.unionByName(first_pages)
            .join(full.select("extract_id", "page_offset"), ["extract_id", "page_offset"], "left_anti")
            .groupBy("extract_id").agg(F.min("page_offset").alias("end")))
    return rows.join(ends, "extract_id").where("page_offset <= end").select(rows.columns)


def pull_slices(spark: SparkSession, slices: list[dict], at_once: int = 8) -> DataFrame:
    """Fetch every slice once into the shared folder and return all served objects.

    Each slice gives ``extract_id``, ``release_id`` and the options of the data
    source. ``at_once`` slices are fetched side by side. A slice ends at its first short
    page. A slice that fails is logged and yields nothing; the others go on.
    """
    register(spark)
    folder = run_folder(spark, "pulled")
    schema = f"extract_id bigint, release_id string, page_size bigint, {SCHEMA}"

    def pull(number: int) -> str | None:
        slice_ = slices[number]
        options = {k: v for k, v in slice_.items() if k not in ("extract_id", "release_id")}
        rows = spark.read.format("paged_api").options(**options).load().select(
            F.lit(slice_["extract_id"]).cast("bigint").alias("extract_id"),
            F.lit(slice_["release_id"]).alias("release_id"),
            F.lit(int(options.get("page_size", PAGE_SIZE))).cast("bigint").alias("page_size"), "*")
        try:
            rows.write.parquet(f"{folder}/{number}")
        except (PySparkException, Py4JJavaError) as error:
            log.warning("slice %s could not be pulled: %s", slice_["extract_id"], error)
            return None
        return f"{folder}/{number}"

    with ThreadPoolExecutor(at_once) as pool:
        pulled = [path for path in pool.map(pull, range(len(slices))) if path]
    rows = spark.read.schema(schema).parquet(*pulled) if pulled else spark.createDataFrame([], schema)
    return until_end(rows).drop("page_size")
