"""The paged API reader over recorded page files (no server needed).

All objects are made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from claimsflow.sources.paged_api import pull_slices, register


def write_pages(rows: int, size: int, extra: dict | None = None) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    objects = [{"Prscrbr_NPI": str(1000 + i), "Tot_Clms": i} for i in range(rows)]
    for start in range(0, rows + 1, size):
        chunk = objects[start:start + size]
        with open(os.path.join(folder, f"{start}.json"), "w", encoding="utf-8") as handle:
            handle.write(json.dumps(chunk))
    for name, text in (extra or {}).items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    return folder


def read(spark, folder, partitions=3, size=5):
    register(spark)
    return spark.read.format("paged_api").option("pages_dir", folder) \
        .option("page_size", size).option("partitions", partitions).load()


@pytest.mark.parametrize("rows,partitions", [(12, 3), (10, 2), (3, 8), (0, 2)])
def test_each_row_read_once(spark, rows, partitions):
    df = read(spark, write_pages(rows, 5), partitions)
    npis = sorted(r["fields"]["Prscrbr_NPI"] for r in df.collect())
    assert npis == sorted(str(1000 + i) for i in range(rows))


def test_numbers_keep_their_text(spark):
    folder = write_pages(0, 5, {"0.json": '[{"a": 40.0, "b": 27795, "c": "t\\tq", "d": null}]'})
    row = read(spark, folder).collect()[0]
    assert row["fields"] == {"a": "40.0", "b": "27795", "c": "t\tq", "d": None}


def test_truncated_page_fails(spark):
    folder = write_pages(10, 5, {"5.json": '[{"a": "x"'})
    with pytest.raises(Exception):
        read(spark, folder).collect()


def test_missing_page_in_the_middle_fails(spark):
    folder = write_pages(15, 5)
    os.remove(os.path.join(folder, "5.json"))
    with pytest.raises(Exception):
        read(spark, folder).collect()


def test_a_failed_slice_leaves_the_others(spark):
    slices = [{"extract_id": 1, "release_id": "a", "pages_dir": write_pages(7, 5), "page_size": 5},
              {"extract_id": 2, "release_id": "a", "pages_dir": write_pages(10, 5, {"5.json": "[{"}), "page_size": 5}]
    got = pull_slices(spark, slices)
    assert [tuple(r) for r in got.groupBy("extract_id", "release_id").count().collect()] == [(1, "a", 7)]
    assert pull_slices(spark, slices[1:]).count() == 0


@pytest.mark.parametrize("sizes,kept", [([2, 1, 2, 0], 3), ([2, 0, 2, 2, 1], 2), ([2, 2, 2, 1], 7), ([0, 2, 1], 0)])
def test_a_slice_ends_at_its_first_short_page(spark, sizes, kept):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for page, size in enumerate(sizes + [0] * 4):
        with open(os.path.join(folder, f"{2 * page}.json"), "w", encoding="utf-8") as handle:
            handle.write(json.dumps([{"a": f"{page}-{i}"} for i in range(size)]))
    slices = [{"extract_id": n, "release_id": "a", "pages_dir": folder, "page_size": 2, "partitions": n} for n in (1, 2, 3)]
    got = [(r.extract_id, r.fields["a"]) for r in pull_slices(spark, slices).collect()]
    served = [f"{page}-{i}" for page, size in enumerate(sizes) for i in range(size)]
    assert sorted(got) == [(n, a) for n in (1, 2, 3) for a in served[:kept]]
