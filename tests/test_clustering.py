"""The clustered table against a plain copy. Small rows are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from claimsflow.operators.clustering import (SLICE_FIELDS, files_per_slice, range_number, with_curve_position,
                                              write_clustered)
from claimsflow.plans.reports import materialized_clean


def test_slices_of_the_clean_table_read_few_files(spark, sf001, scratch_dir):
    clean = materialized_clean(spark, sf001)
    table = write_clustered(clean, f"{scratch_dir}/clustered", 64)
    assert table.schema == clean.schema
    assert table.exceptAll(clean).isEmpty() and clean.exceptAll(table).isEmpty()
    found = defaultdict(list)
    for row in files_per_slice(table).collect():
        found[row.field].append(row)
    for field in SLICE_FIELDS:
        assert sum(r.n_records for r in found[field]) == clean.count()
        large = [r.n_files_holding for r in found[field] if r.n_records >= 64]
        assert sum(large) / len(large) <= 32, field
    usual = max(found[SLICE_FIELDS[0]], key=lambda r: r.n_records).value
    same = F.col(SLICE_FIELDS[0]) == usual
    assert table.where(same).exceptAll(clean.where(same)).isEmpty()
    assert table.where(same).count() == clean.where(same).count()


def test_files_are_counted_and_hot_values_spread(spark, scratch_dir):
    draw = random.Random(3)
    names = [None, "", "a", "ab", "\u00e9t\u00e9", "same long beginning 1", "same long beginning 2"]
    rows = [("hot" if i % 3 else draw.choice(names), draw.choice(names), i) for i in range(900)] + [("hot", None, 1)] * 2
    df = spark.createDataFrame(rows, "a string, b string, n int")
    table = write_clustered(df, f"{scratch_dir}/small", 8, ("a", "b"))
    stored = table.select("_metadata.file_path", "a", "b", "n").collect()
    assert sorted(map(repr, [tuple(r)[1:] for r in stored])) == sorted(map(repr, rows))
    sizes = defaultdict(int)
    for r in stored:
        sizes[r.file_path] += 1
    assert len(sizes) == 8 and max(sizes.values()) < 300
    expected = {(f, v): (sum(r[f] == v for r in stored), len({r.file_path for r in stored if r[f] == v}))
                for f in ("a", "b") for v in {r[f] for r in stored}}
    got = {(r.field, r.value): (r.n_records, r.n_files_holding) for r in files_per_slice(table, ("a", "b")).collect()}
    assert got == expected


def test_empty_table(spark, scratch_dir):
    df = spark.createDataFrame([], "a string, b string")
    table = write_clustered(df, f"{scratch_dir}/empty", 4, ("a", "b"))
    assert table.count() == 0 and files_per_slice(table, ("a", "b")).count() == 0


def test_ranges_are_found_and_frequent_values_dealt(spark):
    cuts = [3, 5, 5, 5, 9]
    df = spark.range(12).select(F.col("id").alias("at"), F.explode(F.sequence(F.lit(-4), F.lit(4))).alias("spread"))
    got = defaultdict(set)
    for row in df.select("at", range_number(F.col("at"), F.col("spread"), cuts).alias("n")).collect():
        got[row["at"]].add(row["n"])
    assert got == {at: set(range(sum(c < at for c in cuts), sum(c <= at for c in cuts) + 1)) for at in range(12)}


def test_a_row_is_hashed_once_per_field(spark):
    df = spark.createDataFrame([(f"a{i % 7}", f"b{i % 5}") for i in range(50)], "a string, b string")
    placed = with_curve_position(df, ("a", "b"), "place")
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64(") == 2 and placed.select("a", "b").exceptAll(df).isEmpty()
