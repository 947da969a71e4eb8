"""Finding text windows that occur more than once in a corpus.

A window is a fixed number of neighbouring units (words or bytes) of one
document. Its anchor is the smallest hash among its n-grams, so equal windows
have equal anchors wherever they lie, and only windows with the same anchor need
comparing. Runs of neighbouring windows with one anchor travel together as a
segment. Anchors seen once are dropped before any text moves, equal segments are
merged before the shuffle, and shards of whole anchor groups are compared by an
index that the caller supplies.

Rows that agree in document id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsflow.llm.scratch import Scratch
from claimsflow.llm.text_arrays import (mixed, prefix_sums, row_of, sliding, span_hash, text_slices, utf8,
                                        word_hashes, word_spans)


class Units(NamedTuple):
    """What a window counts: its length, the n-gram length of anchors, words or bytes, and shard size."""

    window: int
    gram: int
    words: bool
    shard_bytes: int


def keyed(docs: DataFrame) -> DataFrame:
    """The text of each document under a key that survives retries: id and text hash."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key"), "text")


def _hashed(batch: pa.RecordBatch, units: Units) -> tuple[np.ndarray, ...]:
    """Unit hashes, the unit index of each row, and first and last byte of each unit."""
    data, offsets = utf8(batch["text"])
    if not units.words:
        at = np.arange(len(data))
        return data, offsets, at, at + 1, data
    starts, ends, begins = word_spans(data, offsets)
    return word_hashes(data, starts, ends), begins, starts, ends, data


def _grams(values: np.ndarray, units: Units) -> np.ndarray:
    at = np.arange(max(0, len(values) - units.gram + 1))
    return span_hash(prefix_sums(values), at, at + units.gram)


def _anchors(values: np.ndarray, begins: np.ndarray, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each n-gram, anchor of each window, and whether the window lies in one row."""
    grams = _grams(values, units)
    anchors = sliding(np.minimum, grams, units.window - units.gram + 1)
    inside = np.zeros(len(values) + 1, np.int8)
    long = np.flatnonzero(np.diff(begins) >= units.window)
    inside[begins[long]] = 1
    inside[begins[long + 1] - units.window + 1] -= 1
    return grams, anchors, np.cumsum(inside, dtype=np.int8)[:len(anchors)] > 0


def _anchor_rows(units: Units) -> Callable:
    """Each document's distinct anchors, with the number of places that carry each."""
    span = units.window - units.gram + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values, begins, *_ = _hashed(batch, units)
            grams, anchors, inside = _anchors(values, begins, units)
            if not inside.any():
                continue
            # A gram is an anchor if it is the smallest of some window that holds it.
            reach = np.concatenate((np.zeros(span - 1, np.uint64), np.where(inside, anchors, 0),
                                    np.zeros(span - 1, np.uint64)))
            at = np.flatnonzero(sliding(np.maximum, reach, span) == grams)
            row = row_of(begins, len(values))[at]
            order = np.lexsort((grams[at], row))
            row, found = row[order], grams[at][order]
            new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (found[1:] != found[:-1]))))
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(row[new])), pa.array(found[new].view(np.int64)),
                 pa.array(np.diff(np.append(new, len(row))).astype(np.int32))], ["key", "anchor", "places"])
    return rows


def _segment_rows(units: Units) -> Callable:
    """Runs of neighbouring windows that share one of the wanted anchors, with their text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values, begins, first, last, data = _hashed(batch, units)
            _, anchors, inside = _anchors(values, begins, units)
            at = np.flatnonzero(inside)
            row = row_of(begins, len(values))[at]
            new = np.ones(len(at), bool)
            new[1:] = (anchors[at[1:]] != anchors[at[:-1]]) | (row[1:] != row[:-1])
            place = np.arange(len(at))
            place -= np.maximum.accumulate(np.where(new, place, 0))
            start = np.flatnonzero(place % units.window == 0)
            n = np.diff(np.append(start, len(at)))
            wanted = np.isin(anchors[at[start]], batch["anchors"].flatten().to_numpy().view(np.uint64))
            start, n = start[wanted], n[wanted]
            begin = at[start]
            low, high = first[begin], last[begin + n + units.window - 2]
            text = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(row[start])), pa.array(anchors[begin].view(np.int64)),
                 pa.array(begin - begins[row[start]]), pa.array(n.astype(np.int32)),
                 pa.array([text[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())],
                ["key", "anchor", "start", "n", "content"])
    return rows


def _single_windows(units: Units) -> Callable:
    """Segments cut into their windows, each under the hash of all its units."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            values, begins, *_ = _hashed(batch, units)
            sums = prefix_sums(values)
            at = np.flatnonzero(_anchors(values, begins, units)[2])
            row = row_of(begins, len(values))[at]
            own = span_hash(sums, at, at + units.window)
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(row)), pa.array(own.view(np.int64)),
                 pa.array(batch["start"].to_numpy()[row] + at - begins[row]), pa.array(np.ones(len(at), np.int32)),
                 pa.array(own.view(np.int64))], ["key", "anchor", "start", "n", "digest"])
    return rows


def _compared(find: Callable, units: Units) -> Callable:
    """Runs ``find`` on shards of whole anchor groups, read in order."""
    def compare(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        values, begins, *_ = _hashed(batch, units)
        # A segment that is alone with its anchor, and holds it once, has no partner.
        anchor = batch["anchor"].to_numpy().view(np.uint64)
        alone = np.ones(len(batch), bool)
        alone[1:] &= anchor[1:] != anchor[:-1]
        alone[:-1] &= anchor[1:] != anchor[:-1]
        row = row_of(begins, len(values))
        grams = _grams(values, units)
        once = np.bincount(row[:len(grams)][grams == anchor[row[:len(grams)]]], minlength=len(batch)) < 2
        joins = ~(alone & once)
        repeated = np.zeros(len(values), bool)
        if joins.any():
            picked = joins[row]
            repeated[picked] = find(values[picked], np.concatenate(([0], np.cumsum(np.diff(begins)[joins]))),
                                    units.window)
        edge = np.diff(np.concatenate(([0], repeated.astype(np.int8), [0])))
        # A repeated window never reaches into the next segment, so runs stay within rows.
        low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        runs = pa.StructArray.from_arrays([pa.array((low - begins[row[low]]).astype(np.int32)),
                                           pa.array((high - begins[row[low]]).astype(np.int32))], ["low", "high"])
        offsets = np.searchsorted(row[low], np.arange(len(batch) + 1)).astype(np.int32)
        return pa.RecordBatch.from_arrays([batch["anchor"], batch["digest"], batch["first"], batch["copies"],
                                           pa.ListArray.from_arrays(pa.array(offsets), runs)],
                                          ["anchor", "digest", "first", "copies", "runs"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in text_slices(batches, max_bytes=units.shard_bytes // 4):
            if size >= units.shard_bytes:
                anchor = batch["anchor"].to_numpy()
                cut = int(np.searchsorted(anchor, held[-1]["anchor"][-1].as_py(), "right"))
                if cut < len(batch):
                    yield compare([*held, batch.slice(0, cut)])
                    held, size, batch = [], 0, batch.slice(cut)
            held.append(batch)
            size += batch["text"].nbytes
        if held:
            yield compare(held)
    return rows


def repeated_ranges(docs: DataFrame, units: Units, find: Callable, keep_first: bool,
                    largest_group: int) -> DataFrame:
    """Per document key, the unit ranges [low, high) that repeated windows cover.

    ``docs`` comes from ``keyed``. ``find(values, begins, window)`` gets the unit
    hashes of a shard and says for each unit whether the window that starts there
    is repeated: at an earlier place of the shard if ``keep_first``, else anywhere.
    With ``keep_first``, the window with the smallest (document id, start) stays.

    An anchor with more than ``largest_group`` different segments, such as one
    inside a line that a third of all documents share, is split: its windows are
    grouped by their whole content instead.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeats")
    key = docs.schema["key"].dataType.simpleString()
    anchors = scratch.write(docs.mapInArrow(_anchor_rows(units), f"key {key}, anchor bigint, places int"))
    shared = anchors.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1").select("anchor")
    wanted = anchors.join(shared, "anchor").groupBy("key").agg(F.collect_list("anchor").alias("anchors"))
    wanted = scratch.write(wanted)
    scratch.drop(anchors)
    segments = scratch.write(
        docs.join(wanted, "key")
        .mapInArrow(_segment_rows(units), f"key {key}, anchor bigint, start bigint, n int, content binary")
        .withColumn("digest", F.xxhash64("content")))
    scratch.drop(wanted)
    place = F.struct("key", "start")
    merged = (segments.groupBy("anchor", "digest")
              .agg(F.min(place).alias("first"), F.count("*").alias("copies"), F.first("content").alias("text")))
    merged = scratch.write(merged)
    large = merged.groupBy("anchor").count().where(F.col("count") > largest_group).select("anchor")
    places = scratch.write(segments.select("key", "anchor", "start", "n", "digest"))
    runs = "array<struct<low:int,high:int>>"
    first = merged.schema["first"].dataType.simpleString()
    if large.isEmpty():
        normal = merged
    else:
        large = scratch.write(large)
        single = segments.withColumnRenamed("content", "text").join(large, "anchor").select("key", "start", "text") \
            .mapInArrow(_single_windows(units), f"key {key}, anchor bigint, start bigint, n int, digest bigint")
        single = scratch.write(single)
        places = places.join(large, "anchor", "left_anti").unionByName(single)
        normal = merged.join(large, "anchor", "left_anti")
    scratch.drop(segments)
    verdicts = (normal.repartition("anchor").sortWithinPartitions("anchor", "first")
                .mapInArrow(_compared(find, units),
                            f"anchor bigint, digest bigint, first {first}, copies bigint, runs {runs}"))
    if normal is not merged:
        verdicts = verdicts.unionByName(
            single.groupBy("anchor", "digest").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
            .withColumn("runs", F.expr(f"cast(array() as {runs})")))
    verdicts = scratch.write(verdicts)
    scratch.drop(merged)
    whole = F.array(F.struct(F.lit(0).alias("low"), F.col("n").alias("high")))
    others = (place != F.col("first")) if keep_first else F.col("copies") > 1
    return (places.join(verdicts, ["anchor", "digest"])
              .select("key", "start", F.explode(F.when(others, whole).otherwise(F.col("runs"))).alias("run"))
              .groupBy("key").agg(F.collect_list(F.struct(
                  (F.col("start") + F.col("run.low")).alias("low"),
                  (F.col("start") + F.col("run.high") + units.window - 1).alias("high"))).alias("ranges")))
