"""Removing passages that a corpus repeats, by words or by bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsflow.llm.bwt_columns import repeated_windows
from claimsflow.llm.fm_index import earlier_windows
from claimsflow.llm.repeats import Units, keyed, repeated_ranges
from claimsflow.llm.text_arrays import row_of, text_slices, utf8, word_spans


def _whole_characters(pieces: list[bytes]) -> list[bytes]:
    return [p.decode("utf-8", "ignore").encode() for p in pieces]


def _cut_rows(words: bool, whole_characters: bool):
    """What is left of each text without the unit ranges in ``ranges``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = utf8(batch["text"])
            if words:
                starts, ends, begins = word_spans(data, offsets)
            else:
                begins = offsets
            n = int(begins[-1])
            ranges = batch["ranges"].flatten()
            base = np.repeat(begins[:-1], batch["ranges"].value_lengths().fill_null(0).to_numpy())
            change = np.zeros(n + 1, np.int64)
            np.add.at(change, ranges.field(0).to_numpy() + base, 1)
            np.add.at(change, ranges.field(1).to_numpy() + base, -1)
            gone = np.cumsum(change)[:-1] > 0
            row = row_of(begins, n)
            fresh = gone.copy()
            fresh[1:] &= ~gone[:-1] | (row[1:] != row[:-1])
            kept_units = np.bincount(row[~gone], minlength=len(batch))
            if words:
                # Each kept word brings the byte after it, which becomes the joining space.
                size = (ends - starts + 1)[~gone]
                last = np.cumsum(size) - 1
                at = np.arange(size.sum()) + np.repeat(starts[~gone] - last - 1 + size, size)
                left = np.append(data, np.uint8(32))[at]
                left[last] = 32
                stop = np.append(0, last + 1)[np.append(0, np.cumsum(kept_units))]
                whole = left.tobytes()
                kept = [whole[a:max(a, b - 1)] for a, b in zip(stop[:-1].tolist(), stop[1:].tolist())]
            else:
                stop = np.append(0, np.cumsum(kept_units))
                whole = data[~gone].tobytes()
                kept = [whole[a:b] for a, b in zip(stop[:-1].tolist(), stop[1:].tolist())]
            if whole_characters:
                kept = _whole_characters(kept)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(np.diff(begins)), pa.array(np.diff(begins) - kept_units),
                 pa.array(np.bincount(row[fresh], minlength=len(batch))), pa.array(kept, pa.binary()),
                 batch["text"].is_null()],
                ["row", "n_units", "n_removed", "n_spans", "kept", "was_null"])
    return rows


def _without(docs: DataFrame, units: Units, find, keep_first: bool, largest_group: int,
             carried: list[str] | None = None) -> DataFrame:
    ranges = repeated_ranges(keyed(docs), units, find, keep_first, largest_group)
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key"), "text",
                        F.struct(*(carried or ["doc_id"])).alias("row"))
    kind = texts.schema["row"].dataType.simpleString()
    left = texts.join(ranges, "key", "left").select("row", "text", "ranges").mapInArrow(
        _cut_rows(units.words, carried is not None),
        f"row {kind}, n_units bigint, n_removed bigint, n_spans bigint, kept binary, was_null boolean")
    return left if carried else left.select("row.doc_id", "n_units", "n_removed", "n_spans", "kept")


def drop_repeated_words(docs: DataFrame, window: int = 20, largest_group: int = 20_000) -> DataFrame:
    """Remove words covered by a window of ``window`` words that also starts earlier.

    Words are runs of bytes other than space and tab to carriage return. The
    first place of a passage, by document id and position, stays. Windows are
    matched in FM-indexes of the shards that hold their anchors.

    Returns one row per document: ``doc_id``, ``n_units`` (words), ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the remaining words joined by single
    spaces. A null or blank text has no words. Rows that agree in id and text
    count as one document, and each gets its result.
    """
    units = Units(window, max(1, window * 3 // 10), True, 1 << 20)
    return _without(docs, units, earlier_windows, True, largest_group)


def drop_repeated_bytes(docs: DataFrame, window: int = 200, keep_first: bool = False,
                        largest_group: int = 20_000, carried: list[str] | None = None) -> DataFrame:
    """Remove bytes covered by a window of ``window`` bytes that also starts elsewhere.

    With ``keep_first`` the first place of a passage, by document id and
    position, stays; otherwise all of its places go. Windows are matched in the
    suffix order of the shards that hold their anchors.

    Returns one row per document: ``doc_id``, ``n_units`` (bytes), ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the remaining bytes, which may start
    or end inside a character. A null text is empty. Rows that agree in id and
    text count as one document, and each gets its result. With ``carried``, these
    columns come as a struct ``row`` instead of ``doc_id``, ``was_null`` tells null
    texts, and ``kept`` holds whole characters only.
    """
    units = Units(window, max(1, window // 2), False, 1 << 16)
    return _without(docs, units, partial(repeated_windows, keep_first=keep_first), keep_first, largest_group, carried)


def without_repeated_bytes(docs: DataFrame, window: int = 200, largest_group: int = 20_000) -> DataFrame:
    """The documents without passages that an earlier place holds too; all columns stay.

    As ``drop_repeated_bytes`` with ``keep_first``, with ``text`` shortened and
    characters that a cut would split left out. ``n_chars``, if present, follows.
    """
    others = [c for c in docs.columns if c != "text"]
    left = drop_repeated_bytes(docs, window, keep_first=True, largest_group=largest_group, carried=others)
    text = F.when(F.col("was_null"), None).otherwise(F.expr("cast(kept as string)"))
    out = left.select("row.*", text.alias("text"))
    if "n_chars" in others:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
