"""Finding benchmark items inside documents.

Each place where a text shares a word n-gram with an item proposes the window,
as long as the item, that lines the two up; a text that shares none cannot
resemble any item. Every window gets a 64-bit SimHash. Two fingerprints within
the search radius agree in at least one of radius + 1 bit blocks, so looking up
each block finds all of them, and the exact similarity of the n-gram counts
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsflow.llm.text_arrays import mixed, prefix_sums, row_of, span_hash, text_slices, utf8, word_hashes, word_spans

BITS = np.arange(64, dtype=np.uint64)


class Items(NamedTuple):
    """N-grams of all items, their fingerprints, and tables from block values to items."""

    ids: list[int]
    size: int
    grams: np.ndarray        # sorted distinct n-grams of all items
    places: np.ndarray       # (n-gram number, item, offset), sorted
    words: np.ndarray        # words of each item
    counted: list[tuple[np.ndarray, np.ndarray]]
    prints: np.ndarray
    radius: int
    blocks: list[tuple[int, int, dict[int, np.ndarray]]]


def word_grams(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` lower-cased words from each word on, and where rows begin."""
    data, offsets = utf8(pc.utf8_lower(column))
    starts, ends, begins = word_spans(data, offsets)
    sums = prefix_sums(word_hashes(data, starts, ends))
    at = np.arange(len(starts))
    return span_hash(sums, at, np.minimum(at + size, len(starts))), begins


def simhash(grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One fingerprint per run of n-grams: each bit is the majority of the hashes' bits."""
    signs = ((mixed(grams)[:, None] >> BITS) & np.uint64(1)).astype(np.int32) * 2 - 1
    votes = np.add.reduceat(signs, begins, axis=0) if len(begins) else np.zeros((0, 64))
    return ((votes > 0).astype(np.uint64) << BITS).sum(axis=1, dtype=np.uint64)


def index_items(ids: list[int], texts: list[str], size: int, radius: int) -> Items:
    """Index the items that have at least ``size`` words."""
    grams, begins = word_grams(pa.array(texts, pa.string()), size)
    long = [i for i in range(len(ids)) if begins[i + 1] - begins[i] >= size]
    parts = [grams[begins[i]:begins[i + 1] - size + 1] for i in long]
    whole = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    names, number = np.unique(whole, return_inverse=True)
    sizes = [len(p) for p in parts]
    begin = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    places = np.stack((number, np.repeat(np.arange(len(parts)), sizes), np.arange(len(whole)) - np.repeat(begin[:-1], sizes)), 1)
    prints = simhash(whole, begin[:-1])
    edges = np.linspace(0, 64, radius + 2).astype(int)
    blocks = []
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        value = (prints >> np.uint64(low)) & np.uint64((1 << high - low) - 1)
        blocks.append((low, high - low, {int(v): np.flatnonzero(value == v) for v in np.unique(value)}))
    return Items([ids[i] for i in long], size, names, places[np.argsort(number, kind="stable")],
                 np.array(sizes, np.int64) + size - 1, [np.unique(p, return_counts=True) for p in parts],
                 prints, radius, blocks)


def near_items(prints: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """All (fingerprint, item) pairs within the radius, by exact lookups of each block."""
    pairs = []
    for low, width, table in items.blocks:
        value = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
        for v, found in table.items():
            at = np.flatnonzero(value == v)
            near = np.bitwise_count(prints[at][:, None] ^ items.prints[found]) <= items.radius
            row, column = np.nonzero(near)
            pairs.append(at[row] * len(items.ids) + found[column])
    code = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
    return code // max(1, len(items.ids)), code % max(1, len(items.ids))


def leaks(column: pa.Array, items: Items, similarity: float) -> list[tuple[int, int, float, int, int]]:
    """(row, item, similarity, first word, words) of the best window of each item in each text."""
    grams, begins = word_grams(column, items.size)
    row = row_of(begins, len(grams))
    if not len(items.grams) or not len(grams):
        return []
    number = np.minimum(np.searchsorted(items.grams, grams), len(items.grams) - 1)
    hit = np.flatnonzero((items.grams[number] == grams) & (np.arange(len(grams)) + items.size <= begins[row + 1]))
    low = np.searchsorted(items.places[:, 0], number[hit], "left")
    count = np.searchsorted(items.places[:, 0], number[hit], "right") - low
    place = items.places[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    hit, words = np.repeat(hit, count), items.words[place[:, 1]]
    first, last = begins[row[hit]], begins[row[hit] + 1]
    start = np.maximum(first, np.minimum(hit - place[:, 2], last - words))
    windows = np.unique(np.stack((start, np.minimum(start + words, last)), 1), axis=0)
    windows = windows[windows[:, 1] - windows[:, 0] >= items.size]
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for begin in range(0, len(windows), 2000):
        part = windows[begin:begin + 2000]
        sizes = part[:, 1] - part[:, 0] - items.size + 1
        starts = np.cumsum(sizes) - sizes
        inside = grams[np.repeat(part[:, 0] - starts, sizes) + np.arange(sizes.sum())]
        for w, item in zip(*near_items(simhash(inside, starts), items)):
            mine, n = np.unique(inside[starts[w]:starts[w] + sizes[w]], return_counts=True)
            theirs, m = items.counted[item]
            _, i, j = np.intersect1d(mine, theirs, assume_unique=True, return_indices=True)
            both = int(np.minimum(n[i], m[j]).sum())
            alike = both / (int(n.sum()) + int(m.sum()) - both)
            at = (int(row[part[w, 0]]), int(item))
            if alike >= similarity and (alike, -int(part[w, 0])) > (best.get(at, (0.0, 0, 0))[0], -best.get(at, (0.0, 0, 0))[1]):
                best[at] = (alike, int(part[w, 0]), int(part[w, 1] - part[w, 0]))
    return [(r, i, a, s - int(begins[r]), n) for (r, i), (a, s, n) in sorted(best.items())]


def _item_parts(benchmark: DataFrame, size: int, radius: int, part_bytes: int) -> Iterator[Items]:
    """The benchmark in parts of bounded size, so that tasks never hold more than one."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // part_bytes) or 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        yield index_items([r["item_id"] for r in rows], [r["text"] for r in rows], size, radius)


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, similarity: float = 0.8,
               radius: int = 20, part_bytes: int = 8 << 20) -> DataFrame:
    """Documents that hold a benchmark item, with the place that resembles it most.

    Similarity is the weighted Jaccard similarity of the counts of ``size``-word
    n-grams, in a window as long as the item. Returns ``doc_id``, ``item_id``,
    ``similarity``, ``start`` and ``n_words`` (in words), one row per document row
    and item. Null texts, and items with fewer than ``size`` words, match nothing.
    """
    rows = docs.select("doc_id", "text").where("text is not null")
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = None
    for items in _item_parts(benchmark, size, radius, part_bytes):
        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                hits = leaks(batch["text"], items, similarity)
                columns = list(zip(*hits)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(columns[0], pa.int64())),
                     pa.array([items.ids[i] for i in columns[1]], pa.int64()), pa.array(columns[2], pa.float64()),
                     pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())],
                    ["doc_id", "item_id", "similarity", "start", "n_words"])
        part = rows.mapInArrow(search, f"doc_id {kind}, item_id bigint, similarity double, start bigint, n_words bigint")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, similarity: float = 0.8,
               radius: int = 20, part_bytes: int = 8 << 20) -> DataFrame:
    """The documents without those in which ``find_leaks`` finds an item; all columns stay."""
    for items in _item_parts(benchmark, size, radius, part_bytes):
        def clean(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                kept = np.ones(len(batch), bool)
                kept[[hit[0] for hit in leaks(batch["text"], items, similarity)]] = False
                yield batch.filter(pa.array(kept))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs
