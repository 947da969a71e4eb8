"""Documents whose word n-gram sets are alike, by a prefix-tree join.

All n-grams have one global order. Two sets that are similar enough share an
n-gram among their first few, so only documents that meet there can link. A
bitmap per document, in which each n-gram flips one bit, bounds how much two
sets differ and rules out most of the rest without reading texts. The clusters
that remain store their sets in a prefix tree; a probe walks it once, shares the
overlap of common beginnings, and leaves a subtree as soon as the missing
n-grams exceed what the longest set below may lack.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsflow.llm.groups import connected_components, likely_among, paired_blocks
from claimsflow.llm.repeats import keyed
from claimsflow.llm.scratch import Scratch
from claimsflow.llm.text_arrays import mixed, prefix_sums, row_of, span_hash, text_slices, utf8, word_hashes, word_spans

LAST = np.uint64(1 << 63)


def shingle_sets(column: pa.Array, size: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text in global order, end to end, and where rows begin.

    A-Z count as a-z. A text with fewer than ``size`` words has one n-gram, all
    its words; a text without words has none. N-grams in ``common`` come last.
    """
    data, offsets = utf8(column)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, begins = word_spans(data, offsets)
    sums = prefix_sums(word_hashes(data, starts, ends))
    count = np.diff(begins)
    first = np.flatnonzero(np.arange(len(starts)) + size <= begins[1:][row_of(begins, len(starts))])
    short = np.flatnonzero((count > 0) & (count < size))
    row = np.concatenate((row_of(begins, len(starts))[first], short))
    grams = np.concatenate((span_hash(sums, first, first + size), span_hash(sums, begins[short], begins[short + 1])))
    grams >>= np.uint64(1)
    if len(common):
        grams[np.isin(grams, common)] |= LAST
    order = np.lexsort((grams, row))
    row, grams = row[order], grams[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def _common_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=2 << 20):
            grams, _ = shingle_sets(batch["text"], size, np.zeros(0, np.uint64))
            gram, n = np.unique(grams, return_counts=True)
            often = n >= max(4, len(batch) // 500)
            yield pa.RecordBatch.from_arrays([pa.array(gram[often].view(np.int64)), pa.array(n[often])], ["gram", "n"])
    return rows


def _set_rows(size: int, share: tuple[int, int], common: np.ndarray):
    """Per text: number of n-grams, fingerprint of the set, bitmap, and the n-grams to meet at."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grams, begins = shingle_sets(batch["text"], size, common)
            n, row = np.diff(begins), row_of(begins, len(grams))
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(grams))))
            print_ = mixed(total[begins[1:]] - total[begins[:-1]] + n.astype(np.uint64))
            # As many bits as n-grams, rounded up to a power of two, so that long texts stay apart.
            width = 1 << np.maximum(9, np.ceil(np.log2(np.maximum(n, 1)))).astype(np.int64)
            base = np.concatenate(([0], np.cumsum(width)))
            place = base[row] + (mixed(grams) & (width[row] - 1).astype(np.uint64)).astype(np.int64)
            bitmap = np.packbits((np.bincount(place, minlength=base[-1]) & 1).astype(bool)).tobytes()
            # A set at least this similar shares one of the first n - ceil(share * n) + 1 n-grams.
            first = np.where(n > 0, n + (-share[0] * n // share[1]) + 1, 0)
            at = np.flatnonzero(np.arange(len(grams)) - begins[row] < first[row])
            offsets = np.concatenate(([0], np.cumsum(first))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(n), pa.array(print_.view(np.int64)),
                 pa.array([bitmap[a:b] for a, b in zip((base[:-1] // 8).tolist(), (base[1:] // 8).tolist())], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams[at].view(np.int64)))],
                ["key", "n", "set_id", "bitmap", "meets"])
    return rows


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that suffice to connect what all pairs connect."""
    up: dict[int, int] = {}
    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        p, q = x, y
        while up.get(p, p) != p:
            up[p] = p = up.get(up[p], up[p])
        while up.get(q, q) != q:
            up[q] = q = up.get(up[q], up[q])
        if p != q:
            up[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def _group_tables(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from rows sorted by ``names``, and where the groups begin."""
    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for name in names:
            values = table[name].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        begins = starts(table)
        if len(begins) > 1:
            yield table.slice(0, begins[-1]).combine_chunks(), begins
            held = table.slice(begins[-1]).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        if len(table):
            yield table, np.append(starts(table), len(table))


def _differing_bits(words: np.ndarray, offsets: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Differing bits of bitmap pairs; the longer bitmap is folded to the length of the other."""
    out = np.zeros(len(x), np.int64)
    width = np.diff(offsets)
    shorter = np.minimum(width[x], width[y])
    for size in np.unique(shorter):
        for at in np.array_split(pairs := np.flatnonzero(shorter == size), 1 + len(pairs) * size // (1 << 20)):
            total = np.zeros((len(at), size), np.uint64)
            for side in (x[at], y[at]):
                for fold in range(int((width[side].max(initial=0)) // size)):
                    has = np.flatnonzero(width[side] > fold * size)
                    total[has] ^= words[offsets[side[has], None] + fold * size + np.arange(size)]
            out[at] = np.bitwise_count(total).sum(axis=1, dtype=np.int64)
    return out


def _candidate_rows(share: tuple[int, int]):
    """Connected sets of a group that their sizes and bitmaps allow to be similar."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in _group_tables(batches, ["meet", "low", "high"]):
            ids, n = table["set_id"].to_numpy(), table["n"].to_numpy()
            block, across = table["block"].to_numpy(), table["low"].to_numpy() != table["high"].to_numpy()
            data, offsets = utf8(table["bitmap"].combine_chunks())
            words, offsets = np.frombuffer(data.tobytes(), np.uint64), offsets // 8
            end = np.repeat(begins[1:], np.diff(begins))
            found_a, found_b = [], []
            at, step = np.arange(len(table)), 1
            while len(at := at[at + step < end[at]]):
                other = at + step
                small, large = np.minimum(n[at], n[other]), np.maximum(n[at], n[other])
                near = (small * share[1] >= large * share[0]) & (~across[at] | (block[at] != block[other]))
                x, y = at[near], other[near]
                differ = _differing_bits(words, offsets, x, y)
                # |x or y| - |x and y| <= (1 - share) / (1 + share) * (|x| + |y|)
                near = differ * (share[1] + share[0]) <= (share[1] - share[0]) * (n[x] + n[y])
                found_a.append(ids[x[near]])
                found_b.append(ids[y[near]])
                step += 1
            if found_a:
                pairs = _forest(np.concatenate(found_a), np.concatenate(found_b))
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])
    return rows


class PrefixTree:
    """Sets in global order; a node holds the run of n-grams up to the next branch."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
        self.nodes: list[tuple[np.ndarray, list[int], list[int], int, int]] = []
        self.root = self._build(0, len(sets), 0)

    def _build(self, low: int, high: int, depth: int) -> int:
        """Nodes for sets low..high of the order, which agree before ``depth``."""
        todo, made = [(low, high, depth, -1)], -1
        while todo:
            low, high, depth, parent = todo.pop()
            first, last = self.sets[self.order[low]], self.sets[self.order[high - 1]]
            size = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:size] != last[depth:size])
            end = depth + int(differ[0]) if len(differ) else size
            ended = [i for i in range(low, high) if len(self.sets[self.order[i]]) == end]
            longest = max(len(self.sets[self.order[i]]) for i in range(low, high))
            node = len(self.nodes)
            self.nodes.append((first[depth:end], [], [self.order[i] for i in ended], end, longest))
            if parent >= 0:
                self.nodes[parent][1].append(node)
            rest = [i for i in range(low, high) if len(self.sets[self.order[i]]) > end]
            for _, part in groupby(rest, key=lambda i: self.sets[self.order[i]][end]):
                part = list(part)
                todo.append((part[0], part[-1] + 1, end, node))
        return 0

    def similar(self, probe: int, member: np.ndarray, share: tuple[int, int]) -> list[int]:
        """Sets whose Jaccard similarity with set ``probe`` is at least share[0] / share[1].

        ``member`` is a scratch array over the dense n-gram numbers, all False.
        """
        own = self.sets[probe]
        member[own] = True
        found, todo, n = [], [(self.root, 0)], len(own)
        while todo:
            node, overlap = todo.pop()
            run, children, ended, depth, longest = self.nodes[node]
            overlap += int(np.count_nonzero(member[run]))
            # A set of m n-grams may lack m - need, where need = share / (1 + share) * (n + m).
            if (depth - overlap) * (share[0] + share[1]) > share[1] * longest - share[0] * n:
                continue
            if share[1] * overlap >= share[0] * (n + depth - overlap):
                found += ended
            todo += [(child, overlap) for child in children]
        member[own] = False
        return found


def _joined_rows(size: int, share: tuple[int, int]):
    """Links that connect the similar sets of each cluster, from its prefix tree."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in _group_tables(batches, ["cluster", "low", "high"]):
            a, b = [], []
            for low, high in zip(begins[:-1].tolist(), begins[1:].tolist()):
                ids = table["set_id"][low:high].to_pylist()
                grams, at = shingle_sets(table["text"][low:high].combine_chunks(), size, np.zeros(0, np.uint64))
                names, dense = np.unique(grams, return_inverse=True)
                tree = PrefixTree([dense[i:j] for i, j in zip(at[:-1], at[1:])])
                member = np.zeros(len(names), bool)
                label = np.arange(len(ids))
                for i in range(len(ids)):
                    if (label == label[0]).all():
                        break
                    for j in tree.similar(i, member, share):
                        if label[i] != label[j]:
                            label[label == label[j]] = label[i]
                            a.append(ids[i])
                            b.append(ids[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return rows


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, block_rows: int = 2000,
                      block_texts: int = 500) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    N-grams are ``size`` neighbouring words, split at white space, A-Z in lower
    case. Returns one row per input row: ``key`` (document id and text hash),
    ``n_shingles`` and ``component``, the smallest key that links reach. A null or
    blank text has no n-grams and links with nothing; a text with fewer than
    ``size`` words has one, all its words. Rows that agree in id and text count
    as one document.
    """
    scratch = Scratch(docs.sparkSession, "shingles")
    share = (percent, 100)
    texts = keyed(docs)
    key = texts.schema["key"].dataType.simpleString()
    # N-grams found in over a thousandth of all documents go last, so that few documents meet at them.
    # The count is a heuristic: it leaves out slices in which only a few texts hold the n-gram, so evenly
    # spread ones can be missed. That costs comparisons, never a link.
    seen = texts.mapInArrow(_common_rows(size), "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    least = max(8, docs.count() // 1000)
    common = np.sort(seen.where(F.col("n") >= least).select("gram").toPandas()["gram"].to_numpy(np.int64).view(np.uint64))
    sets = scratch.write(texts.mapInArrow(
        _set_rows(size, share, common), f"key {key}, n bigint, set_id bigint, bitmap binary, meets array<bigint>"))
    sizes = scratch.write(sets.select("key", "n", "set_id"))
    meets = sets.select(F.explode("meets").alias("meet"), "set_id", "n")
    shared = (meets.groupBy("meet").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"))
              .where("least != most").select("meet"))
    # Written by itself, so that its shuffle is gone before the join makes one of the same size.
    shared = scratch.write(shared)
    scratch.drop()
    met = scratch.write(meets.join(shared, "meet").distinct())
    # Many n-grams are shared by the very same sets; one of them is enough.
    once = (met.groupBy("meet").agg(F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("who"),
                                    F.count("*").alias("count"))
            .groupBy("who", "count").agg(F.min("meet").alias("meet")).select("meet"))
    # Where even the next smaller and larger set of a group differ too much in size, a set has no partner.
    by_size = Window.partitionBy("meet").orderBy("n", "set_id")
    smaller, larger = F.lag("n").over(by_size), F.lead("n").over(by_size)
    fits = (smaller * share[1] >= F.col("n") * share[0]) | (F.col("n") * share[1] >= larger * share[0])
    groups = scratch.write(met.join(once, "meet").withColumn("fits", fits).where("fits").drop("fits"))
    scratch.drop(shared, met)
    one = sets.where("n > 0").groupBy("set_id").agg(F.min("key").alias("key"), F.first("bitmap").alias("bitmap"))
    one = scratch.write(one.join(groups.select("set_id").distinct(), "set_id"))
    scratch.drop(sets)
    # Bitmaps are many times wider than the rest of a row, so they join after the tasks are dealt.
    order = ["meet", "low", "high"]
    tasks = paired_blocks(groups, ["meet"], "set_id", block_rows).join(one.select("set_id", "bitmap"), "set_id")
    candidates = scratch.write(tasks.repartition(*order).sortWithinPartitions(*order)
                               .select(*order, "block", "set_id", "n", "bitmap")
                               .mapInArrow(_candidate_rows(share), "a bigint, b bigint"))
    scratch.drop(groups)
    clusters = connected_components(candidates, scratch).select(
        F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    members = scratch.write(clusters.join(one.select("set_id", "key"), "set_id"))
    # Few texts are in a cluster, so most are left out before the join shuffles them. Repeated rows go after it.
    members = scratch.write(likely_among(texts, members, "key").join(members, "key").dropDuplicates(["set_id"]))
    scratch.drop(candidates, one)
    order = ["cluster", "low", "high"]
    links = (paired_blocks(members.select("cluster", "set_id", "text"), ["cluster"], "set_id", block_texts)
             .repartition(*order).sortWithinPartitions(*order)
             .select(*order, "set_id", "text").mapInArrow(_joined_rows(size, share), "a bigint, b bigint"))
    linked = connected_components(links, scratch)
    scratch.drop(members)
    groups = (sizes.where("n > 0").select("key", "set_id")
              .join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("key", "set_id", F.coalesce("component", "set_id").alias("root")))
    smallest = groups.groupBy("root").agg(F.min("key").alias("component"))
    own = groups.join(smallest, "root").groupBy("key").agg(F.first("component").alias("component"))
    return (sizes.select("key", F.col("n").alias("n_shingles")).join(own, "key", "left")
            .withColumn("component", F.coalesce("component", "key")))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest key of their group; all columns stay.

    Of rows that agree in id and text, one stays.
    """
    scratch = Scratch(docs.sparkSession, "groups")
    found = similar_documents(docs, size, percent).groupBy("key").agg(
        F.first("component").alias("component"), F.count("*").alias("rows"))
    odd = scratch.write(found.where("component != key or rows > 1").select(
        "key", (F.col("component") == F.col("key")).alias("first")))
    rows = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("version")))
    single = rows.join(odd.withColumnRenamed("key", "_key"), "_key", "left_anti")
    repeated = rows.join(odd.where("first").select(F.col("key").alias("_key")), "_key").dropDuplicates(["_key"])
    return single.unionByName(repeated).select(docs.columns)
