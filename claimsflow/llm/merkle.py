"""A Merkle manifest: one digest that vouches for a whole dataset, and a proof for each row.

Every group of rows is a tree of its own; the groups' roots are the leaves of one more
tree. Leaves are numbered in order and dealt out in aligned blocks of ``FAN ** LEVELS``.
A builder appends the nodes over its block to a log as they complete, children before
parents. The sizes of full subtrees give the place of any node in that log, so siblings
are found without searching. Blocks' roots are the leaves of the next round, until each
tree has one block; proofs are then read from the top down.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsflow.llm.scratch import Scratch

FAN = 16
LEVELS = 3
PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as UTF-8 byte count, colon and text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def node_digest(children: str) -> str:
    """Digest of a node from its children's digests, joined as text."""
    return sha256(children.encode()).hexdigest()


def place(level: int, node, leaves: int):
    """Place in completion order of a level's ``node`` (or array of nodes) over ``leaves`` leaves.

    Up to its own level, all nodes over the leaves seen so far are complete; above it,
    only the full subtrees that end before this node begins.
    """
    begin = node * FAN ** level
    seen = np.minimum(begin + FAN ** level, leaves)
    done = sum(-(-seen // FAN ** i) for i in range(level + 1))
    above = level + 1
    while FAN ** above <= leaves:
        done = done + begin // FAN ** above
        above += 1
    return done - 1


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while FAN ** levels < leaves:
        levels += 1
    return levels


def build_log(leaves: list[str], levels: int) -> list[str]:
    """The leaves and the nodes on ``levels`` levels above them, in the order in which they complete."""
    log = []
    for seen, leaf in enumerate(leaves, 1):
        log.append(leaf)
        for level in range(1, levels + 1):
            if seen % FAN ** level and seen < len(leaves):
                break
            node = (seen - 1) // FAN ** level
            children = range(node * FAN, (seen - 1) // FAN ** (level - 1) + 1)
            log.append(node_digest("".join(log[place(level - 1, c, len(leaves))] for c in children)))
    return log


def _siblings(log: list[str], level: int, leaves: int) -> tuple[list[str], list[str]]:
    """For each node of a level, the digests to its left and right under the same parent."""
    count = -(-leaves // FAN ** level)
    nodes = [log[p] for p in place(level, np.arange(count), leaves)]
    runs = [nodes[i:i + FAN] for i in range(0, count, FAN)]
    return (["".join(run[:i]) for run in runs for i in range(len(run))],
            ["".join(run[i + 1:]) for run in runs for i in range(len(run))])


def _builder(block_leaves: int, levels: int):
    """One row per block: its log and its leaves' keys."""
    def build(key: tuple, task: pa.Table) -> pa.Table:
        task = task.sort_by("i")
        total = task["n"][0].as_py()
        log = build_log(task["digest"].to_pylist(), height(total) if total <= block_leaves else levels)
        keys = task["key"].combine_chunks()
        return pa.table({"tree": pa.array([key[0].as_py()], pa.string()), "block": [key[1].as_py()], "n": [total],
                         "log": [log], "root": [log[-1]],
                         "keys": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)})
    return build


def _reader(block_leaves: int):
    """One row per leaf of each block, with the siblings on its way up."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                log, path = row["log"][0].as_py(), row["path"][0].as_py()
                keys = row["keys"].flatten()
                count, first = len(keys), row["block"][0].as_py() * block_leaves
                leaves, steps = np.arange(count), []
                level = 0
                while count > FAN ** level or (row["n"][0].as_py() > block_leaves and FAN ** level < block_leaves):
                    steps.append([pa.array(side).take(pa.array(leaves // FAN ** level))
                                  for side in _siblings(log, level, count)])
                    level += 1
                steps += [[pa.repeat(pa.scalar(p[side], pa.string()), count) for side in ("left", "right")]
                          for p in path]
                if steps:
                    # Steps lie one after another; a leaf's own are every count-th of them.
                    order = pa.array((np.arange(len(steps)) * count + leaves[:, None]).ravel())
                    sides = [pa.concat_arrays([s[side] for s in steps]).take(order) for side in (0, 1)]
                else:
                    sides = [pa.array([], pa.string())] * 2
                paths = pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * len(steps)),
                                                 pa.StructArray.from_arrays(sides, ["left", "right"]))
                digests = pa.array([log[p] for p in place(0, leaves, count)])
                same = pa.array(np.zeros(count, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [row["tree"].take(same), pa.array(leaves + first), keys, digests, paths, row["roots"].take(same)],
                    ["tree", "i", "key", "digest", "path", "roots"])
    return read


def _numbered(leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """Adds ``i``, a leaf's number within its tree by ``at``, and ``n``, the tree's leaves."""
    # Written in order, a row's id tells its partition and its place there. Trees go on
    # from one partition to the next, so only the partitions' counts are added up.
    ordered = scratch.write(scratch.write(leaves).repartitionByRange("tree", "at", "digest")
                            .sortWithinPartitions("tree", "at", "digest")
                            .withColumn("id", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("part", F.shiftright("id", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("id").alias("rows")).select(
        "tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("n"))
    return ordered.join(parts, ["tree", "part"]).select(
        "tree", "digest", "key", (F.col("id") + F.col("shift")).alias("i"), "n")


def _build_trees(leaves: DataFrame, levels: int, scratch: Scratch) -> list[DataFrame]:
    """The blocks of every round; a tree's last block, with ``n`` within a block's size, holds its root."""
    size, rounds = FAN ** levels, []
    while True:
        key = leaves.schema["key"].dataType.simpleString()
        blocks = scratch.write(
            leaves.withColumn("block", F.expr(f"i div {size}")).groupBy("tree", "block").applyInArrow(
                _builder(size, levels),
                f"tree string, block bigint, n bigint, log array<string>, root string, keys array<{key}>"))
        rounds.append(blocks)
        leaves = blocks.where(F.col("n") > size).select(
            "tree", F.col("root").alias("digest"), F.lit(0).alias("key"), F.col("block").alias("i"),
            F.ceil(F.col("n") / size).alias("n"))
        if leaves.isEmpty():
            return rounds


def _read_proofs(rounds: list[DataFrame], levels: int, trees: DataFrame) -> DataFrame:
    """Leaves with their paths; ``trees`` says how each tree's root goes on (path) and ends (roots)."""
    size, above = FAN ** levels, None
    for blocks in reversed(rounds):
        known = blocks.where(F.col("n") <= size).join(trees, "tree")
        if above is not None:
            known = known.unionByName(blocks.where(F.col("n") > size).join(
                above.select("tree", F.col("i").alias("block"), "path", "roots"), ["tree", "block"]))
        key = blocks.schema["keys"].dataType.elementType.simpleString()
        above = known.mapInArrow(_reader(size), f"tree string, i bigint, key {key}, digest string, path {PATH}, "
                                                "roots array<string>")
    return above


def prove_rows(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Each row's proof that it belongs to the dataset.

    ``rows`` has ``group`` (text), ``at`` (the order within a group), ``digest`` (hex text)
    and ``key``, which is passed on. Returns ``key``, ``digest``, ``path``, ``group_root``
    and ``root``. ``path`` lists the siblings from the leaf to the root as joined digests to
    the left and to the right; nodes without siblings have empty ones.

    Groups are ordered as UTF-8 bytes, null first; rows with equal ``at`` go by digest, and
    repeated rows are leaves of their own. A null digest counts as empty text. An empty
    table gives no rows.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    # As text with a mark in front, null groups come first and join like any other.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), "at", F.coalesce("digest", F.lit("")).alias("digest"), "key")
    low = _build_trees(_numbered(leaves, scratch), levels, scratch)
    roots = [blocks.where(F.col("n") <= FAN ** levels).select(
        F.lit("").alias("tree"), F.col("tree").alias("at"), F.col("root").alias("digest"), F.col("tree").alias("key"))
        for blocks in low]
    group_roots = roots[0]
    for more in roots[1:]:
        group_roots = group_roots.union(more)
    high = _build_trees(_numbered(group_roots, scratch), levels, scratch)
    top = high[-1].where(F.col("n") <= FAN ** levels).select(
        "tree", F.array().cast(PATH).alias("path"), F.array("root").alias("roots"))
    groups = scratch.write(_read_proofs(high, levels, top).select(
        F.col("key").alias("tree"), "path", F.concat(F.array("digest"), "roots").alias("roots")))
    return _read_proofs(low, levels, groups).select(
        "key", "digest", "path", F.col("roots")[0].alias("group_root"), F.col("roots")[1].alias("root"))


def folded_root(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to; a changed row leads elsewhere."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """One digest over all siblings of a proof."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
