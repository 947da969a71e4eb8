"""Comparing the members of groups of any size, and joining links into components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsflow.llm.scratch import Scratch


def paired_blocks(members: DataFrame, group: list[str], member: str, block_rows: int) -> DataFrame:
    """Members of each group with two or more rows, dealt into tasks that cover all pairs.

    A group of up to ``block_rows`` members is one task. A larger one is cut into
    blocks by a hash of ``member``, and each pair of blocks is a task of its own,
    so no task holds more than two blocks. Adds ``low`` and ``high``, the task's
    blocks, and ``block``, the member's own.
    """
    sizes = (members.groupBy(*group).count().where("count > 1")
             .withColumn("blocks", F.ceil(F.col("count") / block_rows).cast("int")).drop("count"))
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    return (members.join(sizes, group).withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("blocks", "other"))


def likely_among(rows: DataFrame, keys: DataFrame, column: str, bits: int = 27) -> DataFrame:
    """Rows whose ``column`` is in ``keys``, and a few others, without a shuffle of ``rows``.

    The keys set bits by their hash in a bitmap of 2 ** ``bits`` bits (16 MB by default), which
    is broadcast in pieces of 4 KB. Its size does not depend on the data; with more keys than bits,
    most rows pass.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(1 << bits))
    piece, place = F.shiftright(slot, 15), slot.bitwiseAND(32767)
    pieces = keys.groupBy(piece.alias("piece")).agg(F.bitmap_construct_agg(place).alias("bitmap"))
    byte = F.conv(F.hex(F.substring(F.col("bitmap"), F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10)
    is_set = F.getbit(byte.cast("int"), place.bitwiseAND(7).cast("int")) == 1
    return rows.join(F.broadcast(pieces), (piece == F.col("piece")) & is_set, "left_semi")


def smallest_reachable(links: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the smallest index that each row can reach."""
    label = np.arange(len(links))
    while True:
        new = np.minimum(label, np.where(links, label, len(links)).min(axis=1, initial=len(links)))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for all nodes of ``edges``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Each round takes
    the smallest label among a node's neighbours and then the label of that
    label, so long chains shrink fast. Rounds are written to the shared folder.
    """
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = scratch.write(edges.where("a != b").select(F.inline(both)).distinct())
    labels = scratch.write(edges.groupBy("a").agg(F.min("b").alias("b"))
                           .select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        heard = (edges.join(labels, edges["b"] == labels["node"]).groupBy("a")
                 .agg(F.min("component").alias("heard")))
        nearer = labels.join(heard, labels["node"] == heard["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "heard").alias("component"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("root_component"))
        new = scratch.write(nearer.join(roots, F.col("component") == F.col("root")).select(
            "node", F.least("component", "root_component").alias("component"),
            (F.least("component", "root_component") != F.col("old")).alias("moved")))
        scratch.drop(labels)
        labels = new
        if labels.where("moved").isEmpty():
            scratch.drop(edges)
            return labels.select("node", "component")
