"""Near-duplicate embeddings by an exact metric range join.

On the unit sphere, cosine >= c means a distance of at most r = sqrt(2 - 2c).
Pivots cut each label's vectors into cells. By the triangle inequality, a vector
within r of one in another cell is at most 2r farther from that cell's pivot
than from its own, so copies go to those cells only, and each cell is joined
alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsflow.llm.groups import connected_components, paired_blocks, smallest_reachable
from claimsflow.llm.scratch import Scratch


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _cells(pivots: np.ndarray, radius: float):
    """Each vector's own cell and those it must visit."""
    gaps = np.linalg.norm(pivots[:, None] - pivots[None], axis=2) if len(pivots) else np.zeros((0, 0))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["size"].to_numpy()
            for n in np.unique(size):
                part = batch.filter(pa.array(size == n))
                x = _matrix(part["vector"], n)
                norm = np.linalg.norm(x, axis=1)
                good = np.isfinite(norm) & (norm > 0)
                part, x = part.filter(pa.array(good)), x[good] / norm[good, None]
                if n == pivots.shape[1]:
                    far = np.sqrt(np.maximum(0, 2 - 2 * x @ pivots.T))
                    home = far.argmin(axis=1)
                    near = far[np.arange(len(x)), home][:, None]
                    # Distance to the plane between two pivots: never looser than the triangle bound.
                    plane = (far ** 2 - near ** 2) / np.maximum(2 * gaps[home], 1e-12)
                    row, cell = np.nonzero((far - near <= 2 * radius) & (plane <= radius))
                    own = cell == home[row]
                else:
                    row, cell, own = np.arange(len(x)), np.zeros(len(x), int), np.ones(len(x), bool)
                kept = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(cell.astype(np.int32)), pa.array(own)],
                                                 [*kept.schema.names, "cell", "own"])
    return rows


def _links(cosine: float):
    """Links of each vector found in one task, and the smallest vector its links reach there."""
    def join(task: pa.Table) -> pa.Table:
        # Repeated rows share a key and meet in the same tasks; one of them is enough.
        keys = task["key"].combine_chunks()
        ids = np.array(keys.field("vec_id").fill_null(-1 << 63)), np.array(keys.field("version"))
        order = np.lexsort(ids[::-1])
        new = np.ones(len(order), bool)
        new[1:] = (ids[0][order][1:] != ids[0][order][:-1]) | (ids[1][order][1:] != ids[1][order][:-1])
        task = task.take(pa.array(order[new]))
        keys = task["key"].combine_chunks()
        x = _matrix(task["vector"].combine_chunks(), task["size"][0].as_py())
        norm, own, block = np.linalg.norm(x, axis=1), np.array(task["own"]), np.array(task["block"])
        across = task["low"][0].as_py() != task["high"][0].as_py()
        linked = np.zeros((len(x), len(x)), bool)
        for begin in range(0, len(x), 512):
            rows = np.arange(begin, min(begin + 512, len(x)))
            rows = rows[own[rows]]
            near = x[rows] @ x.T / (norm[rows, None] * norm) >= cosine
            # A pair counts in the own cell of its smaller vector, and in one pair of blocks.
            near &= np.arange(len(x)) > rows[:, None]
            if across:
                near &= block[rows, None] != block
            linked[rows] = near
        linked |= linked.T
        n = linked.sum(axis=1)
        some = np.flatnonzero(n)
        root = smallest_reachable(linked[np.ix_(some, some)])
        return pa.table({"key": keys.take(pa.array(some)), "links": pa.array(n[some]),
                         "root": keys.take(pa.array(some[root]))})
    return join


def link_vectors(vectors: DataFrame, cosine: float = 0.98, pivots: int = 16, block_rows: int = 2048) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per
    input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id that
    links reach, its own included) and ``kept`` (it is that id). A null label and
    a vector that is null, empty, zero or holds a null or non-finite number link
    with nothing, and vectors of different length never link. Repeated rows are
    one vector; rows that share only the id are different ones.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    rows = vectors.select(F.struct("vec_id", F.xxhash64("embedding", "label").alias("version")).alias("key"),
                          "label", F.col("embedding").alias("vector"))
    usable = (rows.where(F.col("label").isNotNull() & (F.size("vector") > 0)
                         & ~F.exists("vector", lambda v: v.isNull())).withColumn("size", F.size("vector")))
    drawn = usable.select("vector", F.xxhash64("key").alias("h")).orderBy("h", "vector").limit(pivots).collect()
    chosen = [np.array(r["vector"], float) for r in drawn]
    chosen = [v / np.linalg.norm(v) for v in chosen
              if len(v) == len(chosen[0]) and np.isfinite(v).all() and v.any()]
    points = np.unique(np.array(chosen), axis=0) if chosen else np.zeros((0, 0))
    kinds = {name: usable.schema[name].dataType.simpleString() for name in usable.columns}
    cells = usable.mapInArrow(_cells(points, float(np.sqrt(2 - 2 * cosine)) + 1e-6),
                              ", ".join(f"{n} {k}" for n, k in kinds.items()) + ", cell int, own boolean")
    task = ["label", "size", "cell"]
    found = scratch.write(paired_blocks(cells, task, "key", block_rows).groupBy(*task, "low", "high").applyInArrow(
        _links(cosine), f"key {kinds['key']}, links bigint, root {kinds['key']}"))
    components = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")), scratch)
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    component = F.coalesce("component.vec_id", "key.vec_id")
    return (rows.select("key").join(counts, "key", "left")
            .join(components.withColumnRenamed("node", "key"), "key", "left")
            .select("key.vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("key.vec_id")).alias("kept")))
