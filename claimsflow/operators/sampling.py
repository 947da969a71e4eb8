"""Random review samples per group, skew-safe and repeatable.

Each row gets a pseudo-random key from a seeded hash of its contents, so the
sample is the same if a task is re-run after an executor is lost. Taking the
``n`` smallest keys of a group is a uniform sample without replacement.
Instead of sorting whole groups, rows are first thinned with a per-group key
threshold that keeps about ``n`` plus a safety margin; a group that the
threshold leaves short (very unlikely) is re-drawn from all its rows.
Thresholds are broadcast, one row per group, so the rows stay where they are
until they are thinned, and a large group is never gathered in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsflow.operators.joins import join_on_keys

_HASH_RANGE = float(2 ** 63)


def random_key(df: DataFrame, seed: int) -> F.Column:
    """A key uniform on [0, 1) that depends only on the row and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return F.abs(h.cast("double")) / F.lit(_HASH_RANGE)


def sample_per_group(df: DataFrame, keys: Sequence[str], n: int = 20, seed: int = 17) -> DataFrame:
    """``min(n, group size)`` rows per group, uniformly without replacement."""
    keys = list(keys)
    cols = df.columns
    keyed = df.withColumn("_u", random_key(df, seed))
    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    margin = n + 6 * math.sqrt(n) + 20
    sizes = sizes.withColumn("_t", F.least(F.lit(1.0), F.lit(margin) / F.col("_size")))
    thinned = join_on_keys(keyed, F.broadcast(sizes), keys).where(F.col("_u") < F.col("_t"))
    got = thinned.groupBy(*keys).agg(F.count(F.lit(1)).alias("_got"))
    short = join_on_keys(sizes, got, keys, "left") \
        .where(F.coalesce("_got", F.lit(0)) < F.least(F.col("_size"), F.lit(n))) \
        .select(*keys).withColumn("_short", F.lit(True))
    short = F.broadcast(short)
    redo = join_on_keys(keyed, short, keys).drop("_short")
    ok = join_on_keys(thinned.drop("_size", "_t"), short, keys, "left_anti")
    pool = ok.unionByName(redo)
    order = Window.partitionBy(*keys).orderBy("_u", *cols)
    return pool.withColumn("_rank", F.row_number().over(order)) \
        .where(F.col("_rank") <= n).select(*cols)
