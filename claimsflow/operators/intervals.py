"""Intervals for average prices by a Poisson bootstrap.

Drawing prescribers with replacement gives each a number of draws that is close to a Poisson
number with mean 1, whatever the others get. So each prescriber's weights can be computed where
its rows are, and all draws are summed up in a single pass. Weights come from a hash of the
prescriber's id: the same rows always give the same interval.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsflow.operators.cleaning import exclude_suppressed
from claimsflow.schema import BRAND, CLAIMS, COST, NPI

# Number of draws for each 16-bit random number.
_CHANCES = np.cumsum([exp(-1) / factorial(k) for k in range(9)])
DRAWS_BY_CHANCE = np.searchsorted(_CHANCES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
SLICE_ROWS = 1024


def poisson_weights(keys: np.ndarray, draws: int) -> np.ndarray:
    """How often each key (64-bit hash) is taken in each of ``draws`` draws, one row per key."""
    steps = np.arange(1, -(-draws // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = keys.astype(np.uint64)[:, None] + steps
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    return DRAWS_BY_CHANCE[x.view(np.uint16)][:, :draws]


def _drawn_sums(draws: int):
    """Cost and claims of each draw, one row per run of rows of the same brand."""
    def rows(brand, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([brand], pa.string()), pa.array([sums[0]]), pa.array([sums[1]])], ["brand", "costs", "counts"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, None
        for batch in batches:
            brands = batch["brand"].to_pylist()
            # Whole cents and claims are exact as floating-point numbers, so no order of adding matters.
            values = np.array([batch["cents"].to_numpy(zero_copy_only=False), batch["claims"].to_numpy()], float)
            keys = batch["hash"].to_numpy()
            begin = 0
            while begin < len(brands):
                end = begin + 1
                while end < len(brands) and end - begin < SLICE_ROWS and brands[end] == brands[begin]:
                    end += 1
                if sums is None or brands[begin] != current:
                    if sums is not None:
                        yield rows(current, sums)
                    current, sums = brands[begin], np.zeros((2, draws))
                sums += values[:, begin:end] @ poisson_weights(keys[begin:end], draws).astype(float)
                begin = end
        if sums is not None:
            yield rows(current, sums)
    return work


def _interval(parts: pa.Table) -> pa.Table:
    costs = np.sum(parts["costs"].to_pylist(), axis=0)
    counts = np.sum(parts["counts"].to_pylist(), axis=0)
    ratios = costs[counts != 0] / counts[counts != 0] / 100
    low, high = np.quantile(ratios, [0.025, 0.975]) if len(ratios) else (None, None)
    return pa.table({"brand": parts["brand"][:1], "low": pa.array([low], pa.float64()),
                     "high": pa.array([high], pa.float64())})


def avg_cost_interval(clean: DataFrame, draws: int = 2000, salts: int = 64) -> DataFrame:
    """Average cost per claim of each brand, with the interval that holds 95 % of redrawn averages.

    A draw takes as many prescribers of the brand as there are, at random with replacement, each
    with all its rows. Brands without a known cost or with no claims are left out. A brand's
    prescribers are spread over up to ``salts`` tasks.
    """
    each = exclude_suppressed(clean).groupBy(F.col(BRAND).alias("brand"), NPI).agg(
        F.sum(COST).alias("cost"), F.sum(CLAIMS).alias("claims"))
    averages = each.groupBy("brand").agg(
        F.count(F.lit(1)).alias("n_prescribers"), F.sum("cost").cast("double").alias("cost"),
        F.sum("claims").alias("claims")).where("cost IS NOT NULL AND claims != 0")
    hashed = each.select("brand", F.xxhash64(NPI).alias("hash"), "claims",
                         (F.coalesce("cost", F.lit(0)) * 100).cast("double").alias("cents"))
    spread = hashed.repartition("brand", F.pmod("hash", F.lit(salts))).sortWithinPartitions("brand")
    intervals = spread.mapInArrow(_drawn_sums(draws), "brand string, costs array<double>, counts array<double>") \
        .groupBy("brand").applyInArrow(_interval, "brand string, low double, high double")
    return averages.join(intervals.withColumnRenamed("brand", "drawn"), F.col("brand").eqNullSafe(F.col("drawn"))) \
        .select(F.col("brand").alias(BRAND), "n_prescribers",
                (F.col("cost") / F.col("claims")).alias("avg_cost_per_claim"), "low", "high")
