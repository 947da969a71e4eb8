"""Exact nearest-rank order statistics.

Rows are counted per distinct value before the shuffle, so tied rows cost
nothing however many there are. The distinct values are then dealt out in
ranges, many to a large group; the ranges' totals tell which of them hold the
wanted ranks, and only those are put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsflow.operators.joins import join_on_keys
from claimsflow.session import ensure_checkpoint_dir


def ceil_fraction(n: Column, q: Fraction) -> Column:
    """Exact ceil(q * n) for a fraction q and a bigint column n."""
    top = n.cast("decimal(38,0)") * F.lit(q.numerator) + F.lit(q.denominator - 1)
    return ((top - top % F.lit(q.denominator)) / F.lit(q.denominator)).cast("bigint")


def _holds_rank(q: Fraction | float, rows: str) -> Column:
    """Whether position ceil(q * _n) is among the ``rows`` positions that end at ``_last``."""
    rank = ceil_fraction(F.col("_n"), q if isinstance(q, Fraction) else Fraction(str(q)))
    return (rank <= F.col("_last")) & (rank > F.col("_last") - F.col(rows))


def near_ranks(df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[Fraction | float],
               payload: Sequence[str] = ()) -> DataFrame:
    """The distinct values (``_v``, with ``_rows`` each) in those ranges that hold a wanted rank.

    ``_range`` numbers the ranges in ascending order, ``_before`` counts the group's
    rows below the range, and ``_n`` all of the group's rows.
    """
    counted = df.select(*keys, F.col(value).alias("_v"), *payload).where(F.col("_v").isNotNull()) \
        .groupBy(*keys, "_v", *payload).agg(F.count("*").alias("_rows"))
    # Checkpointed, so that the totals and the join see the same ranges.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = counted.repartitionByRange(*keys, "_v", *payload) \
        .withColumn("_range", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy(*keys, "_range").agg(F.sum("_rows").alias("_in_range")) \
        .withColumns({"_last": F.sum("_in_range").over(upto), "_n": F.sum("_in_range").over(group)})
    wanted = totals.where(reduce(or_, [_holds_rank(q, "_in_range") for q in quantiles])) \
        .select(*keys, "_range", "_n", (F.col("_last") - F.col("_in_range")).alias("_before"))
    return join_on_keys(ranged, wanted, [*keys, "_range"])


def nearest_rank(df: DataFrame, keys: Sequence[str], value: str,
                 quantiles: Mapping[str, Fraction | float],
                 payload: Sequence[str] = ()) -> DataFrame:
    """Per group of ``keys``: ``n`` (rows with a non-NULL value) and, for each
    named quantile q, the value at ascending position ceil(q * n).

    ``payload`` columns of the chosen row come back as ``<name>_<col>``; ties in
    the value are ordered by them. NULL keys form their own group; groups with
    no value are left out.
    """
    keys, payload = list(keys), list(payload)
    upto = Window.partitionBy(*keys, "_range").orderBy("_v", *payload) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = near_ranks(df, keys, value, list(quantiles.values()), payload) \
        .withColumn("_last", F.col("_before") + F.sum("_rows").over(upto))
    picks = [F.max(F.when(_holds_rank(q, "_rows"), F.struct("_v", *payload))).alias(name)
             for name, q in quantiles.items()]
    result = ranked.groupBy(*keys).agg(F.max("_n").cast("bigint").alias("n"), *picks)
    return result.select(*keys, "n", *[
        c for name in quantiles
        for c in (F.col(name)["_v"].alias(name), *[F.col(name)[p].alias(f"{name}_{p}") for p in payload])])
