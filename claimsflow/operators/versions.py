"""What changed between two versions of a table.

Two versions of a large table mostly agree. Each is first reduced to digests of a fixed
number of buckets of records; only records of buckets whose digests differ are shuffled
and compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A task holds one partial digest per bucket, which bounds what the first pass shuffles.
BUCKETS = 1 << 16


def record_hash(columns: list[str], seed: int) -> Column:
    """64-bit hash of a record; a value that moves to the next column changes it, as does '' for NULL."""
    named = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(F.lit(seed), *named, *[c.isNull() for c in named])


def bucket_digests(table: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row per non-empty bucket: ``bucket`` and ``digest``, the same for any order of the rows.

    The digest holds the number of records and the sums of two hashes of each, so repeated
    records count. Stored beside a version, it spares reading that version again.
    """
    columns = sorted(table.columns)

    def total(seed: int) -> Column:
        return F.sum(record_hash(columns, seed).cast("decimal(38,0)"))
    return table.groupBy(F.pmod(record_hash(columns, 0), F.lit(buckets)).alias("bucket")).agg(
        F.struct(F.count(F.lit(1)).alias("rows"), total(1).alias("one"), total(2).alias("two")).alias("digest"))


def differing_records(old: DataFrame, new: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Records whose number of copies differs: all columns, ``old_copies`` and ``new_copies``.

    Both versions must have the same columns and types, in any order. Records are equal if
    all columns are, NULL equal to NULL and text exactly. An altered record gives two rows,
    its old and its new form. Each version is read twice.
    """
    kinds = {f.name: f.dataType for f in old.schema}
    if kinds != {f.name: f.dataType for f in new.schema}:
        raise ValueError("the versions differ in their columns; compare the columns they share")
    columns = old.columns
    before = bucket_digests(old, buckets).withColumnRenamed("digest", "before")
    after = bucket_digests(new, buckets).withColumnRenamed("digest", "after")
    changed = before.join(after, "bucket", "full_outer").where(~F.col("before").eqNullSafe(F.col("after"))) \
        .select(F.col("bucket").alias("__bucket"))

    def suspects(table: DataFrame, copies: int) -> DataFrame:
        """Records of the changed buckets, with 1 for the side they are on."""
        placed = table.select(*columns, F.lit(1 - copies).alias("__old"), F.lit(copies).alias("__new"),
                              F.pmod(record_hash(sorted(columns), 0), F.lit(buckets)).alias("__bucket"))
        # At most one row per bucket, so the records needn't be shuffled to find theirs.
        return placed.join(F.broadcast(changed), "__bucket", "left_semi").drop("__bucket")

    return (suspects(old, 0).unionByName(suspects(new, 1)).groupBy(*[f"`{c}`" for c in columns])
            .agg(F.sum("__old").alias("old_copies"), F.sum("__new").alias("new_copies"))
            .where("old_copies != new_copies"))
