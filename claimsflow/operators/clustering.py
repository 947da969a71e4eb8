"""A table laid out so that a slice by any of several fields reads few of its files.

Files hold neighbouring pieces of a curve that visits the space of all fields cell by
cell, so each file covers a short range of values in every field. Parquet stores the
smallest and largest value of each column, and Spark skips what a filter rules out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsflow.schema import GENERIC, SPECIALTY, STATE

SLICE_FIELDS = (GENERIC, SPECIALTY, STATE)
# Each field is cut into 2 ** BITS ranges with about equally many rows.
BITS = 6


def text_position(text: Column) -> Column:
    """A number for the first seven UTF-8 bytes of a text, in the order of texts; NULL comes first."""
    start = F.rpad(F.substr(F.hex(text), F.lit(1), F.lit(14)), 14, "0")
    return F.coalesce(F.conv(start, 16, 10).cast("bigint"), F.lit(-1))


def range_number(at: Column, spread: Column, cuts: list[int]) -> Column:
    """Number of the range between the sorted ``cuts`` that holds ``at``, found by halving them.

    A value so frequent that it fills several ranges is dealt over them by ``spread``.
    """
    ends = sorted(set(cuts))

    def search(first: int, last: int) -> Column:
        if first < last:
            middle = (first + last) // 2
            return F.when(at <= ends[middle], search(first, middle)).otherwise(search(middle + 1, last))
        if first == len(ends):
            return F.lit(len(cuts))
        below = cuts.index(ends[first])
        dealt = F.pmod(spread, F.lit(cuts.count(ends[first]) + 1)).cast("int")
        return F.when(at == ends[first], F.lit(below) + dealt).otherwise(F.lit(below))

    return search(0, len(ends))


def with_curve_position(df: DataFrame, fields: tuple[str, ...], name: str) -> DataFrame:
    """``df`` with the column ``name``: a row's place on a Z-order curve through the ranges of all ``fields``.

    Each step is a column of its own, so that it is worked out once per row.
    """
    shares = [i / 2 ** BITS for i in range(1, 2 ** BITS)]
    cuts = df.agg(*[F.percentile_approx(text_position(F.col(f)), shares).alias(f) for f in fields]).first()
    steps = df.select("*", *[text_position(F.col(f)).alias(f"__at{i}") for i, f in enumerate(fields)],
                      *[F.xxhash64(F.lit(i), *df.columns).alias(f"__spread{i}") for i in range(len(fields))])
    placed = steps.select(*df.columns, *[
        range_number(F.col(f"__at{i}"), F.col(f"__spread{i}"), cuts[f] or []).alias(f"__range{i}")
        for i, f in enumerate(fields)])
    bits = [F.shiftleft(F.shiftright(f"__range{i}", bit).bitwiseAND(1), bit * len(fields) + i)
            for i in range(len(fields)) for bit in range(BITS)]
    return placed.select(*df.columns, reduce(Column.bitwiseOR, bits).alias(name))


def write_clustered(df: DataFrame, path: str, n_files: int = 64,
                    fields: tuple[str, ...] = SLICE_FIELDS) -> DataFrame:
    """Write ``df`` as ``n_files`` files clustered by ``fields``, replacing the folder, and read it back.

    ``df`` is read three times: to cut the fields into ranges, to cut the curve, and to write.
    """
    (with_curve_position(df, fields, "__curve").repartitionByRange(n_files, "__curve").drop("__curve")
     .sortWithinPartitions(*fields).write.mode("overwrite").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def files_per_slice(table: DataFrame, fields: tuple[str, ...] = SLICE_FIELDS) -> DataFrame:
    """Per field and value: its records, and how many files of the stored ``table`` hold one."""
    slices = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    return (table.select(F.col("_metadata.file_path").alias("file"), F.inline(slices))
            .groupBy("field", "value", "file").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("field", "value").agg(F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_files_holding")))
