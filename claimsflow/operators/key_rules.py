"""Which columns identify a record, and which settle another column.

A rule says that a set of columns settles a dependent: another column, or the whole
record. Its exceptions are the records that would have to go for it to hold. A larger set
never has more exceptions, so supersets of a set that holds are left out, and subsets of a
set that fails fail too.

Records that agree in a set agree in each of its columns. So once the records are dealt out
by a column with many values, such as the prescriber, every set with that column is counted
where the records lie. Only sets of columns with few or very frequent values shuffle groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsflow.schema import RELEASE, SOURCE_COLUMNS
from claimsflow.session import run_folder, session_conf

DESCRIPTIVE_COLUMNS = (RELEASE, *SOURCE_COLUMNS[:10])
RECORD = "record"
# Groups fall into 1024 slices by their hash, counted in these steps. A rule with too many
# exceptions in the first ones fails there, and its other groups are not counted.
SLICES = ((0, 32), (32, 192), (192, 1024))
# Rules are counted together as long as they shuffle at most so many rows per record, or so
# many in all if the table is small.
ROWS_PER_RECORD = 4
ROWS_AT_ONCE = 2_000_000
# Records are dealt out by a column if no value has more than this share of them.
MAX_VALUE_SHARE = 0.02
RECORDS_PER_BLOCK = 50_000
# Removes the shuffle files of each count when it is done, not when the session ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Rule(NamedTuple):
    """``columns`` is a bit per column; ``dependent`` a column's place, or the number of columns for the record."""

    columns: int
    dependent: int


def _bit(bits: Column, place: int) -> Column:
    return bits.bitwiseAND(F.lit(1 << place)) != 0


def _exceptions(codes: DataFrame, rules: Sequence[Rule], first: int, end: int) -> dict[Rule, int]:
    """Exceptions of each rule among the groups of slices ``first`` to ``end``; rules without any may be absent."""
    names = codes.columns
    width = len(names)
    wanted: dict[int, int] = {}
    for rule in rules:
        wanted[rule.columns] = wanted.get(rule.columns, 0) | 1 << rule.dependent
    packed = F.array(*[F.lit(columns << (width + 1) | dependents).cast("long") for columns, dependents in wanted.items()])
    sets = codes.select("*", F.explode(packed).alias("packed")).select(
        *names, F.shiftright("packed", width + 1).alias("columns"), "packed")
    group = F.lit(0).cast("long")
    for place, name in enumerate(names):
        group = group.bitwiseXOR(F.when(_bit(F.col("columns"), place), F.col(name)).otherwise(F.lit(0).cast("long")))
    piece = F.shiftrightunsigned("group", 54)
    groups = sets.withColumn("group", group).where((piece >= first) & (piece < end))
    values = F.array(*[F.when(_bit(F.col("packed"), place), F.struct(F.lit(place).alias("dependent"), value.alias("value")))
                       for place, value in enumerate([*map(F.col, names), F.lit(0).cast("long")])])
    pairs = groups.select("columns", "group", F.explode(values).alias("v")).where("v IS NOT NULL")
    counts = pairs.groupBy("columns", "v.dependent", "group", "v.value").agg(F.count(F.lit(1)).alias("n"))
    usual = F.when(F.col("dependent") == width, F.lit(1)).otherwise(F.max("n"))
    found = counts.groupBy("columns", "dependent", "group").agg((F.sum("n") - usual).alias("n")) \
        .groupBy("columns", "dependent").agg(F.sum("n").alias("n"))
    return {Rule(row["columns"], row["dependent"]): row["n"] for row in found.collect()}


def _shuffled_counts(codes: DataFrame, rules: Sequence[Rule], records: int, most: int) -> dict[Rule, int]:
    """Exceptions of the rules that have at most ``most``, counted by shuffling their groups."""
    found = dict.fromkeys(rules, 0)
    per_record = max(ROWS_PER_RECORD, ROWS_AT_ONCE // max(1, records))
    for start, end in SLICES:
        left = sorted(found)
        together = per_record * 1024 // (end - start)
        for at in range(0, len(left), together):
            for rule, n in _exceptions(codes, left[at:at + together], start, end).items():
                found[rule] += n
        found = {rule: n for rule, n in found.items() if n <= most}
    return found


def _numbered(values: np.ndarray) -> np.ndarray:
    """Each value's place among the distinct ones."""
    return np.unique(values, return_inverse=True)[1]


def _pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of one partition as a single row: per column, their numbered values in as few bytes as fit."""
    records = pd.concat(list(batches) or [pd.DataFrame()])
    if len(records):
        numbers = [_numbered(records[name].to_numpy()) for name in records]
        yield pd.DataFrame({"n": [len(records)], "numbers": [
            [column.astype(np.min_scalar_type(column.max())).tobytes() for column in numbers]]})


def _with_column(group: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Numbers that are equal where both the group and the column are; the column is the remainder."""
    if (int(group.max()) + 1) * (int(column.max()) + 1) >= 1 << 63:
        group = _numbered(group)
    return group * (int(column.max()) + 1) + column


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def _block_exceptions(columns: Sequence[np.ndarray], chosen: int, dependents: Iterable[int]) -> Iterator[int]:
    """Exceptions among records whose groups are whole, for each dependent of one set."""
    records = len(columns[0])
    group = np.zeros(records, np.int64)
    for place, column in enumerate(columns):
        if chosen >> place & 1:
            group = _with_column(group, column)
    for dependent in dependents:
        if dependent == len(columns):
            yield records - len(_starts(np.sort(group)))
            continue
        pairs = np.sort(_with_column(group, columns[dependent]))
        starts = _starts(pairs)
        counts = np.diff(starts, append=records)
        groups = _starts(pairs[starts] // (int(columns[dependent].max()) + 1))
        yield records - int(np.maximum.reduceat(counts, groups).sum())


def _block_counts(blocks: DataFrame, rules: Sequence[Rule], most: int) -> dict[Rule, int]:
    """Exceptions of the rules that have at most ``most``, counted in each block of records."""
    wanted: dict[int, list[int]] = {}
    for rule in rules:
        wanted.setdefault(rule.columns, []).append(rule.dependent)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for records, numbers in zip(batch["n"], batch["numbers"]):
                columns = [np.frombuffer(column, f"u{len(column) // records}").astype(np.int64) for column in numbers]
                yield pd.DataFrame(
                    [(chosen, dependent, n) for chosen, dependents in wanted.items()
                     for dependent, n in zip(dependents, _block_exceptions(columns, chosen, dependents))],
                    columns=["columns", "dependent", "n"])

    found = blocks.mapInPandas(count, "columns int, dependent int, n long") \
        .groupBy("columns", "dependent").agg(F.sum("n").alias("n"))
    return {Rule(row["columns"], row["dependent"]): row["n"] for row in found.collect() if row["n"] <= most}


def _value_counts(codes: DataFrame) -> dict[int, tuple[int, int]]:
    """Per column, its number of distinct values and the records with the most frequent one."""
    values = codes.select(F.posexplode(F.array(*codes.columns)).alias("place", "value"))
    found = values.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("place").agg(F.count(F.lit(1)).alias("distinct"), F.max("n").alias("top"))
    return {row["place"]: (row["distinct"], row["top"]) for row in found.collect()}


class _Search:
    """Rules known to hold, with their exceptions, and sets known to fail, per dependent."""

    def __init__(self, width: int) -> None:
        self.held: dict[int, dict[int, int]] = {dependent: {} for dependent in range(width + 1)}
        self.failed: dict[int, list[int]] = {dependent: [] for dependent in range(width + 1)}

    def is_open(self, rule: Rule) -> bool:
        """Whether no smaller set holds and no larger one fails."""
        return not any(less & rule.columns == less for less in self.held[rule.dependent]) and \
            not any(more & rule.columns == rule.columns for more in self.failed[rule.dependent])

    def settle(self, rules: Iterable[Rule], count: Callable[[list[Rule]], dict[Rule, int]]) -> None:
        """Ask for each dependent's smallest and largest open sets, which prune those between, until none is open."""
        while rules := [rule for rule in rules if self.is_open(rule)]:
            sizes: dict[int, set[int]] = {}
            for rule in rules:
                sizes.setdefault(rule.dependent, set()).add(rule.columns.bit_count())
            asked = [rule for rule in rules
                     if rule.columns.bit_count() in (min(sizes[rule.dependent]), max(sizes[rule.dependent]))]
            found = count(asked)
            for rule in asked:
                if rule in found:
                    self.held[rule.dependent][rule.columns] = found[rule]
                else:
                    self.failed[rule.dependent].append(rule.columns)

    def smallest(self) -> Iterator[tuple[Rule, int]]:
        """Rules that hold while no smaller set does."""
        for dependent, held in self.held.items():
            for chosen, n in held.items():
                if not any(less & chosen == less for less in held if less != chosen):
                    yield Rule(chosen, dependent), n


def record_keys(clean: DataFrame, columns: Sequence[str] = DESCRIPTIVE_COLUMNS,
                max_share: float = 0.01) -> DataFrame:
    """The smallest sets of ``columns`` that settle a column or the record, with few exceptions.

    For a column, the exceptions are the records without the most frequent value of their
    group; for 'record', all but one record per group. NULL is a value. A rule holds if at
    most ``max_share`` of all records are exceptions; in an empty table all rules hold.

    Values are compared by 64-bit hashes. Work grows with the records times the sets still
    open, and the number of sets doubles with each column; only counts per rule and column
    reach the driver. The records are written once and dealt out once for each column with
    many values; no count shuffles more than a few rows per record, and its shuffle files
    go before the next one.
    """
    spark = clean.sparkSession
    width = len(columns)
    folder = run_folder(spark, "record-keys")
    search = _Search(width)
    with session_conf(spark, SHUFFLE_CLEANUP, "true"):
        clean.select(*[F.xxhash64(F.lit(place), F.col(name)).alias(f"c{place}")
                       for place, name in enumerate(columns)]).write.parquet(f"{folder}/codes")
        codes = spark.read.parquet(f"{folder}/codes")
        records = codes.count()
        most = int(Decimal(str(max_share)) * records)
        values = _value_counts(codes)
        dealt = sorted((place for place, (_, top) in values.items() if top <= MAX_VALUE_SHARE * records),
                       key=lambda place: values[place])
        rules = [Rule(chosen, dependent) for chosen in range(1, 1 << width)
                 for dependent in range(width + 1) if not chosen >> dependent & 1]
        later = sum(1 << place for place in dealt)
        search.settle([rule for rule in rules if not rule.columns & later],
                      lambda asked: _shuffled_counts(codes, asked, records, most))
        for place in dealt:
            later ^= 1 << place
            own = [rule for rule in rules if rule.columns >> place & 1 and not rule.columns & later]
            codes.repartition(records // RECORDS_PER_BLOCK + 1, f"c{place}") \
                .mapInPandas(_pack, "n long, numbers array<binary>").write.parquet(f"{folder}/by-{place}")
            blocks = spark.read.parquet(f"{folder}/by-{place}")
            search.settle(own, lambda asked: _block_counts(blocks, asked, most))
    names = [*columns, RECORD]
    return spark.createDataFrame(
        [([name for place, name in enumerate(columns) if rule.columns >> place & 1], names[rule.dependent], n)
         for rule, n in search.smallest()],
        "columns array<string>, dependent string, n_exceptions bigint")
