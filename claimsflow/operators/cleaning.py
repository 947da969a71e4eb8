"""Cleaning: parse measures, normalize names, drop duplicates, flag suppression.

``clean_claims`` composes the steps in a fixed order. The only shuffle is the
whole-row distinct, and Spark plans it as a partial aggregate before the
exchange, so repeated rows (however many copies of one record exist) are
collapsed on the map side before anything crosses the network.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimsflow.functions.parsing import parse_amount, parse_count
from claimsflow.functions.text import normalize_name
from claimsflow.schema import (AMOUNT_COLUMNS, CLAIMS, COUNT_COLUMNS, LANDING_COLUMNS,
                               NAME_COLUMNS, RELEASE, SUPPRESSED)


def coerce_numeric(df: DataFrame, counts: Iterable[str] = COUNT_COLUMNS,
                   amounts: Iterable[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Parse count columns to bigint and amount columns to decimal(18,2).

    Unparseable text becomes NULL and the row stays. Listed columns that the
    input lacks are skipped; all other columns pass through unchanged.
    """
    present = set(df.columns)
    parsed = {c: parse_count(F.col(c)) for c in counts if c in present}
    parsed.update({c: parse_amount(F.col(c)) for c in amounts if c in present})
    return df.withColumns(parsed) if parsed else df


def normalize_text(df: DataFrame, columns: Iterable[str] = NAME_COLUMNS) -> DataFrame:
    """Trim surrounding Unicode white space from and upper-case name columns."""
    present = set(df.columns)
    changed = {c: normalize_name(F.col(c)) for c in columns if c in present}
    return df.withColumns(changed) if changed else df


def record_columns(df: DataFrame, landing: Iterable[str] = LANDING_COLUMNS) -> list[str]:
    """The columns that identify a record: release first, landing columns left out."""
    skip = set(landing)
    cols = [c for c in df.columns if c not in skip]
    if RELEASE in cols:
        cols = [RELEASE] + [c for c in cols if c != RELEASE]
    return cols


def drop_duplicate_rows(df: DataFrame, landing: Iterable[str] = LANDING_COLUMNS) -> DataFrame:
    """Keep one row per distinct record; landing columns are dropped first.

    Run after :func:`coerce_numeric` and :func:`normalize_text` so that rows
    differing only in number format, name case or padding collapse. NULL
    equals NULL.
    """
    return df.select(*record_columns(df, landing)).dropDuplicates()


def suppressed_flag(df: DataFrame, claims: str = CLAIMS):
    """Column that is true when the claim count is missing or unparseable."""
    if isinstance(df.schema[claims].dataType, StringType):
        return parse_count(F.col(claims)).isNull()
    return F.col(claims).isNull()


def flag_suppressed(df: DataFrame, claims: str = CLAIMS) -> DataFrame:
    """Append ``is_suppressed``; not added when the input has no claims column."""
    if claims not in df.columns:
        return df
    return df.withColumn(SUPPRESSED, suppressed_flag(df, claims))


def exclude_suppressed(df: DataFrame) -> DataFrame:
    """Keep rows with a known claim count; rows with only a cost go too."""
    return df.where(~F.col(SUPPRESSED))


def clean_claims(raw: DataFrame) -> DataFrame:
    """Landed raw rows to the clean claims table.

    Measures parsed, names normalized, one row per distinct cleaned record,
    ``is_suppressed`` appended last. The input is not changed.
    """
    return (raw.transform(coerce_numeric)
               .transform(normalize_text)
               .transform(drop_duplicate_rows)
               .transform(flag_suppressed))


def clean_with_signs(raw: DataFrame, signs: dict[str, Column]) -> DataFrame:
    """The clean claims table with a boolean column per sign, as given over the raw columns.

    It is true where at least one of the landed rows behind a record shows the sign. This takes
    the same single shuffle as :func:`clean_claims`.
    """
    marked = raw.select("*", *[F.coalesce(sign, F.lit(False)).alias(name) for name, sign in signs.items()])
    parsed = marked.transform(coerce_numeric).transform(normalize_text)
    records = record_columns(raw)
    return parsed.groupBy(*records).agg(*[F.max(name).alias(name) for name in signs]) \
        .transform(flag_suppressed).select(*records, SUPPRESSED, *signs)


def duplicate_count(raw: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after and duplicates_dropped.

    One scan and one shuffle: the cleaned records are counted per distinct
    record (combined on the map side), then the counts are summed.
    """
    cleaned = raw.transform(coerce_numeric).transform(normalize_text)
    per_record = cleaned.groupBy(*record_columns(cleaned)).agg(F.count(F.lit(1)).alias("n"))
    totals = per_record.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_before"),
                            F.count(F.lit(1)).cast("bigint").alias("rows_after"))
    return totals.select("rows_before", "rows_after",
                         (F.col("rows_before") - F.col("rows_after")).alias("duplicates_dropped"))
