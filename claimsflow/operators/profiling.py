"""Profiles of a landed table: size, shape, missing values, suppression flags,
slice sizes. Each profile is a single scan with one aggregate; results are
unpivoted into one row per column or per slice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimsflow.schema import FLAG_MARKER

def source_row_count(raw: DataFrame) -> DataFrame:
    """Every row of the unfiltered source, repeats included."""
    return raw.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def peek_sample(raw: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows that come to hand, all columns unchanged."""
    return raw.limit(n)


def require_field(df: DataFrame, field: str) -> None:
    """Raise when ``field`` is not a column of ``df``."""
    if field not in df.columns:
        raise ValueError(f"unknown field {field!r}; columns are {df.columns}")


def slice_filter(raw: DataFrame, field: str, value: str | None) -> DataFrame:
    """Rows whose ``field`` equals ``value`` exactly as text (case-sensitive, untrimmed)."""
    require_field(raw, field)
    return raw.where(F.col(field).cast("string") == F.lit(value))


def largest_slice(raw: DataFrame, field: str) -> str | None:
    """The most frequent value of ``field`` as text, the smallest on a tie; None if there is none."""
    require_field(raw, field)
    values = raw.select(F.col(field).cast("string").alias("value")).where("value IS NOT NULL")
    top = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "value").first()
    return top["value"] if top else None


def filtered_count(raw: DataFrame, field: str, value: str) -> DataFrame:
    """One row: the filter and the number of raw rows it keeps."""
    return slice_filter(raw, field, value).agg(F.count("*").cast("bigint").alias("n_rows")) \
        .select(F.lit(field).alias("filter_field"), F.lit(value).alias("filter_value"), "n_rows")


def candidate_slice_counts(raw: DataFrame, candidates: DataFrame) -> DataFrame:
    """Raw row count per distinct (filter_field, filter_value) candidate.

    A field the table lacks gives NULL. Values are compared as text. Only the
    named columns are read; each row's values meet the candidates in a join, and
    matches are counted before the shuffle.
    """
    pairs = candidates.select("filter_field", "filter_value").distinct()
    named = pairs.select("filter_field").distinct().where(F.col("filter_field").isin(raw.columns))
    fields = sorted(r[0] for r in named.collect())
    if not fields:
        return pairs.withColumn("n_rows", F.lit(None).cast("bigint"))
    values = raw.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("filter_field"), F.col(f).cast("string").alias("filter_value"))
        for f in fields])))
    counts = values.join(pairs, ["filter_field", "filter_value"]) \
        .groupBy("filter_field", "filter_value").agg(F.count("*").alias("n"))
    return pairs.join(counts, ["filter_field", "filter_value"], "left").select(
        "filter_field", "filter_value",
        F.when(F.col("filter_field").isin(fields), F.coalesce("n", F.lit(0)))
        .cast("bigint").alias("n_rows"))


def shape_profile(raw: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, table rows and columns."""
    fields = raw.schema.fields
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                        F.lit(f.dataType.simpleString()).alias("data_type"))
               for i, f in enumerate(fields)]
    return raw.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.inline(F.array(*structs)), "n_rows", F.lit(len(fields)).alias("n_columns"))


def null_profile(raw: DataFrame) -> DataFrame:
    """NULL and '' counts per column, listing columns that have either."""
    fields = raw.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
        blank = F.count_if(F.col(f.name) == F.lit("")) if isinstance(f.dataType, StringType) \
            else F.lit(0)
        aggs.append(blank.cast("bigint").alias(f"b{i}"))
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("n_nulls"),
                        F.col(f"b{i}").alias("n_blanks")) for i, f in enumerate(fields)]
    return raw.agg(*aggs).select(F.inline(F.array(*structs))) \
        .where((F.col("n_nulls") > 0) | (F.col("n_blanks") > 0))


def flag_columns(df: DataFrame, marker: str = FLAG_MARKER) -> list[str]:
    """Columns whose name contains the source's suppression flag marker."""
    return [c for c in df.columns if marker in c]


def suppression_flag_profile(raw: DataFrame, marker: str = FLAG_MARKER) -> DataFrame:
    """Per flag column: rows marked at all, marked '*' and marked '#'."""
    cols = flag_columns(raw, marker)
    if not cols:
        return raw.sparkSession.createDataFrame(
            [], "column_name string, n_flagged bigint, n_star bigint, n_hash bigint")
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [F.count_if(v.isNotNull() & (v != "")).cast("bigint").alias(f"f{i}"),
                 F.count_if(v == "*").cast("bigint").alias(f"s{i}"),
                 F.count_if(v == "#").cast("bigint").alias(f"h{i}")]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"f{i}").alias("n_flagged"),
                        F.col(f"s{i}").alias("n_star"), F.col(f"h{i}").alias("n_hash"))
               for i, c in enumerate(cols)]
    return raw.agg(*aggs).select(F.inline(F.array(*structs)))



class EmptyExtract(RuntimeError):
    """An extract with no rows; nothing may be written for it."""


def require_rows(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise when it has no rows."""
    if df.isEmpty():
        raise EmptyExtract("the extract has no rows; nothing is written")
    return df
