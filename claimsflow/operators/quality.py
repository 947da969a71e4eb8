"""Data-quality checks on raw and clean claims rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsflow.functions.parsing import parse_amount, parse_count
from claimsflow.functions.text import normalize_name
from claimsflow.operators.cleaning import clean_with_signs
from claimsflow.schema import (BRAND, COUNT_COLUMNS, FIPS, GENERIC,
                               MEASURE_COLUMNS, NPI, RELEASE, STATE, SUBSET_PAIRS)


def _parsed(col: str):
    return parse_count(F.col(col)) if col in COUNT_COLUMNS else parse_amount(F.col(col))


def unparseable_flags(raw: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS):
    """Per measure, a column that is true when text is present but does not parse."""
    return {c: F.col(c).isNotNull() & (F.col(c) != "") & _parsed(c).isNull()
            for c in measures if c in raw.columns}


def quarantine_rows(raw: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Raw rows holding at least one unparseable measure, with the offending
    column names in ``unparseable_columns``."""
    flags = unparseable_flags(raw, measures)
    names = F.filter(F.array(*[F.when(f, F.lit(c)) for c, f in flags.items()]),
                     lambda x: x.isNotNull())
    return raw.withColumn("unparseable_columns", names) \
        .where(F.size("unparseable_columns") > 0)


def unparseable_measure_report(raw: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS,
                               quarantined: DataFrame | None = None) -> DataFrame:
    """Per measure: NULL, blank, unparseable, distinct unparseable and parsed counts.

    The four counts come from one aggregate over the source. Distinct
    unparseable texts are counted from the (rare) unparseable values only:
    from ``quarantined`` (the output of :func:`quarantine_rows`) when given,
    so the source is not scanned again, else from the source.
    """
    flags = unparseable_flags(raw, measures)
    cols = list(flags)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [F.count_if(v.isNull()).cast("bigint").alias(f"nn{i}"),
                 F.count_if(v == "").cast("bigint").alias(f"nb{i}"),
                 F.count_if(flags[c]).cast("bigint").alias(f"nu{i}"),
                 F.count_if(_parsed(c).isNotNull()).cast("bigint").alias(f"np{i}")]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"nn{i}").alias("n_null"),
                        F.col(f"nb{i}").alias("n_blank"), F.col(f"nu{i}").alias("n_unparseable"),
                        F.col(f"np{i}").alias("n_parsed")) for i, c in enumerate(cols)]
    counts = raw.agg(*aggs).select(F.inline(F.array(*structs)))
    if quarantined is not None:
        bad = quarantined.select(F.explode(F.array(*[
            F.when(F.array_contains("unparseable_columns", c),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")))
            for c in cols])).alias("b"))
    else:
        bad = raw.select(F.explode(F.array(*[
            F.when(flags[c], F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")))
            for c in cols])).alias("b"))
    bad = bad.where(F.col("b").isNotNull()).select("b.*")
    distinct = bad.groupBy("column_name").agg(
        F.count_distinct("text").cast("bigint").alias("n_distinct_unparseable"))
    return counts.join(distinct, "column_name", "left").select(
        "column_name", "n_null", "n_blank", "n_unparseable",
        F.coalesce("n_distinct_unparseable", F.lit(0)).cast("bigint").alias("n_distinct_unparseable"),
        "n_parsed")


def subset_measure_violations(clean: DataFrame, pairs=SUBSET_PAIRS) -> DataFrame:
    """Clean rows where an age 65+ measure exceeds the total it is part of."""
    checks = [F.when(F.col(part) > F.col(total), F.struct(
        F.lit(total).alias("measure"), F.col(total).cast("double").alias("total_value"),
        F.col(part).cast("double").alias("ge65_value"))) for part, total in pairs]
    return clean.select(RELEASE, NPI, BRAND, F.explode(F.array(*checks)).alias("v")) \
        .where(F.col("v").isNotNull()) \
        .select(RELEASE, NPI, BRAND, "v.measure", "v.total_value", "v.ge65_value")


def state_fips_mismatch(clean: DataFrame, state_codes: DataFrame) -> DataFrame:
    """(state, FIPS) combinations whose FIPS differs from the reference's code.

    Rows are grouped first, so only the distinct combinations meet the
    reference table. NULL on either side counts as a mismatch.
    """
    combos = clean.groupBy(STATE, FIPS).agg(F.count(F.lit(1)).cast("bigint").alias("num_records"))
    ref = state_codes.select(F.col("state_abbrev").alias(STATE),
                             F.col("state_fips").alias("expected_fips"))
    joined = combos.join(ref, STATE, "left")
    same = F.col(FIPS).isNotNull() & F.col("expected_fips").isNotNull() & \
        (F.col(FIPS) == F.col("expected_fips"))
    return joined.where(~same).select(STATE, FIPS, "expected_fips", "num_records")


def text_variant_report(raw: DataFrame, columns: Sequence[str] = (BRAND, GENERIC)) -> DataFrame:
    """Drug names that arrive in several raw spellings merged by cleaning.

    Raw values are first counted per (column, raw text), combining copies on
    the map side; only distinct spellings then move to the per-name grouping.
    """
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns
    ])).alias("s")).select("s.*").where(F.col("raw").isNotNull())
    spellings = stacked.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy("column_name", normalize_name(F.col("raw")).alias("clean_value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_raw_variants"),
        F.sum("n").cast("bigint").alias("num_records")
    ).where(F.col("n_raw_variants") > 1)


def npi_name_conflicts(clean: DataFrame) -> DataFrame:
    """Prescriber ids that appear with more than one cleaned name pair."""
    names = clean.groupBy(NPI, "Prscrbr_Last_Org_Name", "Prscrbr_First_Name") \
        .agg(F.count(F.lit(1)).alias("n"))
    return names.groupBy(NPI).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_name_variants"),
        F.sum("n").cast("bigint").alias("num_records")
    ).where(F.col("n_name_variants") > 1)


def clean_with_reasons(raw: DataFrame, state_codes: DataFrame, pairs=SUBSET_PAIRS) -> DataFrame:
    """The clean claims table with ``reasons``, the checks that each record fails.

    'unparseable_measure': a landed row behind the record has text for a measure that is no
    number. 'subset_exceeds_total': an age 65+ measure exceeds the total it is part of.
    'state_fips_mismatch': the reference knows the state, but with another FIPS code.
    Blanked values and unknown states fail no check.
    """
    unparseable = reduce(or_, unparseable_flags(raw).values())
    marked = clean_with_signs(raw, {"_unparseable": unparseable})
    known = state_codes.where(F.col("state_fips").isNotNull()).groupBy(F.col("state_abbrev").alias("_state")) \
        .agg(F.collect_set("state_fips").alias("_codes"))
    exceeds = reduce(or_, [F.coalesce(F.col(part) > F.col(total), F.lit(False)) for part, total in pairs])
    checks = {"unparseable_measure": F.col("_unparseable"), "subset_exceeds_total": exceeds,
              "state_fips_mismatch": ~F.array_contains("_codes", F.col(FIPS))}
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))
    return marked.join(known, F.col(STATE) == F.col("_state"), "left").withColumn("reasons", reasons) \
        .drop("_unparseable", "_state", "_codes")
