"""Reports over the clean claims table.

Every report takes the clean table (see ``clean_claims``). Reports about
volume use only rows with a known claim count (``exclude_suppressed``).
Sums of amounts stay DECIMAL until they are rounded, so totals are exact;
ratios and percentages are rounded with exact integer arithmetic.
Grouped reports aggregate partially on the map side, so a hot group costs
one partial row per task, not a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsflow.functions.rounding import round_ratio, rounded_amount
from claimsflow.operators.cleaning import exclude_suppressed
from claimsflow.operators.joins import join_on_keys
from claimsflow.operators.order_stats import nearest_rank
from claimsflow.session import ensure_checkpoint_dir
from claimsflow.schema import (BRAND, CLAIMS, COST, GENERIC, NPI, RELEASE, SPECIALTY, STATE,
                               SUPPRESSED)


def _claims_sum():
    return F.sum(CLAIMS).cast("bigint")


def _records():
    return F.count(F.lit(1)).cast("bigint")


def row_count(clean: DataFrame) -> DataFrame:
    """All clean rows, suppressed ones included."""
    return clean.agg(_records().alias("row_count"))


def suppressed_pct(clean: DataFrame) -> DataFrame:
    """Percent of clean rows flagged as suppressed, two places; NULL when empty."""
    return clean.agg(F.count_if(F.col(SUPPRESSED)).alias("s"), _records().alias("n")) \
        .select(round_ratio(F.col("s"), F.col("n"), 2, 100).alias("pct_suppressed"))


def total_cost_and_claims(clean: DataFrame) -> DataFrame:
    """Exact cost total (two places) and claim total over counted rows."""
    return exclude_suppressed(clean).agg(
        rounded_amount(F.sum(COST)).alias("total_drug_cost"),
        _claims_sum().alias("total_claims"))


def grouped_totals(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of counted rows: total_claims, exact total_cost, num_records."""
    return exclude_suppressed(clean).groupBy(*keys).agg(
        _claims_sum().alias("total_claims"),
        rounded_amount(F.sum(COST)).alias("total_cost"),
        _records().alias("num_records"))


def cost_by_state(clean: DataFrame) -> DataFrame:
    """Cost and records for every state as stored (NULL and case variants apart)."""
    return grouped_totals(clean, [STATE]).select(STATE, "total_cost", "num_records")


def top_states_by_cost(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` costliest states; NULL totals last, ties to the first state."""
    return cost_by_state(clean).orderBy(F.desc_nulls_last("total_cost"),
                                        F.asc_nulls_last(STATE)).limit(k)


def claims_by_type(clean: DataFrame) -> DataFrame:
    """Claims and records for every specialty as stored."""
    return grouped_totals(clean, [SPECIALTY]).select(SPECIALTY, "total_claims", "num_records")


def top_types_by_claims(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` specialties with the most claims; ties to the first specialty."""
    return claims_by_type(clean).orderBy(F.desc_nulls_last("total_claims"),
                                         F.asc_nulls_last(SPECIALTY)).limit(k)


def table_overview(clean: DataFrame) -> DataFrame:
    """Size, exact distinct prescribers and states, and suppression, in one row."""
    return clean.agg(
        _records().alias("total_rows"),
        F.count_distinct(NPI).alias("unique_prescribers"),
        F.count_distinct(STATE).alias("states_represented"),
        F.count_if(F.col(SUPPRESSED)).cast("bigint").alias("suppressed_rows"),
    ).withColumn("pct_suppressed",
                 round_ratio(F.col("suppressed_rows"), F.col("total_rows"), 2, 100))


def brand_breakdown(clean: DataFrame) -> DataFrame:
    """Records, claims and cost per brand, costliest first, then by brand."""
    return grouped_totals(clean, [BRAND]) \
        .select(BRAND, "num_records", "total_claims", "total_cost") \
        .orderBy(F.desc_nulls_last("total_cost"), F.asc_nulls_last(BRAND))


def avg_cost_per_claim(clean: DataFrame) -> DataFrame:
    """Ratio of sums: total cost over total claims, two places."""
    return exclude_suppressed(clean).agg(F.sum(COST).alias("c"), F.sum(CLAIMS).alias("n")) \
        .select(round_ratio(F.col("c"), F.col("n")).alias("avg_cost_per_claim"))


def top_records_by_claims(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` individual counted rows with the most claims."""
    return exclude_suppressed(clean).select(
        NPI, "Prscrbr_Last_Org_Name", STATE, CLAIMS, F.col(COST).cast("double").alias(COST),
        F.col(COST).alias("_exact_cost")
    ).orderBy(F.desc_nulls_last(CLAIMS), F.asc_nulls_last(NPI),
              F.asc_nulls_last("Prscrbr_Last_Org_Name"), F.asc_nulls_last(STATE),
              F.asc_nulls_last("_exact_cost")).limit(k).drop("_exact_cost")


def brand_claim_share(clean: DataFrame) -> DataFrame:
    """Each brand's percent of all counted claims.

    The grand total comes from a window over one row per brand, so the
    window's single partition holds only the brand list.
    """
    per_brand = exclude_suppressed(clean).groupBy(BRAND).agg(_claims_sum().alias("total_claims"))
    everything = Window.partitionBy()
    return per_brand.select(
        BRAND, "total_claims",
        round_ratio(F.col("total_claims"), F.sum("total_claims").over(everything), 2, 100)
        .alias("pct_claims"))


def state_type_totals(clean: DataFrame) -> DataFrame:
    """Claims, cost and records per (state, specialty) pair as stored."""
    return grouped_totals(clean, [STATE, SPECIALTY]) \
        .select(STATE, SPECIALTY, "total_claims", "total_cost", "num_records")


def yearly_brand_trend(clean: DataFrame, releases: DataFrame) -> DataFrame:
    """Claims and cost per (data year, brand) with the change from the year before."""
    years = releases.select(RELEASE, F.col("data_year").cast("int").alias("data_year"))
    dated = exclude_suppressed(clean).join(years, RELEASE)
    per_year = dated.groupBy("data_year", BRAND).agg(
        _claims_sum().alias("total_claims"),
        F.sum(COST).alias("_cost"))
    previous = per_year.select((F.col("data_year") + 1).alias("data_year"), BRAND,
                               F.col("_cost").alias("_prev"))
    joined = join_on_keys(per_year, previous, ["data_year", BRAND], "left")
    return joined.select(
        "data_year", BRAND, "total_claims",
        rounded_amount(F.col("_cost")).alias("total_cost"),
        rounded_amount(F.col("_prev")).alias("prev_year_cost"),
        round_ratio(F.round(F.col("_cost"), 2) - F.round(F.col("_prev"), 2),
                    F.round(F.col("_prev"), 2), 2, 100).alias("cost_change_pct"))


def top_prescribers_by_claims(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` prescribers with the most claims over all drugs and releases."""
    per_npi = exclude_suppressed(clean).groupBy(NPI).agg(
        _claims_sum().alias("total_claims"),
        rounded_amount(F.sum(COST)).alias("total_cost"),
        _records().alias("num_records"),
        F.count_distinct(GENERIC).cast("bigint").alias("n_drugs"))
    return per_npi.orderBy(F.desc_nulls_last("total_claims"), F.asc_nulls_last(NPI)).limit(k)


def claims_concentration(clean: DataFrame, top_pcts: Sequence[int] = (1, 5, 10, 25, 50)) -> DataFrame:
    """Share of all claims held by the busiest p percent of prescribers.

    The sum of the top n values is computed without ranking every prescriber:
    with t the n-th largest total (an exact order statistic), it is the sum of
    totals above t plus t for each remaining place. Ties at the cut therefore
    do not change the sum. The per-prescriber totals are checkpointed once
    and every pass reads them.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    per_npi = exclude_suppressed(clean).groupBy(NPI).agg(_claims_sum().alias("c")) \
        .checkpoint(eager=True)
    totals = per_npi.agg(F.count(F.lit(1)).alias("n"), F.sum("c").alias("s")).first()
    n_npi, all_claims = int(totals["n"]), totals["s"]
    spark = clean.sparkSession
    schema = "top_pct int, n_prescribers bigint, claims_share_pct double"
    if n_npi == 0:
        return spark.createDataFrame([], schema)
    cuts = {p: -(-p * n_npi // 100) for p in top_pcts}
    quantiles = {f"q{p}": Fraction(n_npi - cuts[p] + 1, n_npi) for p in top_pcts}
    ranked = nearest_rank(per_npi.withColumn("_all", F.lit(1)), ["_all"], "c", quantiles).first()
    thresholds = {p: int(ranked[f"q{p}"]) for p in top_pcts}
    sums = per_npi.agg(*[
        F.sum(F.when(F.col("c") > thresholds[p], F.col("c"))).alias(f"s{p}") for p in top_pcts
    ] + [F.count_if(F.col("c") > thresholds[p]).alias(f"k{p}") for p in top_pcts])
    rows = [
        F.struct(F.lit(p).alias("top_pct"), F.lit(cuts[p]).cast("bigint").alias("n_prescribers"),
                 (F.coalesce(F.col(f"s{p}"), F.lit(0))
                  + (F.lit(cuts[p]) - F.col(f"k{p}")) * F.lit(thresholds[p])).alias("top"))
        for p in top_pcts]
    return sums.select(F.inline(F.array(*rows))).select(
        "top_pct", "n_prescribers",
        round_ratio(F.col("top"), F.lit(all_claims).cast("bigint"), 2, 100).alias("claims_share_pct"))


def suppression_by_state(clean: DataFrame) -> DataFrame:
    """Rows, suppressed rows and their percent per state as stored."""
    return clean.groupBy(STATE).agg(
        _records().alias("num_records"),
        F.count_if(F.col(SUPPRESSED)).cast("bigint").alias("suppressed_rows")
    ).withColumn("pct_suppressed",
                 round_ratio(F.col("suppressed_rows"), F.col("num_records"), 2, 100))


def senior_share_by_brand(clean: DataFrame) -> DataFrame:
    """Share of each brand's claims for beneficiaries 65 and over, where shown."""
    shown = F.col("GE65_Tot_Clms").isNotNull()
    per_brand = exclude_suppressed(clean).groupBy(BRAND).agg(
        F.count_if(shown).cast("bigint").alias("rows_shown"),
        F.count_if(~shown).cast("bigint").alias("rows_blanked"),
        F.sum(F.when(shown, F.col(CLAIMS))).cast("bigint").alias("claims_shown"),
        F.sum("GE65_Tot_Clms").cast("bigint").alias("ge65_claims"))
    return per_brand.withColumn("ge65_share_pct",
                                round_ratio(F.col("ge65_claims"), F.col("claims_shown"), 2, 100))


def cost_per_claim_by_brand(clean: DataFrame) -> DataFrame:
    """Per brand: claims, exact cost and cost per claim as a ratio of sums."""
    return exclude_suppressed(clean).groupBy(BRAND).agg(
        _claims_sum().alias("total_claims"), F.sum(COST).alias("_cost")
    ).select(BRAND, "total_claims", rounded_amount(F.col("_cost")).alias("total_cost"),
             round_ratio(F.col("_cost"), F.col("total_claims")).alias("avg_cost_per_claim"))


def cost_per_claim_rows(clean: DataFrame) -> DataFrame:
    """Counted rows with a known cost and positive claims, with their ratio."""
    return exclude_suppressed(clean).where(F.col(COST).isNotNull() & (F.col(CLAIMS) > 0)) \
        .withColumn("cost_per_claim", (F.col(COST) / F.col(CLAIMS)).cast("double"))


def cost_per_claim_quantiles(clean: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of row cost per claim per generic."""
    stats = nearest_rank(cost_per_claim_rows(clean), [GENERIC], "cost_per_claim",
                         {"p50": Fraction(1, 2), "p90": Fraction(9, 10)})
    return stats.select(GENERIC, F.col("n").alias("n_rows"), "p50", "p90")


def cost_outlier_rows(clean: DataFrame, factor: float = 10) -> DataFrame:
    """Rows whose cost per claim is over ``factor`` times, or under 1/``factor``
    of, the nearest-rank median of the same release and brand.

    The comparison cross-multiplies exact decimals (row cost and claims
    against the median row's cost and claims), so no rounding can flip it.
    """
    rows = cost_per_claim_rows(clean)
    keys = [RELEASE, BRAND]
    medians = nearest_rank(rows, keys, "cost_per_claim", {"med": Fraction(1, 2)},
                           payload=[COST, CLAIMS])
    joined = join_on_keys(rows, medians.select(*keys, "med", f"med_{COST}", f"med_{CLAIMS}"), keys)
    f = F.lit(str(factor)).cast("decimal(20,6)")
    row_side = F.col(COST) * F.col(f"med_{CLAIMS}")
    med_side = F.col(f"med_{COST}") * F.col(CLAIMS)
    outlier = (row_side > f * med_side) | (row_side * f < med_side)
    return joined.where(outlier).select(
        RELEASE, NPI, BRAND, GENERIC, CLAIMS, F.col(COST).cast("double").alias(COST),
        "cost_per_claim", F.col("med").alias("group_median"))


def top_generics_by_cost(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` costliest generics with claims, records and distinct prescribers."""
    per_generic = exclude_suppressed(clean).groupBy(GENERIC).agg(
        rounded_amount(F.sum(COST)).alias("total_cost"),
        _claims_sum().alias("total_claims"),
        _records().alias("num_records"),
        F.count_distinct(NPI).cast("bigint").alias("n_prescribers"))
    return per_generic.orderBy(F.desc_nulls_last("total_cost"),
                               F.asc_nulls_last(GENERIC)).limit(k)


def top_drugs_per_type(clean: DataFrame, k: int = 3) -> DataFrame:
    """For each specialty, its ``k`` generics with the most claims.

    The window runs over pre-aggregated (specialty, generic) rows, so each
    partition holds one specialty's drug list, not its claim rows.
    """
    pairs = exclude_suppressed(clean).groupBy(SPECIALTY, GENERIC).agg(
        _claims_sum().alias("total_claims"))
    order = Window.partitionBy(SPECIALTY).orderBy(F.desc_nulls_last("total_claims"),
                                                  F.asc_nulls_last(GENERIC))
    return pairs.withColumn("drug_rank", F.row_number().over(order).cast("int")) \
        .where(F.col("drug_rank") <= k) \
        .select(SPECIALTY, "drug_rank", GENERIC, "total_claims")


def brand_share_within_generic(clean: DataFrame) -> DataFrame:
    """Each brand's percent of its generic drug's counted claims, with cost.

    Shows how a drug's volume splits over the brands that sell it. The window
    runs over pre-aggregated (generic, brand) rows, one partition per generic.
    """
    pairs = exclude_suppressed(clean).groupBy(GENERIC, BRAND).agg(
        _claims_sum().alias("total_claims"), F.sum(COST).alias("_cost"))
    per_generic = Window.partitionBy(GENERIC)
    return pairs.select(
        GENERIC, BRAND, "total_claims", rounded_amount(F.col("_cost")).alias("total_cost"),
        round_ratio(F.col("total_claims"), F.sum("total_claims").over(per_generic), 2, 100)
        .alias("pct_of_generic_claims"))
