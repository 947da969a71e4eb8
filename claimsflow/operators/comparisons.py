"""Comparisons over years, peers and selections, and of landed with served rows.

Each starts with a grouping that combines rows before they are shuffled, so that a
hot drug or an active prescriber costs one partial row per task. Windows run over
those groups: a prescriber's years, or the drugs of one year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsflow.functions.rounding import rounded_amount
from claimsflow.operators.cleaning import exclude_suppressed
from claimsflow.operators.joins import join_on_keys
from claimsflow.schema import BRAND, CLAIMS, COST, GENERIC, NPI, RELEASE, SPECIALTY, STATE, SUPPRESSED
from claimsflow.session import ensure_checkpoint_dir

# Attributes of a prescriber, as SQL expressions over clean rows.
PRESCRIBER_ATTRIBUTES = {
    "last_org_name": "Prscrbr_Last_Org_Name",
    "first_name": "Prscrbr_First_Name",
    "state": f"upper({STATE})",
    "specialty": SPECIALTY,
}


def _with_year(clean: DataFrame, releases: DataFrame) -> DataFrame:
    """Clean rows of known releases with their data year."""
    return clean.join(releases.select(RELEASE, F.col("data_year").cast("int").alias("data_year")), RELEASE)


def prescriber_history(clean: DataFrame, releases: DataFrame) -> DataFrame:
    """Versions of each prescriber's name, state and specialty, with the years they held.

    An attribute of a year is its most frequent known value (ties to the smaller
    text), else that of the latest earlier year that has one. Years without rows do
    not end a version.
    """
    names = list(PRESCRIBER_ATTRIBUTES)
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.expr(sql).alias("value"))
                                 for n, sql in PRESCRIBER_ATTRIBUTES.items()])).alias("a")
    counts = _with_year(clean, releases).select(NPI, "data_year", values) \
        .groupBy(NPI, "data_year", "a.name", "a.value").agg(F.count(F.lit(1)).alias("n"))

    def usual(name: str) -> Column:
        known = (F.col("name") == name) & F.col("value").isNotNull()
        return F.min_by("value", F.when(known, F.struct(-F.col("n"), F.col("value")))).alias(name)

    years = counts.groupBy(NPI, "data_year").agg(*[usual(n) for n in names])
    in_order = Window.partitionBy(NPI).orderBy("data_year")
    filled = years.select(NPI, "data_year", F.struct(
        *[F.last(n, ignorenulls=True).over(in_order).alias(n) for n in names]).alias("held"))
    changed = ~F.col("held").eqNullSafe(F.lag("held").over(in_order))
    runs = filled.withColumn("changed", changed.cast("int")) \
        .withColumn("run", F.sum("changed").over(in_order)) \
        .withColumn("latest", F.max("data_year").over(Window.partitionBy(NPI)))
    return runs.groupBy(NPI, "run", "held").agg(
        F.min("data_year").alias("valid_from"), F.max("data_year").alias("valid_to"),
        F.max("latest").alias("latest")).select(
            NPI, "valid_from", "valid_to", "held.*", (F.col("valid_to") == F.col("latest")).alias("is_current"))


def dashboard_cube(clean: DataFrame) -> DataFrame:
    """Totals for every combination of state, specialty and brand, with all subtotals.

    ``by_state``, ``by_type`` and ``by_brand`` say which columns a row is grouped by;
    they tell a subtotal from the group of rows that lack the value.
    """
    per_prescriber = exclude_suppressed(clean).groupBy(STATE, SPECIALTY, BRAND, NPI).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(CLAIMS).alias("claims"), F.sum(COST).alias("cost"))
    return per_prescriber.cube(STATE, SPECIALTY, BRAND).agg(
        (F.grouping(STATE) == 0).alias("by_state"), (F.grouping(SPECIALTY) == 0).alias("by_type"),
        (F.grouping(BRAND) == 0).alias("by_brand"),
        F.sum("rows").cast("bigint").alias("num_records"), F.sum("claims").cast("bigint").alias("total_claims"),
        rounded_amount(F.sum("cost")).alias("total_cost"),
        F.count_distinct(NPI).alias("n_prescribers")).select(
            "by_state", "by_type", "by_brand", STATE, SPECIALTY, BRAND,
            "num_records", "total_claims", "total_cost", "n_prescribers")


def record_digest(df: DataFrame) -> Column:
    """SHA-256 of all columns of a row; lengths keep values apart, and NULL differs from every text."""
    texts = [F.col(f"`{c}`").cast("string") for c in df.columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]), 256))


def release_completeness(fetches: DataFrame, raw: DataFrame, releases: DataFrame) -> DataFrame:
    """Per release, rows landed against rows served, page by page.

    A page was served what its latest good fetch held. Landed rows that differ only
    in when they landed count once. A surplus on one page never fills a gap on another.
    Rows are told apart by their digests, so that no whole row is shuffled.
    """
    good = (F.col("http_status") == 200) & F.col("n_objects").isNotNull()
    served = fetches.groupBy(RELEASE, "page_offset").agg(
        F.max_by("n_objects", F.when(good, F.struct("fetched_at", "fetch_id"))).alias("served"),
        F.lit(True).alias("logged"))
    received = raw.drop("landed_at")
    landed = received.select(RELEASE, "page_offset", record_digest(received).alias("digest")).distinct().groupBy(RELEASE, "page_offset").agg(F.count(F.lit(1)).alias("landed"))
    gap = F.greatest(F.col("served") - F.coalesce("landed", F.lit(0)), F.lit(0))
    per_release = served.join(landed, [RELEASE, "page_offset"], "full_outer").groupBy(RELEASE).agg(
        F.sum("served").alias("served_rows"), F.sum("landed").alias("landed_rows"),
        F.sum(F.when(F.col("served").isNotNull(), gap)).alias("missing_rows"),
        F.count_if(F.col("logged") & F.col("served").isNull()).alias("failed_pages"),
        F.count("logged").alias("pages"))
    counts = ["served_rows", "landed_rows", "missing_rows", "failed_pages"]
    return releases.select(RELEASE).distinct().join(per_release, RELEASE, "full_outer") \
        .na.fill(0, counts + ["pages"]) \
        .select(RELEASE, *[F.col(c).cast("bigint").alias(c) for c in counts],
                ((F.col("pages") > 0) & (F.col("missing_rows") == 0) & (F.col("failed_pages") == 0))
                .alias("is_complete"))


def drug_growth_drivers(clean: DataFrame, releases: DataFrame) -> DataFrame:
    """Each drug's cost change from the year before, split by new, lost and retained prescribers.

    Years whose previous year has no clean rows are left out.
    """
    known_cost = F.sum(F.when(~F.col(SUPPRESSED), F.col(COST)))
    per_year = _with_year(clean, releases).groupBy(NPI, GENERIC, "data_year").agg(
        F.coalesce(known_cost, F.lit(0)).alias("cost"))
    # A year's rows are "now" for that year and "before" for the next.
    sides = F.explode(F.array(
        F.struct(F.col("data_year").alias("year"), F.col("cost").alias("now"), F.lit(None).alias("before")),
        F.struct((F.col("data_year") + 1).alias("year"), F.lit(None).alias("now"), F.col("cost").alias("before"))))
    pairs = per_year.select(NPI, GENERIC, sides.alias("s")).groupBy(NPI, GENERIC, "s.year").agg(
        F.max("s.now").alias("now"), F.max("s.before").alias("before"))
    new, lost = F.col("before").isNull(), F.col("now").isNull()
    zero = F.lit(0)
    drugs = pairs.groupBy(F.col("year").alias("data_year"), GENERIC).agg(
        F.count_if(new).alias("n_new"), F.count_if(lost).alias("n_lost"),
        F.count_if(~new & ~lost).alias("n_retained"),
        F.sum(F.when(new, F.col("now")).otherwise(zero)).alias("new_cost"),
        F.sum(F.when(lost, F.col("before")).otherwise(zero)).alias("lost_cost"),
        F.sum(F.when(~new & ~lost, F.col("now") - F.col("before")).otherwise(zero)).alias("retained_change"))
    year = Window.partitionBy("data_year")
    both = ((F.sum(F.col("n_new") + F.col("n_retained")).over(year) > 0)
            & (F.sum(F.col("n_lost") + F.col("n_retained")).over(year) > 0))
    return drugs.withColumn("both", both).where("both").select(
        "data_year", GENERIC, "n_new", "n_lost", "n_retained",
        *[F.col(c).cast("double").alias(c) for c in ("new_cost", "lost_cost", "retained_change")],
        (F.col("new_cost") - F.col("lost_cost") + F.col("retained_change")).cast("double").alias("cost_change"))


def prescriber_cost_index(clean: DataFrame) -> DataFrame:
    """Each prescriber's cost against what the same claims usually cost.

    The usual cost of a drug is its cost per claim over all its rows in the release.
    An index above 1 means dearer than peers for the same drugs.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    counted = exclude_suppressed(clean).where(F.col(COST).isNotNull() & (F.col(CLAIMS) > 0))
    mix = counted.groupBy(NPI, RELEASE, GENERIC).agg(
        F.sum(CLAIMS).alias("claims"), F.sum(COST).alias("cost")).checkpoint()
    usual = mix.groupBy(RELEASE, GENERIC).agg(
        (F.sum("cost").cast("double") / F.sum("claims").cast("double")).alias("usual"))
    totals = join_on_keys(mix, usual, [RELEASE, GENERIC]).groupBy(NPI).agg(
        F.sum("claims").cast("bigint").alias("total_claims"),
        F.sum("cost").cast("double").alias("actual_cost"),
        F.sum(F.col("claims") * F.col("usual")).alias("expected_cost"))
    return totals.withColumn("cost_index", F.when(
        F.col("expected_cost") != 0, F.try_divide("actual_cost", "expected_cost")))


def drug_cost_change_effects(clean: DataFrame, releases: DataFrame) -> DataFrame:
    """Each drug's cost change from the year before, split into volume, price and brand mix.

    Volume is the change in claims at last year's price. Price is this year's claims of
    each brand times the change of its price; a new brand has none. Mix is the rest. A
    price is cost per claim. Only rows with a known cost and claims count, and only drugs
    that have some in both years.
    """
    counted = exclude_suppressed(_with_year(clean, releases)).where(F.col(COST).isNotNull() & (F.col(CLAIMS) > 0))
    per_year = counted.groupBy(GENERIC, BRAND, "data_year").agg(
        F.struct(F.sum(CLAIMS).alias("claims"), F.sum(COST).alias("cost")).alias("total"))
    # A year's totals are "now" for that year and "before" for the next.
    sides = F.explode(F.array(
        F.struct(F.col("data_year").alias("year"), F.col("total").alias("now"), F.lit(None).alias("before")),
        F.struct((F.col("data_year") + 1).alias("year"), F.lit(None).alias("now"), F.col("total").alias("before"))))
    brands = per_year.select(GENERIC, BRAND, sides.alias("s")).groupBy(GENERIC, BRAND, "s.year").agg(
        F.max("s.now").alias("now"), F.max("s.before").alias("before"))

    def at_old_price(claims: Column, old_cost: Column, old_claims: Column) -> Column:
        """What the claims cost at the old price, to 15 places."""
        return (claims.cast("decimal(13,0)") * old_cost.cast("decimal(24,2)")).cast("decimal(25,2)") \
            / old_claims.cast("decimal(12,0)")

    price = F.when(F.col("before").isNotNull(), F.col("now.cost").cast("decimal(38,15)")
                   - at_old_price(F.col("now.claims"), F.col("before.cost"), F.col("before.claims")))
    drugs = brands.groupBy(F.col("year").alias("data_year"), GENERIC).agg(
        F.sum("now.claims").alias("claims"), F.sum("now.cost").alias("cost"),
        F.sum("before.claims").alias("old_claims"), F.sum("before.cost").alias("old_cost"),
        F.coalesce(F.sum(price), F.lit(0)).alias("price_effect")).where("claims > 0 AND old_claims > 0")
    split = drugs.withColumns({
        "cost_change": (F.col("cost") - F.col("old_cost")).cast("decimal(38,15)"),
        "volume_effect": at_old_price(F.col("claims") - F.col("old_claims"), F.col("old_cost"), F.col("old_claims")),
    }).withColumn("mix_effect", F.col("cost_change") - F.col("volume_effect") - F.col("price_effect"))
    # Thirds that add up to a half are a little off it; the first rounding mends that.
    return split.select("data_year", GENERIC, *[
        rounded_amount(F.round(c, 10)).alias(c) for c in ("cost_change", "volume_effect", "price_effect", "mix_effect")])
