"""Models over the clean claims table.

* Specialty prediction: multinomial naive Bayes over each prescriber's drug
  mix, trained and scored with joins and grouped sums. Only (specialty,
  drug) pairs that occur are scored, so no prescriber is paired with every
  specialty.
* Suppressed-claims estimate: a blanked claim count estimated from the
  row's other measures and the drug's typical ratios.
* Drug-mix clusters: k-means (Spark ML) on prescribers' drug-presence
  vectors.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsflow.operators.cleaning import (coerce_numeric, exclude_suppressed, flag_suppressed,
                                           normalize_text, record_columns)
from claimsflow.operators.joins import join_on_keys
from claimsflow.schema import BRAND, CLAIMS, COST, GENERIC, NPI, RELEASE, SPECIALTY, SUPPRESSED

UNKNOWN_SPECIALTY = "Unknown Supplier/Provider Specialty"


def prescriber_labels(clean: DataFrame) -> DataFrame:
    """Each prescriber's most frequent specialty as stored (ties to the smaller text)."""
    counts = clean.groupBy(NPI, SPECIALTY).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(NPI).agg(
        F.min_by(SPECIALTY, F.struct(-F.col("n"), F.col(SPECIALTY).isNull(), F.col(SPECIALTY))).alias("label"))


def drug_mix(clean: DataFrame) -> DataFrame:
    """(prescriber, cleaned generic, rows) for every row with a generic name."""
    return clean.where(F.col(GENERIC).isNotNull()).groupBy(NPI, GENERIC) \
        .agg(F.count(F.lit(1)).cast("double").alias("cnt"))


def is_test_prescriber(npi: F.Column) -> F.Column:
    """Held-out prescribers: ids ending in 0 or 5."""
    return F.substring(npi, -1, 1).isin("0", "5")


def specialty_prediction(clean: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Predict each held-out prescriber's specialty from its drug mix."""
    labels = prescriber_labels(clean).where(
        F.col("label").isNotNull() & (F.col("label") != UNKNOWN_SPECIALTY))
    mix = drug_mix(clean)
    train = labels.where(~is_test_prescriber(F.col(NPI)))
    test = labels.where(is_test_prescriber(F.col(NPI)))

    train_mix = mix.join(train, NPI)
    n_train = train.count()
    vocab = mix.select(GENERIC).distinct().count()
    priors = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    class_words = train_mix.groupBy("label").agg(F.sum("cnt").alias("w_c"))
    classes = priors.join(class_words, "label", "left").select(
        "label",
        F.log(F.col("n_c") / F.lit(float(n_train))).alias("log_prior"),
        F.log(F.lit(smoothing) / (F.coalesce("w_c", F.lit(0.0)) + F.lit(smoothing * vocab)))
        .alias("log_unseen"))
    pairs = train_mix.groupBy("label", GENERIC).agg(F.sum("cnt").alias("w")) \
        .select("label", GENERIC,
                (F.log(F.col("w") + F.lit(smoothing)) - F.lit(math.log(smoothing))).alias("lift"))

    test_mix = mix.join(test.select(NPI), NPI)
    sizes = test_mix.groupBy(NPI).agg(F.sum("cnt").alias("n_words"))
    seen = test_mix.join(pairs, GENERIC).groupBy(NPI, "label") \
        .agg(F.sum(F.col("cnt") * F.col("lift")).alias("seen_score"))
    scored = seen.join(sizes, NPI).join(classes, "label").select(
        NPI, "label",
        (F.col("log_prior") + F.col("n_words") * F.col("log_unseen") + F.col("seen_score"))
        .alias("score"))
    best = scored.groupBy(NPI).agg(
        F.min_by("label", F.struct(-F.col("score"), F.col("label"))).alias("predicted_type"))
    # Prescribers sharing no drug with any training prescriber get the most
    # common training label.
    fallback = priors.orderBy(F.desc("n_c"), "label").select("label").first()
    default = fallback["label"] if fallback else None
    return test.join(best, NPI, "left").select(
        NPI, F.col("label").alias("actual_type"),
        F.coalesce("predicted_type", F.lit(default)).alias("predicted_type"))


def claim_ratios(clean: DataFrame, keys=(GENERIC,)) -> DataFrame:
    """Per drug, from rows with a known claim count: fills, days and cost per claim."""
    known = exclude_suppressed(clean).where(F.col(CLAIMS) > 0)

    def ratio(measure: str) -> F.Column:
        has = F.col(measure).isNotNull()
        return (F.sum(F.when(has, F.col(measure))).cast("double")
                / F.sum(F.when(has, F.col(CLAIMS))).cast("double"))

    return known.groupBy(*keys).agg(
        ratio("Tot_30day_Fills").alias("fills_per_claim"),
        ratio("Tot_Day_Suply").alias("days_per_claim"),
        ratio(COST).alias("cost_per_claim"))


def estimate_claims(rows: DataFrame, ratios: DataFrame, low: float | None = 1.0,
                    high: float | None = 10.0) -> DataFrame:
    """Estimated claim count per row from 30-day fills, else days supplied,
    else cost, divided by the drug's per-claim ratio; clipped to [low, high]."""
    joined = join_on_keys(rows, ratios, [GENERIC], "left")
    by_fills = F.col("Tot_30day_Fills").cast("double") / F.col("fills_per_claim")
    by_days = F.col("Tot_Day_Suply").cast("double") / F.col("days_per_claim")
    by_cost = F.col(COST).cast("double") / F.col("cost_per_claim")
    raw = F.coalesce(by_fills, by_days, by_cost)
    method = F.when(by_fills.isNotNull(), "fills").when(by_days.isNotNull(), "days_supplied") \
        .when(by_cost.isNotNull(), "cost")
    est = raw
    if low is not None:
        est = F.greatest(est, F.lit(low))
    if high is not None:
        est = F.least(est, F.lit(high))
    return joined.withColumn("estimated_claims", F.round(est).cast("bigint")) \
        .withColumn("estimate_method", method)


def suppressed_claims_estimate(raw: DataFrame) -> DataFrame:
    """Estimate the claim count of each suppressed row, with the measure it came from.

    The source blanks counts from 1 to 10, so estimates of blanked counts stay in
    that range. Counts that arrived as unparseable text may be of any size.
    """
    blanked = F.coalesce(F.trim(CLAIMS) == "", F.lit(True))
    parsed = normalize_text(coerce_numeric(raw.withColumn("blanked", blanked)))
    records = record_columns(parsed.drop("blanked"))
    clean = flag_suppressed(parsed.groupBy(*records).agg(F.bool_or("blanked").alias("blanked")))
    estimated = estimate_claims(clean.where(F.col(SUPPRESSED)), claim_ratios(clean), high=None)
    estimate = F.when(F.col("blanked"), F.least("estimated_claims", F.lit(10))).otherwise(F.col("estimated_claims"))
    return estimated.select(RELEASE, NPI, BRAND, GENERIC, "Tot_30day_Fills", "Tot_Day_Suply",
                            COST, F.when(F.col("estimated_claims").isNotNull(), estimate).alias("estimated_claims"),
                            "estimate_method")


def prescriber_drug_clusters(clean: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster prescribers by the set of generics they prescribe.

    Each prescriber's distinct generics (at most the drug vocabulary) become
    a sparse presence vector, L2-normalized, clustered with k-means.
    """
    drugs = clean.where(F.col(GENERIC).isNotNull()).select(NPI, GENERIC).distinct() \
        .groupBy(NPI).agg(F.collect_list(GENERIC).alias("drugs"))
    counted = exclude_suppressed(clean).groupBy(NPI).agg(
        F.sum(CLAIMS).cast("bigint").alias("total_claims"))
    vocabulary = clean.agg(F.count_distinct(GENERIC)).first()[0]
    vectors = CountVectorizer(inputCol="drugs", outputCol="presence", binary=True, vocabSize=max(1, vocabulary)) \
        .fit(drugs).transform(drugs)
    vectors = Normalizer(inputCol="presence", outputCol="features").transform(vectors)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id").fit(vectors)
    assigned = model.transform(vectors).select(
        NPI, F.col("cluster_id").cast("int"), F.size("drugs").cast("bigint").alias("n_drugs"))
    return assigned.join(counted, NPI, "left")
