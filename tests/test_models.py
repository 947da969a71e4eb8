"""Model quality on held-out data."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsflow.operators import cleaning, modeling
from claimsflow.schema import SOURCE_COLUMNS
from claimsflow.sources.tables import raw_claims


def test_specialty_prediction_beats_majority(spark, sf001):
    clean = cleaning.clean_claims(raw_claims(spark, sf001))
    pred = modeling.specialty_prediction(clean).collect()
    assert pred
    assert all(r["Prscrbr_NPI"][-1] in "05" for r in pred)
    accuracy = sum(r["actual_type"] == r["predicted_type"] for r in pred) / len(pred)
    counts = {}
    for r in pred:
        counts[r["actual_type"]] = counts.get(r["actual_type"], 0) + 1
    baseline = max(counts.values()) / len(pred)
    assert accuracy >= 0.40 and accuracy >= 2 * baseline


def test_claims_estimate_on_held_out_small_counts(spark, sf001):
    clean = cleaning.clean_claims(raw_claims(spark, sf001))
    ratios = modeling.claim_ratios(clean)
    known = clean.where(~F.col("is_suppressed") & F.col("Tot_Clms").between(11, 30))
    estimated = modeling.estimate_claims(known, ratios, low=None, high=None) \
        .where(F.col("estimated_claims").isNotNull())
    errors = estimated.select(F.abs(F.col("estimated_claims") - F.col("Tot_Clms")).alias("e"),
                              F.abs(F.col("Tot_Clms") - F.lit(20)).alias("b"))
    model_mae, baseline_mae = errors.agg(F.avg("e"), F.avg("b")).first()
    assert model_mae < baseline_mae
    out = modeling.suppressed_claims_estimate(raw_claims(spark, sf001))
    assert out.count() == clean.where("is_suppressed").count()
    assert out.agg(F.min("estimated_claims")).first()[0] >= 1


def test_only_blanked_counts_are_taken_for_small(spark):
    columns = list(SOURCE_COLUMNS)
    row = lambda npi, claims, fills: tuple({"Prscrbr_NPI": npi, "Gnrc_Name": "A", "Tot_Clms": claims,
                                            "Tot_30day_Fills": fills}.get(c) for c in columns)
    raw = spark.createDataFrame([row("1", "20", "20.0"), row("2", "1.234,0", "1200.0"), row("3", "", "12.0"),
                                 row("4", None, "3.0")], ", ".join(f"{c} string" for c in columns))
    out = modeling.suppressed_claims_estimate(raw.withColumn("release_id", F.lit("r")))
    assert {r["Prscrbr_NPI"]: r["estimated_claims"] for r in out.collect()} == {"2": 1200, "3": 10, "4": 3}


def test_clusters_are_more_cohesive_than_chance(spark, sf001):
    clean = cleaning.clean_claims(raw_claims(spark, sf001))
    clusters = modeling.prescriber_drug_clusters(clean, k=6)
    assert clusters.select("Prscrbr_NPI").distinct().count() == clusters.count()
    drugs = clean.where(F.col("Gnrc_Name").isNotNull()).select("Prscrbr_NPI", "Gnrc_Name").distinct()
    top = drugs.join(clusters, "Prscrbr_NPI").groupBy("cluster_id", "Gnrc_Name").count() \
        .groupBy("cluster_id").agg(F.max("count").alias("m"))
    sizes = clusters.groupBy("cluster_id").count()
    share = top.join(sizes, "cluster_id").agg(F.sum("m") / F.sum("count")).first()[0]
    overall = drugs.groupBy("Gnrc_Name").count().agg(F.max("count")).first()[0] / clusters.count()
    assert share > overall
