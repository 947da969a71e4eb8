"""Drugs that the same prescribers use together."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsflow.schema import GENERIC, NPI
from claimsflow.session import ensure_checkpoint_dir


def drug_combinations(clean: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Sets of two or more drugs that at least ``min_share`` of all prescribers use.

    ``share`` is the share of prescribers with any drug who use all of the set; ``lift`` compares
    it with what chance alone would give. FP-growth finds the sets without testing all
    combinations. The prescribers' drugs and the sets found are checkpointed, so that later
    steps don't clean or search again.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    users = clean.where(F.col(GENERIC).isNotNull()).groupBy(NPI).agg(F.collect_set(GENERIC).alias("items")).checkpoint()
    base = users.count()
    schema = "drugs array<string>, n_prescribers bigint, share double, lift double"
    if not base:
        return clean.sparkSession.createDataFrame([], schema)
    needed = max(1, int((Decimal(str(min_share)) * base).to_integral_value(ROUND_CEILING)))
    # Half a prescriber below the exact number, so that no rounding error shifts the limit.
    sets = FPGrowth(minSupport=(needed - 0.5) / base).fit(users).freqItemsets.select(
        F.sort_array("items").alias("drugs"), F.col("freq").alias("n_prescribers")).checkpoint()
    single = sets.where(F.size("drugs") == 1).select(F.col("drugs")[0].alias("drug"), F.col("n_prescribers").alias("n"))
    together = sets.where(F.size("drugs") > 1)
    chance = together.select("drugs", F.explode("drugs").alias("drug")).join(single, "drug").groupBy("drugs").agg(
        F.sort_array(F.collect_list("n")).alias("counts"))
    share = F.col("n_prescribers") / F.lit(base)
    expected = F.aggregate("counts", F.lit(1.0), lambda product, n: product * n / F.lit(base))
    return together.join(chance, "drugs").select("drugs", "n_prescribers", share.alias("share"),
                                                 (share / expected).alias("lift"))
