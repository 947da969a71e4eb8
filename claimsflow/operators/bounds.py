"""How high and how low claim totals can be, with the counts that privacy rules blank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsflow.operators.cleaning import clean_with_signs
from claimsflow.schema import BRAND, CLAIMS, STATE, SUPPRESSED

# A count is blanked when it lies between 1 and 10.
LARGEST_BLANKED = 10


def senior_bounds(highest: Column) -> tuple[Column, Column]:
    """Bounds of a record's claims for ages 65 and over, given the most claims it can have.

    Flag ``*`` means below 11. Flag ``#`` means 11 or more, hidden because the rest is below 11
    and above 0 and could be worked out from it.
    """
    known, flag = F.col("GE65_Tot_Clms"), F.col("GE65_Sprsn_Flag")
    hidden = (flag == "#") & (highest > LARGEST_BLANKED)
    low = F.when(hidden, F.greatest(F.lit(LARGEST_BLANKED + 1), highest - LARGEST_BLANKED)).otherwise(0)
    high = F.when(flag == "*", F.least(F.lit(LARGEST_BLANKED), highest)).otherwise(highest)
    return F.coalesce(known, low), F.coalesce(known, high)


def suppressed_total_bounds(raw: DataFrame) -> DataFrame:
    """Lowest and highest possible claims per state and brand, overall and for ages 65 and over.

    A record without a usable claim count is blanked if a landed row behind it has an empty
    one, else unreadable. Unreadable records are only counted; every other record adds its own
    lowest and highest value to the bounds.
    """
    records = clean_with_signs(raw, {"blanked": F.col(CLAIMS).isNull() | (F.col(CLAIMS) == "")})
    blanked = F.col(SUPPRESSED) & F.col("blanked")
    unreadable = F.col(SUPPRESSED) & ~F.col("blanked")
    low = F.when(blanked, 1).otherwise(F.col(CLAIMS))
    high = F.when(blanked, LARGEST_BLANKED).otherwise(F.col(CLAIMS))
    senior_low, senior_high = senior_bounds(high)

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(~unreadable, value)), F.lit(0)).cast("bigint").alias(name)
    return records.groupBy(STATE, BRAND).agg(
        F.count_if(blanked).alias("n_blanked"), F.count_if(unreadable).alias("n_unreadable"),
        total(low, "min_claims"), total(high, "max_claims"),
        total(senior_low, "min_senior_claims"), total(senior_high, "max_senior_claims"))
