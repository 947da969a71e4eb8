"""Exact rounding of sums and ratios, halves away from zero.

Spark's decimal division rounds its quotient at a fixed scale, so rounding
that quotient again to two places can round twice. ``round_ratio`` instead
computes the rounded quotient with exact integer arithmetic on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_amount(total: Column, places: int = 2) -> Column:
    """An exact decimal total rounded half away from zero, as double."""
    return F.round(total, places).cast("double")


def round_ratio(numerator: Column, denominator: Column, places: int = 2,
                scale_by: int = 1) -> Column:
    """``scale_by * numerator / denominator`` rounded to ``places`` decimals.

    Both inputs may be integers or decimals. The result is exact (halves go
    away from zero) and returned as double; it is NULL when either input is
    NULL or the denominator is zero.
    """
    factor = F.lit(scale_by * 10 ** places).cast("decimal(20,0)")
    scaled = numerator * factor
    den = denominator
    twice_num = F.abs(scaled) * F.lit(2)
    twice_den = F.abs(den) * F.lit(2)
    shifted = twice_num + F.abs(den)
    whole = (shifted - shifted % twice_den) / twice_den
    sign = F.signum(scaled) * F.signum(den)
    magnitude = whole.cast("decimal(38,0)").cast("double") / F.lit(float(10 ** places))
    return (F.when(den.isNull() | (den == 0) | scaled.isNull(), F.lit(None).cast("double"))
            .when((sign < 0) & (whole > 0), -magnitude)
            .otherwise(magnitude))
