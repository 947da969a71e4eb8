"""Joins on group keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (NULL is a group).

    The right side's keys are renamed first, so this is safe when both sides
    derive from the same DataFrame. The result keeps the left side's keys.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"__rk{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        term = F.col(k).eqNullSafe(F.col(f"__rk{i}"))
        cond = term if cond is None else cond & term
    if cond is None:
        raise ValueError("join_on_keys needs at least one key")
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__rk{i}" for i in range(len(keys))])
