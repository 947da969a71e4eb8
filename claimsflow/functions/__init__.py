"""Column expressions shared by the operators; all run inside Spark's codegen."""

from claimsflow.functions.parsing import numeric_text, parse_amount, parse_count
from claimsflow.functions.rounding import round_ratio, rounded_amount
from claimsflow.functions.text import UNICODE_WHITESPACE, normalize_name

__all__ = [
    "numeric_text", "parse_amount", "parse_count", "round_ratio",
    "rounded_amount", "UNICODE_WHITESPACE", "normalize_name",
]
