"""Text normalization for name columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 characters with the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_name(col: Column) -> Column:
    """Strip surrounding Unicode white space, then upper-case.

    Upper-casing uses full Unicode case mapping (so 'ß' becomes 'SS'); no
    Unicode normalization is applied, so a decomposed accent stays distinct.
    NULL stays NULL and '' stays ''.
    """
    return F.upper(F.btrim(col, F.lit(UNICODE_WHITESPACE)))
