"""Normal forms of key text, so that case and white-space variants compare equal.

White space is Unicode white space (``(?U)\\s``), not only ASCII spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE_RUN = r"(?U)\s+"


def strip(c: Column) -> Column:
    """Remove outer white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normal_form(c: Column, blank_as_null: bool = True) -> Column:
    """Trimmed, inner white-space runs made one space, upper-cased.

    A blank value gives null, or '' when ``blank_as_null`` is false.
    """
    v = F.upper(F.trim(F.regexp_replace(c, _SPACE_RUN, " ")))
    return F.when(v != F.lit(""), v) if blank_as_null else v


def is_blank(c: Column) -> Column:
    """Non-null text that is empty or only white space."""
    return strip(c) == F.lit("")


def normal_precinct(c: Column) -> Column:
    """Trimmed precinct code without leading zeros ('0' when all zeros); blank gives null."""
    t = strip(c)
    stripped = F.regexp_replace(t, r"^0+", "")
    return F.when(t != F.lit(""), F.when(stripped == F.lit(""), F.lit("0")).otherwise(stripped))
