"""Text clean-up and code checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ICAO airport code: exactly four ASCII upper-case letters or digits.
# \A and \z anchor the whole string; Java's $ would accept a trailing newline.
ICAO_CODE_PATTERN = r"\A[A-Z0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trim surrounding spaces; an empty result becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def code_or_ident(code, ident) -> Column:
    """The code, or the ident when the code is NULL or the empty string."""
    c = _col(code)
    return F.when(c.isNull() | (c == ""), _col(ident)).otherwise(c)


def is_icao_code(c) -> Column:
    """True when the value is a valid ICAO code, NULL when the value is NULL."""
    return _col(c).rlike(ICAO_CODE_PATTERN)


def type_label(c) -> Column:
    """Airport type as a label: ``small_airport`` becomes ``Small Airport``."""
    return F.initcap(F.regexp_replace(_col(c), "_", " "))
