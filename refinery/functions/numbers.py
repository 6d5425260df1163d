"""Numeric typing that never throws under ANSI mode.

Spark 4 runs with ANSI casts by default, so a plain ``cast`` of an out-of-range
value raises. The jobs need the opposite: a value that does not fit becomes NULL and
the row is routed by a rule. ``try_cast`` gives exactly that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MAX = 2_147_483_647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_or_null(c: Column | str) -> Column:
    """The value as INT, or NULL when it is outside the 32-bit range."""
    return _col(c).try_cast("int")


def truncate_to_long(c: Column | str) -> Column:
    """A fractional amount truncated toward zero as BIGINT (NULL if it cannot fit)."""
    return _col(c).try_cast("bigint")


def is_int32_text(c: Column | str) -> Column:
    """True when a text is an optionally signed run of digits that fits in 32 bits."""
    text = _col(c)
    return text.rlike(r"^[+-]?[0-9]+$") & text.try_cast("int").isNotNull()
