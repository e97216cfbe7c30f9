"""Reading numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def text_to_double(c: Column) -> Column:
    """Text (white space ignored) as a double; NULL when not a finite number."""
    d = F.trim(c.cast("string")).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def text_to_whole_int(c: Column) -> Column:
    """Text read as a decimal number, then as an int when it is whole.

    ``30012.0`` gives 30012; empty text, non-numbers, fractions and values
    outside the int range give NULL.
    """
    d = text_to_double(c)
    ok = (d == F.floor(d)) & (d >= _INT_MIN) & (d <= _INT_MAX)
    return F.when(ok, d.cast("int"))
