"""Column helpers shared by the operators that use DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.session import materialize

#: Rows of ids and numbers that may be sent to every executor: some tens of MB.
MAX_BROADCAST_ROWS = 1 << 20

#: Words are what stands between these characters (Java pattern).
WHITE_SPACE = r"[ \t-\r]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters unchanged."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column, between: str = WHITE_SPACE) -> Column:
    """The words of a text as an array; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def with_values(df: DataFrame, **values: Column) -> DataFrame:
    """Add columns whose values are computed once per row.

    A later filter or select on a plain ``withColumn`` makes the optimizer copy its
    expression to every place that uses it.  A generator keeps them in one place.
    """
    row = F.struct(*[column.alias(name) for name, column in values.items()])
    return df.select("*", F.inline(F.array(row)))


def join_side(df: DataFrame) -> DataFrame:
    """Write a table of ids and numbers, to be joined with long texts.

    Up to MAX_BROADCAST_ROWS rows go to every executor, so that the texts stay where
    they are; a longer table is joined by a shuffle.
    """
    table = materialize(df, "join-side")
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table
