"""Checks on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_strict_json(text: Column, kind: str) -> Column:
    """Whether the whole text is one JSON value of the given SQL type.

    Spark's parser stops after the first complete value and takes single quotes;
    here text after the value, and single quotes, make it invalid.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    parsed = F.from_json(text, kind, {"allowSingleQuotes": "false"})
    return F.coalesce(alone & parsed.isNotNull(), F.lit(False))
