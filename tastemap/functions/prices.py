"""Price symbols to levels and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The price symbols the listing service uses, cheapest first.
PRICE_SYMBOLS = ["$", "$$", "$$$", "$$$$"]


def price_to_level(price: Column) -> Column:
    """``$`` .. ``$$$$`` become 1 .. 4; anything else, NULL included, is NULL."""
    return F.when(price.isin(*PRICE_SYMBOLS), F.length(price)).cast("int")


def level_to_price(level: Column) -> Column:
    """A mean level back to a band: below 1.5 ``$``, below 2.5 ``$$``, below
    3.5 ``$$$``, else ``$$$$``.  NULL and NaN stay NULL."""
    return (F.when(level.isNull() | F.isnan(level), F.lit(None).cast("string"))
            .when(level < 1.5, "$").when(level < 2.5, "$$")
            .when(level < 3.5, "$$$").otherwise("$$$$"))
