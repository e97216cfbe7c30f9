"""Listing table operators: typing, deduplication, one row per business, filters.

The stored listing table keeps every value as text; new listings come typed
from the search responses.  A listing is identified by its 21 content columns,
so a business whose review count moved on is kept twice until
:func:`one_listing_per_id` reduces the table to one row per business id.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.numbers import text_to_double, text_to_whole_int
from tastemap.operators.ranking import global_rank
from tastemap.schemas import CONTENT_COLUMNS, LISTING_COLUMNS

# The spreadsheet error text that replaced some ids in saved listings.
CORRUPT_ID = "#NAME?"

# Chain restaurants left out of the independent-restaurant analysis; a name
# containing any of these, in any case and even inside a longer word, is a chain.
FRANCHISE_NAMES = ["mcdonald", "wendy", "burger king", "subway", "taco bell", "kfc",
                   "pizza hut", "starbucks", "five guys", "domino"]

_INT_COLUMNS = ["review_count", "api_search_zip", "api_search_offset"]
_DOUBLE_COLUMNS = ["rating", "latitude", "longitude"]


def cast_listing_types(stored: DataFrame) -> DataFrame:
    """Type the all-text stored listing table.

    Counts and provenance become int when the text is a whole number (also
    ``30012.0``); rating and coordinates become double; anything that is not a
    number becomes NULL.  Text columns are unchanged.
    """
    cols = []
    for c in LISTING_COLUMNS:
        if c in _INT_COLUMNS:
            cols.append(text_to_whole_int(F.col(c)).alias(c))
        elif c in _DOUBLE_COLUMNS:
            cols.append(text_to_double(F.col(c)).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return stored.select(*cols)


def _least_provenance() -> Column:
    """Sort key for provenance: least (zip, offset), NULLs last."""
    return F.struct(F.col("api_search_zip").isNull().alias("zn"), F.col("api_search_zip").alias("z"),
                    F.col("api_search_offset").isNull().alias("on"),
                    F.col("api_search_offset").alias("o"))


def dedup_listings(*listings: DataFrame) -> DataFrame:
    """One row per distinct 21-column content, keeping the least provenance.

    NULL equals NULL and text compares exactly.  The aggregate is partial on
    the map side, so a listing repeated many times is collapsed before the
    shuffle.
    """
    union = listings[0].select(*LISTING_COLUMNS)
    for other in listings[1:]:
        union = union.unionByName(other.select(*LISTING_COLUMNS))
    return (union.groupBy(*CONTENT_COLUMNS)
            .agg(F.min(_least_provenance()).alias("_p"))
            .select(*CONTENT_COLUMNS,
                    F.col("_p.z").alias("api_search_zip"),
                    F.col("_p.o").alias("api_search_offset")))


def drop_corrupt_ids(listings: DataFrame) -> DataFrame:
    """Rows whose id is present and not the spreadsheet error text."""
    return listings.where(F.col("id").isNotNull() & (F.col("id") != F.lit(CORRUPT_ID)))


def one_listing_per_id(listings: DataFrame) -> DataFrame:
    """One row per usable business id.

    Per id the row with the least provenance (NULLs last), then the least
    review_count (NULLs last), then the least remaining columns as text in
    column order (NULLs first).  Done as a min over a struct, which Spark
    combines on the map side, so a hot id never lands whole in one task.
    """
    usable = drop_corrupt_ids(listings).where(F.col("id") != "")
    rest = [c for c in CONTENT_COLUMNS if c not in ("id", "review_count")]
    key = F.struct(
        _least_provenance().alias("p"),
        F.col("review_count").isNull().alias("rcn"), F.col("review_count").alias("rc"),
        *[F.struct(F.col(c).isNotNull().alias("nn"), F.col(c).cast("string").alias("v")).alias(f"k{i}")
          for i, c in enumerate(rest)],
        F.struct(*[F.col(c) for c in LISTING_COLUMNS if c != "id"]).alias("row"),
    )
    return (usable.groupBy("id").agg(F.min(key).alias("_k"))
            .select("id", *[F.col(f"_k.row.{c}").alias(c) for c in LISTING_COLUMNS if c != "id"]))


def franchise_pattern(names: list[str] = FRANCHISE_NAMES) -> str:
    """A regular expression matching any of the lower-case chain names."""
    return "|".join(re.escape(n.lower()) for n in names)


def drop_franchises(listings: DataFrame, names: list[str] = FRANCHISE_NAMES) -> DataFrame:
    """Independent businesses: names containing no chain name, in any case.

    The match is a plain substring with no word boundary, so ``Subway Inn``
    goes too.  A NULL name is kept.
    """
    is_chain = F.lower(F.col("name")).rlike(franchise_pattern(names))
    return listings.where(~F.coalesce(is_chain, F.lit(False)))


def sort_by_provenance(listings: DataFrame) -> DataFrame:
    """The listing table in saved order, with its 1-based ``row_number``.

    Order: api_search_zip, api_search_offset, id, then the other columns as
    text; NULLs last.  The numbering is a distributed global rank.
    """
    others = [c for c in LISTING_COLUMNS if c not in ("api_search_zip", "api_search_offset", "id")]
    order = ([F.col("api_search_zip").asc_nulls_last(), F.col("api_search_offset").asc_nulls_last(),
              F.col("id").asc_nulls_last()]
             + [F.col(c).cast("string").asc_nulls_last() for c in others])
    ranked = global_rank(listings, order, "row_number")
    return ranked.select("row_number", *LISTING_COLUMNS).orderBy("row_number")


def pending_zips(ledger: DataFrame) -> DataFrame:
    """Search areas still to collect: ledger rows whose status is NULL."""
    return ledger.where(F.col("status").isNull())


def mark_zips_complete(ledger: DataFrame, parsed: DataFrame, plan: DataFrame) -> DataFrame:
    """The ledger with finished areas marked ``complete``.

    An area is finished when it has a page plan and every planned
    (zip, offset) has a good response.  ``parsed`` is the output of
    ``parse_search_responses`` and ``plan`` that of ``search_page_plan``.
    Applying it twice gives the same ledger.
    """
    good_pages = parsed.where("good").select("zip", "offset").distinct().withColumn("_got", F.lit(True))
    done = (plan.join(good_pages, ["zip", "offset"], "left")
            .groupBy("zip")
            .agg(F.min(F.coalesce("_got", F.lit(False))).alias("_done"))
            .where("_done").select("zip", F.lit(True).alias("_complete")))
    out = ledger.join(done, "zip", "left")
    status = F.when((F.col("status") == "complete") | F.col("_complete").isNotNull(),
                    F.lit("complete")).otherwise(F.col("status"))
    return out.select("zip", "borough", "neighborhood", "population", status.alias("status"))
