"""Declared schemas for every table the library reads or writes.

Nothing is inferred: Parquet and JSON are read with these schemas, so a
changed or damaged input fails loudly or becomes NULL instead of silently
changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 21 content columns of a listing, in table order; two rows with equal
# content are the same listing whichever search found them.
CONTENT_COLUMNS = [
    "id", "alias", "name", "image_url", "url", "review_count",
    "categories1", "categories2", "categories3", "rating", "latitude", "longitude",
    "price", "transactions1", "transactions2", "transactions3",
    "address1", "address2", "address3", "city", "zip_code",
]
PROVENANCE_COLUMNS = ["api_search_zip", "api_search_offset"]
LISTING_COLUMNS = CONTENT_COLUMNS + PROVENANCE_COLUMNS

_LISTING_TYPES = {"review_count": I, "rating": D, "latitude": D, "longitude": D,
                  "api_search_zip": I, "api_search_offset": I}

LISTING = _struct(*[(c, _LISTING_TYPES.get(c, S)) for c in LISTING_COLUMNS])
STORED_LISTING = _struct(*[(c, S) for c in LISTING_COLUMNS])

ZIP_LEDGER = _struct(("zip", L), ("borough", S), ("neighborhood", S),
                     ("population", I), ("status", S))

SEARCH_RESPONSES = _struct(("request_id", L), ("zip", L), ("offset", I),
                           ("fetched_at", TS), ("body", S))

REVIEW_PAGES = _struct(("page_id", L), ("id", S), ("url", S), ("fetched_at", TS), ("html", S))

STORED_REVIEWS = _struct(("id", S), ("author", S), ("rating", I), ("text", S))

REVIEW_ERRORS = _struct(("id", S))

SCORED_REVIEWS = _struct(("row_index", L), ("id", S), ("author", S), ("rating", I),
                         ("clean_text", S), ("labels", S), ("scores", D), ("batch", I))

TABLES: dict[str, T.StructType] = {
    "zip_ledger": ZIP_LEDGER,
    "search_responses": SEARCH_RESPONSES,
    "stored_listings": STORED_LISTING,
    "review_pages": REVIEW_PAGES,
    "stored_reviews": STORED_REVIEWS,
    "review_errors": REVIEW_ERRORS,
    "scored_reviews": SCORED_REVIEWS,
}

# Search-service response body.  Scalars are read as text and typed later, so
# that a number written as text or with a decimal point never fails the parse
# of the whole response; nested objects and arrays keep their shape.
SEARCH_BODY = _struct(
    ("total", S),
    ("error", S),
    ("businesses", T.ArrayType(_struct(
        ("id", S), ("alias", S), ("name", S), ("image_url", S), ("url", S),
        ("review_count", S), ("rating", S), ("price", S),
        ("categories", T.ArrayType(_struct(("alias", S), ("title", S)))),
        ("transactions", T.ArrayType(S)),
        ("coordinates", _struct(("latitude", S), ("longitude", S))),
        ("location", _struct(("address1", S), ("address2", S), ("address3", S),
                             ("city", S), ("zip_code", S))),
    ))),
)

# One embedded review, kept as a map of member name to raw value so that a
# missing member can be told apart from a member whose value is null.
REVIEW_ARRAY = T.ArrayType(T.MapType(S, S))
RATING_OBJECT = T.MapType(S, S)

# Output of the review extraction.
EXTRACTED_REVIEWS = _struct(("page_id", L), ("id", S), ("review_pos", I),
                            ("author", S), ("rating", I), ("text", S))

FEATURE_COLUMNS = ["latitude", "longitude", "review_count", "rating", "nlp_avg_score"]
