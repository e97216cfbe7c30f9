"""Saved business-search responses: decode, flatten, plan pages, list retries.

A response is *good* when its body is a JSON object whose ``error`` member is
absent or null and whose ``businesses`` member is an array.  Everything else
(a NULL body, a cut-off body, an error body) is not data and must be fetched
again.  Bodies are parsed with a declared schema, never by inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap import schemas
from tastemap.functions.json import is_strict_json
from tastemap.functions.numbers import text_to_double, text_to_whole_int

PAGE_SIZE = 50          # listings per search call
MAX_RESULTS = 1000      # the service never serves past this offset


def _decoded(responses: DataFrame) -> DataFrame:
    """Adds ``_is_object`` and ``_b`` (the parsed body) to the responses."""
    body = F.col("body")
    return (responses
            .withColumn("_is_object", is_strict_json(body, "map<string, string>"))
            .withColumn("_b", F.from_json(body, schemas.SEARCH_BODY)))


def _good(col_prefix: str = "") -> Column:
    return (F.col("_is_object") & F.col("_b.error").isNull()
            & F.col("_b.businesses").isNotNull())


def parse_search_responses(responses: DataFrame) -> DataFrame:
    """One row per saved call: paging facts and whether it is usable data.

    Columns: request_id, zip, offset, fetched_at, good, total, has_error,
    n_businesses.  ``has_error`` is NULL when the body is not a JSON object.
    """
    d = _decoded(responses)
    parsed = F.col("_is_object")
    return d.select(
        "request_id", "zip", "offset", "fetched_at",
        F.coalesce(_good(), F.lit(False)).alias("good"),
        F.when(parsed, text_to_whole_int(F.col("_b.total"))).alias("total"),
        F.when(parsed, F.col("_b.error").isNotNull()).alias("has_error"),
        F.when(parsed, F.size("_b.businesses")).otherwise(F.lit(None))
        .cast("int").alias("n_businesses"),
    ).withColumn("n_businesses",
                 F.when(F.col("n_businesses") >= 0, F.col("n_businesses")))


def response_reasons(responses: DataFrame) -> DataFrame:
    """Every call with ``good`` and, for calls that are not good, a ``reason``:
    ``null`` (no body), ``unparsable`` (not a JSON object), ``error`` (error
    member present) or ``no_businesses`` (parsed, but no businesses array)."""
    d = _decoded(responses)
    good = F.coalesce(_good(), F.lit(False))
    reason = (F.when(F.col("body").isNull(), "null")
              .when(~F.col("_is_object"), "unparsable")
              .when(F.col("_b.error").isNotNull(), "error")
              .when(F.col("_b.businesses").isNull(), "no_businesses"))
    return d.select("request_id", "zip", "offset", "fetched_at",
                    good.alias("good"), F.when(~good, reason).alias("reason"))


def split_error_responses(responses: DataFrame) -> DataFrame:
    """The calls that must be requested again.

    A call that is not good is listed unless its (zip, offset) page has a good
    response fetched later (a larger request_id breaks equal times).  Columns:
    request_id, zip, offset, reason.
    """
    r = response_reasons(responses)
    latest_good = (r.where("good")
                   .groupBy("zip", "offset")
                   .agg(F.max(F.struct("fetched_at", "request_id")).alias("_latest_good")))
    bad = r.where(~F.col("good"))
    return (bad.join(latest_good, ["zip", "offset"], "left")
            .where(F.col("_latest_good").isNull()
                   | (F.struct("fetched_at", "request_id") > F.col("_latest_good")))
            .select("request_id", "zip", "offset", "reason"))


def flatten_listings(responses: DataFrame) -> DataFrame:
    """One typed 23-column listing row per business of every good response.

    Missing members, arrays or objects give NULL; the first three category
    aliases and transactions become numbered columns; the response's zip and
    offset record where the listing was found.
    """
    d = _decoded(responses).where(_good())
    b = d.select(F.col("zip"), F.col("offset"),
                 F.explode("_b.businesses").alias("b"))

    def slot(arr: str, i: int, field: str | None = None) -> Column:
        item = F.get(F.col(f"b.{arr}"), i)
        return item[field] if field else item

    return b.select(
        F.col("b.id").alias("id"),
        F.col("b.alias").alias("alias"),
        F.col("b.name").alias("name"),
        F.col("b.image_url").alias("image_url"),
        F.col("b.url").alias("url"),
        text_to_whole_int(F.col("b.review_count")).alias("review_count"),
        slot("categories", 0, "alias").alias("categories1"),
        slot("categories", 1, "alias").alias("categories2"),
        slot("categories", 2, "alias").alias("categories3"),
        text_to_double(F.col("b.rating")).alias("rating"),
        text_to_double(F.col("b.coordinates.latitude")).alias("latitude"),
        text_to_double(F.col("b.coordinates.longitude")).alias("longitude"),
        F.col("b.price").alias("price"),
        slot("transactions", 0).alias("transactions1"),
        slot("transactions", 1).alias("transactions2"),
        slot("transactions", 2).alias("transactions3"),
        F.col("b.location.address1").alias("address1"),
        F.col("b.location.address2").alias("address2"),
        F.col("b.location.address3").alias("address3"),
        F.col("b.location.city").alias("city"),
        F.col("b.location.zip_code").alias("zip_code"),
        F.col("zip").cast("int").alias("api_search_zip"),
        F.col("offset").cast("int").alias("api_search_offset"),
    )


def search_page_plan(parsed: DataFrame, page_size: int = PAGE_SIZE,
                     max_results: int = MAX_RESULTS) -> DataFrame:
    """Pages each area needs: offset 0, then steps of ``page_size`` below
    min(``max_results``, total).  Only areas with a good offset-0 response
    have a plan; their total is the largest reported (NULL counts as 0).

    Input: the output of :func:`parse_search_responses`.  Columns: zip, offset, total.
    """
    totals = (parsed.where(F.col("good") & (F.col("offset") == 0))
              .groupBy("zip")
              .agg(F.max(F.coalesce("total", F.lit(0))).cast("int").alias("total")))
    last = F.greatest(F.least(F.col("total"), F.lit(max_results)) - 1, F.lit(0))
    return totals.select(
        "zip", F.explode(F.sequence(F.lit(0), last, F.lit(page_size))).alias("offset"), "total"
    ).select("zip", F.col("offset").cast("int").alias("offset"), "total")


DEFAULT_SEARCH_TEMPLATE = ("https://api.example.test/v3/businesses/search?location={zip}"
                           "&term=restaurants&sort_by=best_match&limit=50&offset={offset}")


def request_urls(plan: DataFrame, template: str = DEFAULT_SEARCH_TEMPLATE) -> DataFrame:
    """The request URL of every planned page.  The caller supplies the
    template; credentials travel in request headers, never in a table."""
    url = F.replace(F.replace(F.lit(template), F.lit("{zip}"), F.col("zip").cast("string")),
                    F.lit("{offset}"), F.col("offset").cast("string"))
    return plan.select("zip", "offset", url.alias("url"))
