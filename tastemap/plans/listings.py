"""Listing jobs over a data folder holding the project's tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
caller decides when to act on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import listings as L
from tastemap.schemas import LISTING_COLUMNS
from tastemap.session import materialize, new_run_id, output_dir, write_output
from tastemap.sources import search as S
from tastemap.sources.tables import csv_scan, csv_sink, finished_runs, read_table


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_responses")


def parse_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved search call decoded into paging facts and usability."""
    return S.parse_search_responses(_responses(spark, data_dir))


def split_error_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved search calls that are not data and must be requested again."""
    return S.split_error_responses(_responses(spark, data_dir))


def search_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages each searched area needs, from its reported total."""
    return S.search_page_plan(S.parse_search_responses(_responses(spark, data_dir)))


def listing_request_urls(spark: SparkSession, data_dir: str,
                         template: str = S.DEFAULT_SEARCH_TEMPLATE) -> DataFrame:
    """Request URL of every planned search page, from a caller-given template."""
    return S.request_urls(search_page_plan(spark, data_dir), template)


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed listing row per business of every good search response."""
    return S.flatten_listings(_responses(spark, data_dir))


def cast_listing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored all-text listing table, typed."""
    return L.cast_listing_types(read_table(spark, data_dir, "stored_listings"))


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listing contents over stored and newly flattened listings."""
    return L.dedup_listings(cast_listing_types(spark, data_dir), flatten_listings(spark, data_dir))


def one_listing_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing row per usable business id.

    Cached: later joins, filters and the feature table all read it, and it
    has one row per business, not per review.
    """
    return L.one_listing_per_id(dedup_listings(spark, data_dir)).persist()


def drop_corrupt_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored listing rows with a usable id (id and url)."""
    return L.drop_corrupt_ids(read_table(spark, data_dir, "stored_listings")).select("id", "url")


def drop_franchises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent businesses (id, name): no chain name inside the name."""
    return L.drop_franchises(one_listing_per_id(spark, data_dir)).select("id", "name")


def independent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listing columns of the independent businesses."""
    return L.drop_franchises(one_listing_per_id(spark, data_dir))


def sort_by_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated listing table in saved order, numbered."""
    return L.sort_by_provenance(dedup_listings(spark, data_dir))


def pending_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search areas still to collect."""
    return L.pending_zips(read_table(spark, data_dir, "zip_ledger"))


def mark_zips_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area ledger with every fully fetched area marked complete.

    The ledger is written last: an area must not count as complete before its listings are saved.
    """
    store = f"{output_dir(spark)}/zip-ledger-{new_run_id()}"
    ledger = read_table(spark, data_dir, "zip_ledger")
    run_listing_ingest(spark, cast_listing_types(spark, data_dir), _responses(spark, data_dir), ledger, store)
    return spark.read.schema(ledger.schema).parquet(finished_runs(spark, store, "ledger")[-1])


# -------------------------------------------------------------- listing ingest

def run_listing_ingest(spark: SparkSession, existing: DataFrame, responses: DataFrame,
                       ledger: DataFrame, store_dir: str) -> DataFrame:
    """One resumable listing-ingest run.

    Merges every business of every good response into the typed listing
    table ``existing`` (deduplicated on the 21 content columns, least
    provenance kept), writes the result as a new snapshot sorted by area and
    offset under ``store_dir/listings``, writes the retry list, and only then
    writes the updated area ledger.  A run stopped before the ledger is
    written is simply run again: the snapshot is absorbed by the
    deduplication, so a replay returns the same rows and ledger.
    Returns the snapshot's rows.
    """
    run = new_run_id()
    parsed = S.parse_search_responses(responses)
    merged = L.dedup_listings(existing, S.flatten_listings(responses))
    snapshot = f"{store_dir}/listings/run={run}"
    (merged.repartitionByRange("api_search_zip", "api_search_offset")
     .sortWithinPartitions("api_search_zip", "api_search_offset", "id")
     .write.mode("overwrite").parquet(snapshot))
    S.split_error_responses(responses).write.mode("overwrite").parquet(f"{store_dir}/retry/run={run}")
    new_ledger = L.mark_zips_complete(ledger, parsed, S.search_page_plan(parsed))
    new_ledger.write.mode("overwrite").parquet(f"{store_dir}/ledger/run={run}")
    return spark.read.parquet(snapshot).select(*LISTING_COLUMNS)


def ingest_listings(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Resumable listing ingest over the folder's tables; outputs go to
    ``store_dir`` (a new folder under the session's output folder when not
    given) and the folder's own tables are only read.  A store that holds earlier
    runs goes on from their last listing table and area ledger."""
    store = store_dir or f"{output_dir(spark)}/listing-ingest-{new_run_id()}"
    listings, ledger = cast_listing_types(spark, data_dir), read_table(spark, data_dir, "zip_ledger")
    if runs := finished_runs(spark, store, "listings"):
        listings = spark.read.schema(listings.schema).parquet(runs[-1])
    if runs := finished_runs(spark, store, "ledger"):
        ledger = spark.read.schema(ledger.schema).parquet(runs[-1])
    return run_listing_ingest(spark, listings, _responses(spark, data_dir), ledger, store)


def resume_listing_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Listing ingest month by month, each run going on from what the last one saved.

    Every run merges the good responses of one calendar month (UTC) into the listing
    table, saves it as CSV, lists the calls to repeat, and then saves the area ledger,
    judged by all responses so far.  A store that holds earlier runs is continued.
    Returns one row per run: month, n_responses, n_listings, n_added, n_complete.
    """
    store = store_dir or f"{output_dir(spark)}/monthly-ingest-{new_run_id()}"
    month = F.trunc(F.expr("date_from_unix_date(int(floor(unix_micros(fetched_at) / 86400000000)))"), "month")  # in UTC
    responses = _responses(spark, data_dir).where(F.col("fetched_at").isNotNull())
    parsed = materialize(S.parse_search_responses(responses).withColumn("month", month), "parsed-responses")
    months = parsed.groupBy("month").agg(F.count(F.lit(1)).alias("n")).orderBy("month").collect()
    listings = L.dedup_listings(cast_listing_types(spark, data_dir))
    ledger = read_table(spark, data_dir, "zip_ledger")
    typed = listings.select(*LISTING_COLUMNS).schema
    if runs := finished_runs(spark, store, "listings"):
        listings = csv_scan(spark, runs[-1], typed)
    if runs := finished_runs(spark, store, "ledger"):
        ledger = spark.read.schema(ledger.schema).parquet(runs[-1])
    before, report = listings.count(), []
    for row in months:
        run = f"run={new_run_id()}"
        fetched = responses.where(month == F.lit(row["month"]))
        merged = L.dedup_listings(listings, S.flatten_listings(fetched))
        csv_sink(merged.repartitionByRange("api_search_zip", "api_search_offset")
                 .sortWithinPartitions("api_search_zip", "api_search_offset", "id"), f"{store}/listings/{run}")
        S.split_error_responses(fetched).write.parquet(f"{store}/retry/{run}")
        so_far = parsed.where(F.col("month") <= F.lit(row["month"]))
        (L.mark_zips_complete(ledger, so_far, S.search_page_plan(so_far))
         .write.parquet(f"{store}/ledger/{run}"))
        listings = csv_scan(spark, f"{store}/listings/{run}", typed)
        ledger = spark.read.schema(ledger.schema).parquet(f"{store}/ledger/{run}")
        n = listings.count()
        report.append((row["month"], row["n"], n, n - before, ledger.where(F.col("status") == "complete").count()))
        before = n
    return spark.createDataFrame(report, "month date, n_responses bigint, n_listings bigint, n_added bigint, "
                                         "n_complete bigint")
