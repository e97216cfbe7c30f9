"""Review-page jobs: extraction, outcomes, worklists, the resumable review
ingest and review cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap import schemas
from tastemap.functions.text import clean_text
from tastemap.operators import worklist as W
from tastemap.plans.listings import one_listing_per_id
from tastemap.session import materialize, new_run_id, output_dir, write_output
from tastemap.sources import pages as P
from tastemap.sources.tables import finished_runs, folders, read_parquet, read_table, table_path


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_pages")


def extract_page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews embedded in every fetched page that parses, one row per review."""
    return P.extract_page_reviews(_pages(spark, data_dir))


def quarantine_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched pages that failed, with the reason; none of their reviews are kept."""
    return P.quarantine_failed_pages(_pages(spark, data_dir))


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one outcome (ok, empty, failed) per fetched page."""
    return P.page_outcomes(_pages(spark, data_dir))


def first_review_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating of the first review on each business's latest successful page."""
    return P.first_review_per_business(_pages(spark, data_dir))


def pending_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses with neither saved reviews nor a recorded failure, with page URL."""
    return W.pending_businesses(one_listing_per_id(spark, data_dir),
                                read_table(spark, data_dir, "stored_reviews"),
                                read_table(spark, data_dir, "review_errors"))


def next_batch(spark: SparkSession, data_dir: str, n: int = W.DEFAULT_BATCH) -> DataFrame:
    """The first ``n`` pending businesses by id."""
    return W.next_batch(pending_businesses(spark, data_dir), n)


def worklist_shards(spark: SparkSession, data_dir: str,
                    size: int = W.DEFAULT_SHARD_SIZE) -> DataFrame:
    """The id-ordered worklist cut into contiguous shards for parallel fetchers."""
    return W.worklist_shards(pending_businesses(spark, data_dir), size)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reviews with raw text replaced by cleaned lower-case content words;
    written to the output folder."""
    return write_output(clean_review_table(read_table(spark, data_dir, "stored_reviews")), "clean-reviews")


def clean_review_table(reviews: DataFrame) -> DataFrame:
    return reviews.select("id", "author", "rating", clean_text(F.col("text")).alias("clean_text"))


# ---------------------------------------------------------------- review ingest

def used_pages(pending: DataFrame, pages: DataFrame) -> DataFrame:
    """Decoded latest page of each pending business that has one."""
    return P.decode_pages(P.latest_pages(pages.join(pending.select("id"), "id", "left_semi")))


def run_review_ingest(spark: SparkSession, listings: DataFrame, pages: DataFrame,
                      review_paths: Sequence[str], error_paths: Sequence[str],
                      store_dir: str) -> DataFrame:
    """One resumable review-ingest run.

    For each pending business with a fetched page, its latest page is used:
    reviews of ok pages are appended to ``store_dir/reviews``, ids of failed
    pages to ``store_dir/errors``; empty pages and businesses without a page
    stay pending.  Outputs are written before the run is recorded in
    ``store_dir/runs``, so a run stopped half-way is absorbed by the next one:
    businesses whose reviews were written are no longer pending.

    ``review_paths`` and ``error_paths`` are the existing stores (the
    appended folders under ``store_dir`` are added automatically).
    Returns the reviews this run appended.
    """
    run = new_run_id()
    reviews = _existing(spark, list(review_paths) + finished_runs(spark, store_dir, "reviews"),
                        schemas.STORED_REVIEWS)
    errors = _existing(spark, list(error_paths) + finished_runs(spark, store_dir, "errors"),
                       schemas.REVIEW_ERRORS)
    pending = W.pending_businesses(listings, reviews, errors)
    decoded = materialize(used_pages(pending, pages).drop("html"), "used-pages")
    new_reviews = P.explode_reviews(decoded).select(
        "id", "author", "rating", "text", "review_pos", "page_id")
    reviews_out = f"{store_dir}/reviews/run={run}"
    new_reviews.write.mode("overwrite").parquet(reviews_out)
    (decoded.where(F.col("status") == "failed").select("id")
     .write.mode("overwrite").parquet(f"{store_dir}/errors/run={run}"))
    (decoded.select("id", "page_id", "status").withColumn("run", F.lit(run))
     .write.mode("overwrite").parquet(f"{store_dir}/runs/run={run}"))
    return spark.read.parquet(reviews_out).select(
        "id", "author", "rating", "text", "review_pos", "page_id")


def _existing(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    parts = [read_parquet(spark, p, schema).select(*schema.fieldNames())
             if "run=" not in p else spark.read.schema(schema).parquet(p).select(*schema.fieldNames())
             for p in paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_reviews(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Resumable review ingest over the folder's tables.

    Appended reviews and failed ids go to ``store_dir`` (a new folder under
    the session's output folder when not given); the folder's own tables are
    only read.
    """
    store = store_dir or f"{output_dir(spark)}/review-ingest-{new_run_id()}"
    return run_review_ingest(spark, one_listing_per_id(spark, data_dir), _pages(spark, data_dir),
                             [table_path(data_dir, "stored_reviews")],
                             [table_path(data_dir, "review_errors")], store)


def ingest_saved_pages(spark: SparkSession, data_dir: str, pages_dir: str, store_dir: str | None = None) -> DataFrame:
    """Review ingest from saved page files, one run for each month folder of ``pages_dir``.

    ``pages_dir`` holds a folder yyyy-mm for every calendar month (UTC) with the files fetched in
    it (see ``page_files_scan``).  Every run takes the businesses still pending, judged by the
    reviews and failures saved before it: at first those of the folder's tables, then also those
    of earlier runs in ``store_dir``.  Without ``store_dir`` they are saved beside the pages, so
    that a later call continues there.  Returns one row per run: month, attempted, succeeded,
    empty, failed, remaining (businesses pending after it) and n_reviews (saved so far).
    """
    store = store_dir or pages_dir.rstrip("/") + "-ingest"
    listings = materialize(one_listing_per_id(spark, data_dir).select("id", "url"), "page-listings")
    stored = {kind: table_path(data_dir, name) for kind, name in
              (("reviews", "stored_reviews"), ("errors", "review_errors"))}
    saved = lambda kind, schema: _existing(spark, [stored[kind], *finished_runs(spark, store, kind)], schema)
    report = []
    for folder in folders(spark, pages_dir):
        month = date.fromisoformat(folder.rstrip("/").rsplit("/", 1)[1] + "-01")
        pages = materialize(P.page_files_scan(spark, folder), "page-files")  # opens each file once
        run_review_ingest(spark, listings, pages, [stored["reviews"]], [stored["errors"]], store)
        used = spark.read.parquet(finished_runs(spark, store, "runs")[-1])
        counts = used.agg(F.count(F.lit(1)), *[F.count_if(F.col("status") == s) for s in ("ok", "empty", "failed")]).first()
        reviews = saved("reviews", schemas.STORED_REVIEWS)
        pending = W.pending_businesses(listings, reviews, saved("errors", schemas.REVIEW_ERRORS))
        report.append((month, *counts, pending.count(), reviews.count()))
    return spark.createDataFrame(report, "month date, attempted bigint, succeeded bigint, empty bigint, failed bigint, "
                                         "remaining bigint, n_reviews bigint")


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of a review-ingest run over the folder's tables: attempted,
    succeeded, empty, failed and remaining businesses."""
    pending = pending_businesses(spark, data_dir)
    used = used_pages(pending, _pages(spark, data_dir)).select("id", "status")
    return W.ingest_report(pending, used)
