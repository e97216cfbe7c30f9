"""Streaming jobs over a data folder; outputs and checkpoints go to a new
folder under the session's output folder unless one is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.session import new_run_id, output_dir
from tastemap.streaming import jobs as J


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or f"{output_dir(spark)}/{name}-{new_run_id()}"


def stream_extract_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviews extracted continuously from fetched pages (failed pages quarantined)."""
    return J.run_extract_reviews(spark, data_dir, _out(spark, "stream-extract", out_dir))


def stream_score_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored reviews scored continuously from raw text to signed sentiment."""
    return J.run_score_reviews(spark, data_dir, _out(spark, "stream-score", out_dir))


def stream_business_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-business mean signed sentiment kept up to date as scored reviews arrive."""
    return J.run_business_sentiment(spark, data_dir, _out(spark, "stream-sentiment", out_dir))


def stream_listing_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listings flattened and deduplicated continuously from search responses."""
    return J.run_listing_dedup(spark, data_dir, _out(spark, "stream-listings", out_dir))
