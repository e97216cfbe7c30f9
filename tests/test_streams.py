"""Streams that stop and go on with new files give the result of one batch job over the whole table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastemap.operators import features, listings
from tastemap.plans.sentiment import score_review_table
from tastemap.sources import search
from tastemap.streaming import jobs


def _rows(df):
    """Rows with their counts; means may differ in the last digits."""
    rounded = df.select(*[F.round(c, 9).alias(c) if kind == "double" else c for c, kind in df.dtypes])
    return Counter(map(str, rounded.collect()))


@pytest.fixture
def run_in_two_parts(spark, data_root, tmp_path):
    """Run a stream over part of a table, then again after the rest has arrived."""
    def run(name, job):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        first = F.pmod(F.xxhash64(*table.columns), F.lit(4)) > 0
        table.where(first).repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
        job(spark, str(tmp_path), f"{tmp_path}/out")
        table.where(~first).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        job(spark, str(tmp_path), f"{tmp_path}/out")
        return table, table.where(~first), job(spark, str(tmp_path), f"{tmp_path}/out")  # once more, with nothing new
    return run


def test_business_sentiment_goes_on(spark, tmp_path, run_in_two_parts):
    table, later, got = run_in_two_parts("scored_reviews", jobs.run_business_sentiment)
    sentiment = lambda df: features.business_sentiment(features.signed_sentiment(df))
    assert _rows(got) == _rows(sentiment(table))
    changed = spark.read.parquet(f"{tmp_path}/out/state/epoch=1")
    assert _rows(changed.select("id")) == _rows(sentiment(later).select("id"))  # no others are written again


def test_listing_dedup_goes_on(spark, tmp_path, run_in_two_parts):
    table, _, got = run_in_two_parts("search_responses", jobs.run_listing_dedup)
    assert _rows(got) == _rows(listings.dedup_listings(search.flatten_listings(table)))
    again = jobs.listing_retry_list(spark, f"{tmp_path}/out")
    assert _rows(again) == _rows(search.split_error_responses(table).select(*again.columns))


def test_review_scores_go_on(spark, run_in_two_parts):
    table, _, got = run_in_two_parts("stored_reviews", jobs.run_score_reviews)
    assert _rows(got) == _rows(score_review_table(table).select(*got.columns))
