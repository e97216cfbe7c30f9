"""Jobs that go on from a store: monthly listings, new reviews, raw pages to segments."""
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tastemap.operators.scoring import classify_text, keyword_scorer
from tastemap.plans import listings as PL
from tastemap.plans import sentiment as PS
from tastemap.plans import updates as PU
from tastemap.sources.tables import csv_scan, finished_runs


def test_keyword_scorer(spark):
    texts = ["great great food", "not cold", "greatly fine", None, "", "x" * 505 + " great not"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r["i"]: (r["labels"], r["scores"]) for r in classify_text(df, "t", keyword_scorer).collect()}
    assert got == {0: ("LABEL_1", 0.75), 1: ("LABEL_0", 0.75), 2: ("LABEL_1", 0.5), 3: (None, None), 4: (None, None),
                   5: ("LABEL_1", pytest.approx(2 / 3))}


def test_new_reviews_are_scored_once(spark, data_root, tmp_path):
    data_dir, store = f"{data_root}/sf0.01", str(tmp_path / "store")
    first = {r["id"]: r for r in PU.score_new_reviews(spark, data_dir, store_dir=store).collect()}
    before = {r["id"]: r for r in PS.business_sentiment(spark, data_dir).collect()}
    added = spark.read.parquet(*finished_runs(spark, store, "scored")).collect()
    reviews = spark.read.parquet(*finished_runs(spark, store, "reviews")).count()
    assert sorted(r["row_index"] for r in added) == list(range(reviews)) and reviews > 0
    highest = PS.scored_reviews(spark, data_dir).agg(F.max("batch")).first()[0]
    assert {r["batch"] for r in added} == {highest + 1}

    sums, counts = defaultdict(float), defaultdict(int)
    for r in added:
        if r["scores"] is not None:
            sign = 1 if r["labels"] == "LABEL_1" else -1
            sums[r["id"]] += sign * (r["scores"] - 0.5) * 2
            counts[r["id"]] += 1
    assert set(first) == set(before) | set(counts)
    for key, row in first.items():
        old = before.get(key)
        n, total = (old["n_scored"], old["nlp_avg_score"] * old["n_scored"]) if old else (0, 0.0)
        assert (row["n_new"], row["n_scored"]) == (counts[key], n + counts[key])
        assert row["nlp_avg_score"] == pytest.approx((total + sums[key]) / (n + counts[key]))

    again = {r["id"]: r for r in PU.score_new_reviews(spark, data_dir, store_dir=store).collect()}
    assert all(r["n_new"] == 0 for r in again.values())
    assert {k: r["nlp_avg_score"] for k, r in again.items()} == pytest.approx(
        {k: r["nlp_avg_score"] for k, r in first.items()})


def test_monthly_ingest_ends_like_one_ingest(spark, data_root, tmp_path):
    data_dir, store = f"{data_root}/sf0.01", str(tmp_path / "store")
    report = PL.resume_listing_ingest(spark, data_dir, store).orderBy("month").collect()
    whole = PL.dedup_listings(spark, data_dir)
    stored = PL.L.dedup_listings(PL.cast_listing_types(spark, data_dir)).count()
    assert report[-1]["n_listings"] == whole.count() == stored + sum(r["n_added"] for r in report)
    assert sum(r["n_responses"] for r in report) == spark.read.parquet(f"{data_dir}/search_responses.parquet").count()
    saved = csv_scan(spark, finished_runs(spark, store, "listings")[-1], whole.schema)
    assert saved.exceptAll(whole).count() == whole.exceptAll(saved).count() == 0
    ledger = spark.read.parquet(finished_runs(spark, store, "ledger")[-1])
    assert ledger.exceptAll(PL.mark_zips_complete(spark, data_dir)).count() == 0
    again = PL.resume_listing_ingest(spark, data_dir, store).collect()
    assert all(r["n_added"] == 0 for r in again)


def test_segments_from_raw_pages_repeat(spark, data_root, tmp_path):
    data_dir, store = f"{data_root}/sf0.01", str(tmp_path / "store")
    first = PU.raw_to_segments(spark, data_dir, 3, store_dir=store).drop("cluster")
    again = PU.raw_to_segments(spark, data_dir, 3, store_dir=store).drop("cluster")
    exact = [c for c in first.columns if c != "nlp_avg_score"] + [F.round("nlp_avg_score", 9)]
    assert first.count() > 0 and first.select(exact).exceptAll(again.select(exact)).count() == 0
    assert len(finished_runs(spark, store, "reviews")) == 2
