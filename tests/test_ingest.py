"""Ingest jobs on the stored tables: a second run on the same store adds nothing."""

from tastemap.plans import listings as PL
from tastemap.plans import reviews as PR
from tastemap.sources.tables import finished_runs


def test_review_ingest_goes_on_from_its_last_run(spark, data_root, tmp_path):
    store = str(tmp_path / "reviews")
    first = PR.ingest_reviews(spark, f"{data_root}/sf0.001", store)
    assert first.count() > 0
    assert PR.ingest_reviews(spark, f"{data_root}/sf0.001", store).count() == 0


def test_listing_ingest_goes_on_from_its_last_run(spark, data_root, tmp_path):
    store = str(tmp_path / "listings")
    first = PL.ingest_listings(spark, f"{data_root}/sf0.001", store)
    again = PL.ingest_listings(spark, f"{data_root}/sf0.001", store)
    assert first.count() == again.count() > 0
    assert first.exceptAll(again).count() == 0
    ledgers = [spark.read.parquet(p) for p in finished_runs(spark, store, "ledger")]
    assert len(ledgers) == 2 and ledgers[0].exceptAll(ledgers[1]).count() == 0


def test_written_results(spark, data_root):
    cleaned = PR.clean_reviews(spark, f"{data_root}/sf0.001")
    assert cleaned.inputFiles() and cleaned.columns == ["id", "author", "rating", "clean_text"]
