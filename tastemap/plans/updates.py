"""Jobs that bring new review pages into the scored table and the segments.

Both keep what they add in a store folder.  A later run on the same store goes on
from there; a run that was stopped is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap import schemas
from tastemap.functions.text import clean_text
from tastemap.operators import features as FE
from tastemap.operators import scoring as SC
from tastemap.operators.listings import drop_franchises
from tastemap.operators.ranking import global_rank
from tastemap.plans.clustering import save_profile, save_segments, segment_features
from tastemap.plans.listings import one_listing_per_id
from tastemap.plans.reviews import ingest_reviews
from tastemap.plans.sentiment import score_review_table
from tastemap.session import new_run_id, output_dir
from tastemap.sources.tables import finished_runs, read_parquet, table_path


def score_new_reviews(spark: SparkSession, data_dir: str, scorer: SC.ScorerFactory = SC.keyword_scorer,
                      store_dir: str | None = None) -> DataFrame:
    """Mean sentiment of every business after scoring only the newly fetched reviews.

    The reviews of each ingest run become one further batch under ``scored`` in the
    store, named like the run, so that none is scored twice.  Columns: id,
    nlp_avg_score, n_scored, and n_new, the number of reviews scored by this call.
    """
    store = store_dir or f"{output_dir(spark)}/scored-store-{new_run_id()}"
    ingest_reviews(spark, data_dir, store)

    def scored() -> DataFrame:
        return read_parquet(spark, [table_path(data_dir, "scored_reviews"), *finished_runs(spark, store, "scored")],
                            schemas.SCORED_REVIEWS)

    last = scored().agg(F.max("batch")).collect()[0][0]
    first_new = 0 if last is None else last + 1
    name = lambda path: path.rstrip("/").rsplit("/", 1)[-1]
    done = {name(path) for path in finished_runs(spark, store, "scored")}
    waiting = [path for path in finished_runs(spark, store, "reviews") if name(path) not in done]
    for batch, path in enumerate(waiting, first_new):
        cleaned = spark.read.schema(schemas.EXTRACTED_REVIEWS).parquet(path).select(
            "page_id", "review_pos", "id", "author", "rating", clean_text(F.col("text")).alias("clean_text"))
        ranked = global_rank(SC.classify_text(cleaned, "clean_text", scorer), [F.col("page_id"), F.col("review_pos")])
        (ranked.select((F.col("rank") - 1).alias("row_index"), "id", "author", "rating", "clean_text", "labels",
                       "scores", F.lit(batch).alias("batch"))
         .write.mode("overwrite").parquet(f"{store}/scored/{name(path)}"))
    signed = FE.signed_sentiment(scored()).where(F.col("scores_final").isNotNull())
    return signed.groupBy("id").agg(
        F.avg("scores_final").alias("nlp_avg_score"), F.count("scores_final").alias("n_scored"),
        F.count_if(F.col("batch") >= first_new).alias("n_new"))


def raw_to_segments(spark: SparkSession, data_dir: str, k: int = 7, seed: int = 42,
                    scorer: SC.ScorerFactory = SC.keyword_scorer, store_dir: str | None = None) -> DataFrame:
    """From fetched pages and saved reviews to segments: the segmentation table.

    New reviews and failed pages are added to the store; all reviews are cleaned,
    scored and averaged; the independent businesses are clustered by k-means.  The
    scored reviews, the segments and the profile of each cluster are written too.
    """
    store = store_dir or f"{output_dir(spark)}/segment-store-{new_run_id()}"
    ingest_reviews(spark, data_dir, store)
    reviews = read_parquet(spark, [table_path(data_dir, "stored_reviews"), *finished_runs(spark, store, "reviews")],
                           schemas.STORED_REVIEWS)
    run = f"{store}/segments/run={new_run_id()}"
    score_review_table(reviews, scorer).write.parquet(f"{run}/scored_reviews")
    sentiment = FE.business_sentiment(spark.read.parquet(f"{run}/scored_reviews"))
    listings = one_listing_per_id(spark, data_dir)
    features = FE.build_features(drop_franchises(listings), listings, sentiment).persist()
    segments = save_segments(segment_features(listings, features, k, seed), run)
    save_profile(segments, run)
    return segments
