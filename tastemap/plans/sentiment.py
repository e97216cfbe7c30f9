"""Sentiment jobs over a data folder: signing, per-business means, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.sentiment import POSITIVE_LABEL, with_signed_sentiment
from tastemap.functions.text import clean_text
from tastemap.operators import features as FE
from tastemap.operators import scoring as SC
from tastemap.operators import stats as ST
from tastemap.operators.ranking import global_rank
from tastemap.plans.listings import drop_franchises
from tastemap.plans.reviews import clean_review_table
from tastemap.session import write_output
from tastemap.sources.tables import read_table


def scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_reviews")


def signed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored review with its signed score in [-1, 1] and final label."""
    signed = FE.signed_sentiment(scored_reviews(spark, data_dir))
    return signed.select("batch", "row_index", "id", "labels", "scores",
                         "scores_adj", "scores_final", "labels_final")


def business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed review sentiment per business."""
    return FE.business_sentiment(FE.signed_sentiment(scored_reviews(spark, data_dir)))


def sentiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent restaurants ranked by mean review sentiment (best first)."""
    board = drop_franchises(spark, data_dir).join(business_sentiment(spark, data_dir), "id", "inner")
    ranked = global_rank(board, [F.col("nlp_avg_score").desc(), F.col("id").asc()])
    return ranked.select("rank", "id", "name", "nlp_avg_score", "n_scored")


def distinct_business_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct businesses with scored reviews."""
    return ST.distinct_business_count(scored_reviews(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per predicted label."""
    return ST.label_counts(scored_reviews(spark, data_dir))


def rating_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews by star rating against predicted label."""
    return ST.rating_label_crosstab(scored_reviews(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Density histogram of classifier confidence per predicted label."""
    return ST.score_histogram(scored_reviews(spark, data_dir), bins)


def score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum classifier confidence, raw and rescaled."""
    return ST.score_range(scored_reviews(spark, data_dir))


def score_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, min and max signed sentiment per final label."""
    return ST.score_stats_by_label(FE.signed_sentiment(scored_reviews(spark, data_dir)))


def reviews_with_label(spark: SparkSession, data_dir: str, label: str = "LABEL_1") -> DataFrame:
    """Scored reviews that received ``label``."""
    return ST.reviews_with_label(scored_reviews(spark, data_dir), label)


def sample_reviews(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly n scored reviews."""
    df = scored_reviews(spark, data_dir)
    return ST.sample_exact(df, ["batch", "row_index"], n, seed).select(*df.columns)


def long_text_audit(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Cleaned reviews the classifier will truncate, with their lengths."""
    return ST.long_text_audit(scored_reviews(spark, data_dir), limit)


# ------------------------------------------------------------------- scoring

def classify_reviews(spark: SparkSession, data_dir: str,
                     scorer: SC.ScorerFactory = SC.lexicon_scorer) -> DataFrame:
    """Label every cleaned review with a supplied model and its confidence."""
    df = scored_reviews(spark, data_dir).select("batch", "row_index", "id", "clean_text")
    out = SC.classify_text(df, "clean_text", scorer, "new_label", "new_score")
    return out.select("batch", "row_index", "id", "new_label", "new_score")


def score_review_table(reviews: DataFrame, scorer: SC.ScorerFactory = SC.lexicon_scorer,
                       positive_label: str = POSITIVE_LABEL) -> DataFrame:
    """Raw reviews to signed sentiment: clean, truncate, classify, sign.

    One narrow stage: cleaning is native, the model runs in Arrow batches,
    signing is native again; no shuffle.
    """
    cleaned = clean_review_table(reviews)
    scored = SC.classify_text(cleaned, "clean_text", scorer, "labels", "scores")
    return with_signed_sentiment(scored, positive_label=positive_label).select(
        "id", "author", "rating", "clean_text", "labels", "scores",
        "scores_adj", "scores_final", "labels_final")


def score_reviews(spark: SparkSession, data_dir: str,
                  scorer: SC.ScorerFactory = SC.lexicon_scorer) -> DataFrame:
    """Stored reviews scored from raw text to signed sentiment; written to the output folder."""
    return write_output(score_review_table(read_table(spark, data_dir, "stored_reviews"), scorer), "scored-reviews")


def compare_classifiers(spark: SparkSession, data_dir: str,
                        scorers: dict[str, SC.ScorerFactory] | None = None,
                        n: int = 1000, seed: int = 42) -> DataFrame:
    """Several models on one repeatable sample of stored reviews, on raw and
    cleaned text, tabulated against star ratings: model, variant, rating,
    labels, n."""
    reviews = read_table(spark, data_dir, "stored_reviews")
    sample = ST.sample_exact(reviews, ["id", "author", "rating", "text"], n, seed)
    both = sample.select("rating", F.col("text").alias("raw"),
                         clean_text(F.col("text")).alias("clean"))
    variants = both.select("rating", F.explode(F.array(
        F.struct(F.lit("raw").alias("variant"), F.col("raw").alias("t")),
        F.struct(F.lit("clean").alias("variant"), F.col("clean").alias("t")))).alias("v")
    ).select("rating", "v.variant", F.substring("v.t", 1, SC.MAX_CHARS).alias("t"))
    parts = []
    for name, factory in (scorers or SC.DEFAULT_SCORERS).items():
        labelled = SC.classify_text(variants, "t", factory, "labels", "scores")
        parts.append(labelled.where(F.col("labels").isNotNull() & F.col("rating").isNotNull())
                     .groupBy("variant", "rating", "labels").agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(name).alias("model"), "variant", "rating", "labels", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
