"""Feature-table jobs: the clustering input, its profile and its scalings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import features as FE
from tastemap.operators import stats as ST
from tastemap.operators import summary as SU
from tastemap.operators.listings import drop_franchises
from tastemap.plans.listings import independent_listings, one_listing_per_id
from tastemap.plans.sentiment import business_sentiment, scored_reviews
from tastemap.schemas import FEATURE_COLUMNS
from tastemap.sources.tables import read_table


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location, popularity, stars and mean sentiment per independent business."""
    listings = one_listing_per_id(spark, data_dir)
    # Cached: every scaling, fit and summary reads it (one row per business).
    return FE.build_features(drop_franchises(listings), listings,
                             business_sentiment(spark, data_dir)).persist()


def area_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants, mean sentiment and mean rating by borough and neighborhood."""
    codes = one_listing_per_id(spark, data_dir).select("id", "zip_code")
    return SU.area_sentiment(build_features(spark, data_dir).join(codes, "id"),
                             read_table(spark, data_dir, "zip_ledger"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per feature."""
    return ST.table_profile(build_features(spark, data_dir), FEATURE_COLUMNS, exact=True)


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature profile with sketched quartiles, for tables too large to sort."""
    return ST.table_profile(build_features(spark, data_dir), FEATURE_COLUMNS, exact=False)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns at each stage from listings to features."""
    listings = one_listing_per_id(spark, data_dir)
    return ST.stage_row_counts([
        ("listings", listings),
        ("independent", independent_listings(spark, data_dir)),
        ("reviews", scored_reviews(spark, data_dir)),
        ("business_sentiment", business_sentiment(spark, data_dir)),
        ("features", build_features(spark, data_dir)),
    ])


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity, stars and sentiment rescaled to [0, 1]; coordinates raw."""
    return FE.minmax_scale(build_features(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five features as population z-scores."""
    return FE.standard_scale(build_features(spark, data_dir))


def spatial_pca_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates plus two principal components of the other features, z-scored."""
    return FE.spatial_pca_features(build_features(spark, data_dir))
