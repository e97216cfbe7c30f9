"""Per-cluster summaries for the dashboard.

Inputs are a labelled segmentation table (one row per business with a
``cluster`` column).  Counts are partial aggregates; no row is brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.numbers import text_to_whole_int
from tastemap.functions.prices import level_to_price, price_to_level

RESULT_COLUMNS = ["id", "name", "review_count", "categories1", "categories2", "categories3",
                  "rating", "price", "address1", "address2", "address3", "city", "zip_code",
                  "latitude", "longitude", "nlp_avg_score", "cluster"]
CATEGORY_SLOTS = ["categories1", "categories2", "categories3"]
TRANSACTION_SLOTS = ["transactions1", "transactions2", "transactions3"]
#: Cluster labels that are paired with a category at a time.
LABELS_PER_BLOCK = 10_000


def cluster_result(listings: DataFrame, features: DataFrame, labels: DataFrame) -> DataFrame:
    """The exported segmentation table: descriptive listing columns, raw
    coordinates, sentiment and the cluster label of each featured business."""
    desc = listings.select("id", "name", "review_count", *CATEGORY_SLOTS, "rating", "price",
                           "address1", "address2", "address3", "city", "zip_code")
    feats = features.select("id", "latitude", "longitude", "nlp_avg_score")
    return (feats.join(labels.select("id", F.col("cluster").cast("int")), "id")
            .join(desc, "id").select(*RESULT_COLUMNS))


def cluster_sizes(result: DataFrame) -> DataFrame:
    """Rows per cluster and non-NULL counts of the columns the summaries use."""
    return result.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("address1").alias("n_address1"),
        F.count("price").alias("n_price"), F.count("categories1").alias("n_categories1"))


def cluster_centroids(result: DataFrame) -> DataFrame:
    """Arithmetic mean latitude and longitude per cluster (not a spherical mean)."""
    return result.groupBy("cluster").agg(F.avg("latitude").alias("latitude"),
                                         F.avg("longitude").alias("longitude"))


def _slots(result: DataFrame, slots: list[str], name: str) -> DataFrame:
    """(cluster, <name>, has_address) per non-NULL slot value, from one scan."""
    vals = F.explode(F.array(*[F.col(s) for s in slots]))
    return (result.select("cluster", F.col("address1").isNotNull().alias("has_address"),
                          vals.alias(name))
            .where(F.col(name).isNotNull()))


def found_categories(result: DataFrame) -> DataFrame:
    """Rows with an address by cluster and category, for the pairs that occur."""
    return (_slots(result, CATEGORY_SLOTS, "category").groupBy("cluster", "category")
            .agg(F.count_if("has_address").cast("bigint").alias("n")))


def category_counts(result: DataFrame) -> DataFrame:
    """Cluster by category counts over the three slots, counting only rows
    with an address; every category seen anywhere is listed for every
    cluster, with n = 0 where it does not occur."""
    counts = found_categories(result)
    clusters = result.select("cluster").distinct()
    blocks = clusters.count() // LABELS_PER_BLOCK + 1
    labels = (clusters.groupBy(F.pmod(F.hash("cluster"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list("cluster").alias("labels")))
    grid = (counts.select("category").distinct()
            .select("category", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
            .join(labels, "block").select("category", F.explode("labels").alias("cluster")))
    return (grid.join(counts, ["cluster", "category"], "left")
            .select("cluster", "category", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def top_categories(counts: DataFrame, result: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent categories of each cluster (n > 0), ties by
    category; NULL where fewer exist.  A window per cluster over its category
    counts, which are already aggregated."""
    w = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("category").asc())
    ranked = (counts.where(F.col("n") > 0).withColumn("r", F.row_number().over(w))
              .where(F.col("r") <= k))
    wide = ranked.groupBy("cluster").agg(
        *[F.max(F.when(F.col("r") == i, F.col("category"))).alias(f"category{i}")
          for i in range(1, k + 1)])
    clusters = result.select("cluster").distinct()
    return clusters.join(wide, "cluster", "left").select(
        "cluster", *[f"category{i}" for i in range(1, k + 1)])


def cluster_price_band(result: DataFrame) -> DataFrame:
    """Mean price level of each cluster's priced rows and its price band."""
    return (result.groupBy("cluster")
            .agg(F.avg(price_to_level(F.col("price"))).alias("avg_level"))
            .select("cluster", "avg_level", level_to_price(F.col("avg_level")).alias("price")))


def transaction_share(result: DataFrame, listings: DataFrame) -> DataFrame:
    """Per cluster and transaction type: (row, slot) pairs holding it among
    rows with an address, and their share of those rows."""
    addressed = (result.where(F.col("address1").isNotNull()).select("id", "cluster")
                 .join(listings.select("id", *TRANSACTION_SLOTS), "id"))
    per = addressed.groupBy("cluster").agg(F.count(F.lit(1)).alias("_rows"))
    vals = (addressed.select("cluster", F.explode(F.array(*[F.col(s) for s in TRANSACTION_SLOTS]))
                             .alias("transaction"))
            .where(F.col("transaction").isNotNull())
            .groupBy("cluster", "transaction").agg(F.count(F.lit(1)).alias("n")))
    return (vals.join(per, "cluster")
            .select("cluster", "transaction", F.col("n").cast("bigint"),
                    (F.col("n") / F.col("_rows")).alias("share")))


def cluster_profile(result: DataFrame) -> DataFrame:
    """One dashboard row per cluster: its three leading categories and its
    price band, matched on the cluster label."""
    tops = top_categories(found_categories(result), result)
    band = cluster_price_band(result).select("cluster", "price")
    return tops.join(band, "cluster", "left").select(
        "cluster", "category1", "category2", "category3", "price")


def area_sentiment(businesses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Businesses, mean sentiment and mean rating by borough and neighborhood.

    ``businesses``: zip_code (text), nlp_avg_score, rating.  Every area of the ledger
    is listed; businesses whose zip code is missing, not a number or unknown are
    counted with both names NULL.  Rows are summed by zip code before the join, so
    no area's businesses travel together.  A zip code listed under several areas
    counts for the first by name.
    """
    by_zip = businesses.groupBy(text_to_whole_int(F.col("zip_code")).cast("bigint").alias("zip")).agg(
        F.sum("nlp_avg_score").alias("score"), F.count("nlp_avg_score").alias("scored"),
        F.sum("rating").alias("stars"), F.count("rating").alias("rated"), F.count(F.lit(1)).alias("n"))
    areas = ledger.groupBy("zip").agg(F.min(F.struct("borough", "neighborhood")).alias("area"))
    placed = by_zip.join(areas, "zip", "left").select(
        "area.borough", "area.neighborhood", "score", "scored", "stars", "rated", "n")
    listed = ledger.select("borough", "neighborhood", F.lit(0.0).alias("score"), F.lit(0).alias("scored"),
                           F.lit(0.0).alias("stars"), F.lit(0).alias("rated"), F.lit(0).alias("n"))
    total = placed.unionByName(listed).groupBy("borough", "neighborhood").agg(
        *[F.sum(c).alias(c) for c in ("score", "scored", "stars", "rated", "n")])
    return total.select("borough", "neighborhood", F.col("n").cast("bigint").alias("n_businesses"),
                        F.when(F.col("scored") > 0, F.col("score") / F.col("scored")).alias("avg_sentiment"),
                        F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("avg_rating"))
