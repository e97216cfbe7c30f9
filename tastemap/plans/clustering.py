"""Clustering jobs over a data folder: k-means, density, Ward, segmentation.

Feature sets:

* ``pca``: latitude_z, longitude_z, pc1_z, pc2_z (the final segmentation input);
* ``std``: raw latitude and longitude plus z-scored popularity, stars and
  sentiment (the k-means comparison input);
* density: raw latitude and longitude plus min-max stars and sentiment.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import density as DN
from tastemap.operators import features as FE
from tastemap.operators import kmeans as KM
from tastemap.operators import silhouette as SI
from tastemap.operators import summary as SU
from tastemap.operators import ward as WD
from tastemap.plans.features import build_features
from tastemap.plans.listings import one_listing_per_id
from tastemap.schemas import FEATURE_COLUMNS
from tastemap.session import materialize, new_run_id, output_dir
from tastemap.sources.tables import csv_sink

PCA_COLS = ["latitude_z", "longitude_z", "pc1_z", "pc2_z"]
STD_COLS = ["latitude", "longitude", "review_count_z", "rating_z", "nlp_avg_score_z"]
DENSITY_COLS = ["latitude", "longitude", "rating_mm", "nlp_avg_score_mm"]
KNN_COLS = ["latitude", "longitude", "review_count_mm", "rating_mm", "nlp_avg_score_mm"]
Z_COLS = ["latitude_z", "longitude_z", "review_count_z", "rating_z", "nlp_avg_score_z"]

# The density search grid: 30 radii from 1 to 20 km and densities 5, 10, ... 40.
SEARCH_RADII_KM = [float(x) for x in np.linspace(1.0, 20.0, 30)]
SEARCH_MIN_SAMPLES = list(range(5, 45, 5))
FINAL_EPS_KM = 12.8
FINAL_MIN_SAMPLES = 5
NO_CLUSTERS_SCORE = -20.0
TIED = 1e-9


def pca_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.spatial_pca_features(build_features(spark, data_dir)).persist()


def std_points(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = build_features(spark, data_dir)
    return FE.standard_scale(feats, FE.NON_SPATIAL, keep=FE.SPATIAL).persist()


def density_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.minmax_scale(build_features(spark, data_dir)).persist()


# ------------------------------------------------------------------ k-means

def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 7, seed: int = 42,
                    features: str = "pca") -> DataFrame:
    """k-means labels (k = 7) on coordinates plus two principal components (``pca``),
    or on coordinates plus the three z-scored features (``std``)."""
    if features == "std":
        return KM.kmeans(std_points(spark, data_dir), STD_COLS, k, seed)
    return KM.kmeans(pca_points(spark, data_dir), PCA_COLS, k, seed)


def kmeans_elbow(spark: SparkSession, data_dir: str, ks: range = range(1, 20),
                 seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares for k = 1 .. 19, to choose k by the elbow."""
    pts = std_points(spark, data_dir)
    costs = {k: cost for k, (_, cost) in KM.fit_many(pts, STD_COLS, [k for k in ks if k > 1], seed).items()}
    single = KM.exact_single_cluster_inertia(pts, STD_COLS)
    return spark.createDataFrame([(k, single if k == 1 else costs.get(k, 0.0)) for k in ks], "k int, inertia double")


def kmeans_silhouette_sweep(spark: SparkSession, data_dir: str, ks: range = range(2, 21),
                            seed: int = 42) -> DataFrame:
    """Exact silhouette of k-means for k = 2 .. 20 on the std and pca sets."""
    parts = []
    for name, pts, cols in (("std", std_points(spark, data_dir), STD_COLS),
                            ("pca", pca_points(spark, data_dir), PCA_COLS)):
        labelled = materialize(KM.with_many_clusters(pts, cols, list(ks), seed), "kmeans-sweep")
        sil = SI.silhouette_by_group(labelled, cols, [f"cluster_k{k}" for k in ks])
        ks_arr = F.array(*[F.lit(k) for k in ks])
        parts.append(sil.select(F.lit(name).alias("features"),
                                F.element_at(ks_arr, F.col("g") + 1).cast("int").alias("k"),
                                "silhouette"))
    return parts[0].unionByName(parts[1])


def kmeans_multi_k(spark: SparkSession, data_dir: str, ks: range = range(2, 9),
                   seed: int = 42, report_dir: str | None = None) -> DataFrame:
    """One label column per k = 2 .. 8 on the final features.  The silhouette
    of each k is written as a report table next to the job's outputs."""
    pts = pca_points(spark, data_dir)
    labelled = materialize(KM.with_many_clusters(pts, PCA_COLS, list(ks), seed), "kmeans-multi-k")
    sil = SI.silhouette_by_group(labelled, PCA_COLS, [f"cluster_k{k}" for k in ks])
    ks_arr = F.array(*[F.lit(k) for k in ks])
    report = sil.select(F.element_at(ks_arr, F.col("g") + 1).cast("int").alias("k"), "silhouette")
    report.write.mode("overwrite").parquet(
        report_dir or f"{output_dir(spark)}/kmeans-multi-k-{new_run_id()}/silhouette")
    return labelled.select("id", *[f"cluster_k{k}" for k in ks])


# ------------------------------------------------------------------ density

def knn_distance_curve(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Sorted distance of every business to its k-th nearest point (itself counted)."""
    return DN.knn_distance_curve(density_points(spark, data_dir), KNN_COLS, k)


def knee_point(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The knee of the sorted k-NN distance curve, a hint for the density radius."""
    return DN.knee_point(knn_distance_curve(spark, data_dir, k))


def dbscan_clusters(spark: SparkSession, data_dir: str, eps_km: float = FINAL_EPS_KM,
                    min_samples: int = FINAL_MIN_SAMPLES) -> DataFrame:
    """Density clusters by location, stars and sentiment: id, cluster, is_core."""
    return DN.dbscan(density_points(spark, data_dir), DENSITY_COLS, DN.km_to_radius(eps_km), min_samples)


def dbscan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters, noise points and silhouette (noise as one more cluster) of the final density run."""
    pts = density_points(spark, data_dir)
    labels = materialize(DN.dbscan(pts, DENSITY_COLS, DN.km_to_radius(FINAL_EPS_KM), FINAL_MIN_SAMPLES),
                         "dbscan-labels")
    counts = labels.agg(
        F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).cast("bigint").alias("n_clusters"),
        F.count_if(F.col("cluster") == -1).cast("bigint").alias("n_noise"))
    sil = SI.silhouette_score(pts.join(labels, "id"), DENSITY_COLS, "cluster").collect()[0]["silhouette"]
    return counts.select("n_clusters", "n_noise", F.lit(sil).cast("double").alias("silhouette"))


def density_search(spark: SparkSession, data_dir: str, radii_km: list[float], min_samples: list[int],
                   sample: int | None = None, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Labels (g, id, cluster) and scores of every (radius, density) setting g."""
    pts = density_points(spark, data_dir)
    settings = [(DN.km_to_radius(e), m) for e in radii_km for m in min_samples]
    labels = materialize(DN.dbscan_many(pts, DENSITY_COLS, settings), "dbscan-grid-labels")
    wide = labels.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("g", "cluster"))).alias("_l"))
    wide = wide.select("id", F.transform("_l", lambda s: s["cluster"]).alias("_labs"))
    label_cols = [f"_s{g}" for g in range(len(settings))]
    pts_l = materialize(pts.join(wide, "id").select(
        "id", *DENSITY_COLS, *[F.col("_labs")[g].alias(c) for g, c in enumerate(label_cols)]), "dbscan-grid-points")
    sil = SI.silhouette_by_group(pts_l, DENSITY_COLS, label_cols, sample=sample, seed=seed)
    counts = labels.groupBy("g").agg(
        F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).cast("bigint").alias("n_clusters"),
        F.count_if(F.col("cluster") == -1).cast("bigint").alias("n_noise"))
    grid = spark.createDataFrame([(g, float(e), int(m)) for g, (e, m) in
                                  enumerate((e, m) for e in radii_km for m in min_samples)],
                                 "g int, eps_km double, min_samples int")
    scored = (grid.join(counts, "g").join(sil.select("g", "silhouette"), "g", "left")
              .withColumn("score", F.when(F.col("n_clusters") >= 2, F.col("silhouette"))
                          .otherwise(F.lit(NO_CLUSTERS_SCORE))))
    return labels, materialize(scored, "dbscan-grid-scores")


def _best_setting(scored: DataFrame) -> DataFrame:
    """The setting with the best score.  Scores closer than TIED are ties, which go to the
    smallest radius, then to the smallest density."""
    top = scored.agg(F.max("score").alias("_top"))
    return (scored.join(F.broadcast(top), F.col("_top").isNull() | (F.col("score") >= F.col("_top") - TIED)).drop("_top")
            .orderBy("eps_km", "min_samples").limit(1))


def _first_best_marked(scored: DataFrame) -> DataFrame:
    best = _best_setting(scored).select("g", F.lit(True).alias("best"))
    return (scored.join(best, "g", "left")
            .select("eps_km", "min_samples", "n_clusters", "n_noise", "score",
                    F.coalesce("best", F.lit(False)).alias("best")))


def dbscan_grid_search(spark: SparkSession, data_dir: str,
                       radii_km: list[float] = SEARCH_RADII_KM,
                       min_samples: list[int] = SEARCH_MIN_SAMPLES) -> DataFrame:
    """Every (radius, density) setting scored by silhouette; the first best marked."""
    return _first_best_marked(density_search(spark, data_dir, radii_km, min_samples)[1])


def dbscan_grid_search_sampled(spark: SparkSession, data_dir: str,
                               radii_km: list[float] = SEARCH_RADII_KM,
                               min_samples: list[int] = SEARCH_MIN_SAMPLES,
                               sample: int = SI.SAMPLE, seed: int = 42) -> DataFrame:
    """The density search for large tables: every point is clustered, the silhouette is
    the mean over ``sample`` points, each compared with all.  With the default sample it
    is within 0.02 of the exact value in at least 99 of 100 seeds."""
    return _first_best_marked(density_search(spark, data_dir, radii_km, min_samples, sample, seed)[1])


def dbscan_best_clusters(spark: SparkSession, data_dir: str,
                         radii_km: list[float] = SEARCH_RADII_KM,
                         min_samples: list[int] = SEARCH_MIN_SAMPLES) -> DataFrame:
    """Labels of every business at the setting that scores best, with that setting.

    Scores closer than TIED are ties, which go to the smallest radius, then the
    smallest density.  No rows when no setting finds two clusters.
    """
    labels, scored = density_search(spark, data_dir, radii_km, min_samples)
    best = _best_setting(scored.where((F.col("n_clusters") >= 2) & F.col("score").isNotNull()))
    return labels.join(F.broadcast(best), "g").select("id", "cluster", "eps_km", "min_samples", "score")


# --------------------------------------------------------------------- Ward

def ward_linkage(spark: SparkSession, data_dir: str, cols: list[str] = Z_COLS) -> DataFrame:
    """The full Ward merge tree of the z-scored features, or of those named in ``cols``."""
    pts = FE.standard_scale(build_features(spark, data_dir))
    return WD.ward_linkage(pts, cols)


def ward_clusters(spark: SparkSession, data_dir: str, k: int = 4, height: float | None = None) -> DataFrame:
    """Flat Ward clusters on the z-scored features: ``k`` of them, or those below ``height``."""
    pts = FE.standard_scale(build_features(spark, data_dir))
    return WD.ward_clusters(pts, Z_COLS, k, height)


def ward_height_cuts(spark: SparkSession, data_dir: str, scaled_height: float = 100.0,
                     raw_height: float = 30_000.0) -> DataFrame:
    """Ward clusters cut at a height, on z-scored and on raw features side by side."""
    feats = build_features(spark, data_dir)
    scaled = WD.ward_clusters(FE.standard_scale(feats), Z_COLS, height=scaled_height)
    raw = WD.ward_clusters(feats, FEATURE_COLUMNS, height=raw_height)
    return scaled.withColumnRenamed("cluster", "scaled_cluster").join(
        raw.withColumnRenamed("cluster", "raw_cluster"), "id")


def ward_microclusters(spark: SparkSession, data_dir: str, k: int = 4,
                       cell_width: float = 0.5) -> DataFrame:
    """Approximate Ward clusters by linking weighted grid-cell micro-clusters of rows."""
    pts = FE.standard_scale(build_features(spark, data_dir))
    return WD.ward_microclusters(pts, Z_COLS, k, cell_width)


# ------------------------------------------------------------- segmentation

def segment_features(listings: DataFrame, feats: DataFrame, k: int = 7, seed: int = 42) -> DataFrame:
    """The segmentation table of businesses with features."""
    return SU.cluster_result(listings, feats, KM.kmeans(FE.spatial_pca_features(feats), PCA_COLS, k, seed))


def save_segments(result: DataFrame, target: str) -> DataFrame:
    """Write the segmentation table as Parquet and as CSV with a header; returns it."""
    result.write.mode("overwrite").parquet(f"{target}/cluster_result")
    written = result.sparkSession.read.parquet(f"{target}/cluster_result")
    csv_sink(written, f"{target}/cluster_result_csv")
    return written


def save_profile(result: DataFrame, target: str | None = None) -> DataFrame:
    """Write one summary row per cluster as Parquet and as CSV with a header; returns them."""
    target = target or f"{output_dir(result.sparkSession)}/profile-{new_run_id()}"
    SU.cluster_profile(result).write.mode("overwrite").parquet(f"{target}/by_cluster")
    written = result.sparkSession.read.parquet(f"{target}/by_cluster")
    csv_sink(written, f"{target}/by_cluster_csv")
    return written


def segment_businesses(spark: SparkSession, data_dir: str, k: int = 7, seed: int = 42,
                       out_dir: str | None = None) -> DataFrame:
    """The final segmentation table, also written as CSV with a header."""
    result = segment_features(one_listing_per_id(spark, data_dir), build_features(spark, data_dir), k, seed)
    return save_segments(result, out_dir or f"{output_dir(spark)}/segmentation-{new_run_id()}")


def reviews_to_segments(spark: SparkSession, data_dir: str, k: int = 7, seed: int = 42,
                        out_dir: str | None = None) -> DataFrame:
    """Listings and scored reviews to k-means segments to the per-cluster profile."""
    target = out_dir or f"{output_dir(spark)}/segments-{new_run_id()}"
    return save_profile(segment_businesses(spark, data_dir, k, seed, target), target)
