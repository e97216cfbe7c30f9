"""Per-business sentiment, the clustering feature table and its scalings.

Scaling statistics (means, deviations, ranges, a 3 x 3 covariance matrix) are
single-row aggregates: they are computed on the executors, and only that one
row comes back to the driver, where it becomes literals in the projection.
That keeps the scaled table a narrow map over the features, with no join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.sentiment import POSITIVE_LABEL, with_signed_sentiment
from tastemap.schemas import FEATURE_COLUMNS

NON_SPATIAL = ["review_count", "rating", "nlp_avg_score"]
SPATIAL = ["latitude", "longitude"]


def signed_sentiment(scored: DataFrame, positive_label: str = POSITIVE_LABEL) -> DataFrame:
    """Scored reviews with scores_adj, scores_final and labels_final."""
    return with_signed_sentiment(scored, positive_label=positive_label)


def business_sentiment(signed: DataFrame) -> DataFrame:
    """Unweighted mean signed score per business over its scored reviews.

    Columns: id, nlp_avg_score, n_scored.  The average is a partial aggregate,
    so a business holding a large share of all reviews is summed on the map
    side before the shuffle.
    """
    return (signed.where(F.col("scores_final").isNotNull())
            .groupBy("id")
            .agg(F.avg("scores_final").alias("nlp_avg_score"),
                 F.count("scores_final").alias("n_scored")))


def build_features(independent: DataFrame, listings: DataFrame,
                   sentiment: DataFrame) -> DataFrame:
    """Clustering input: location, popularity, stars and mean sentiment.

    One row per independent listed business with a sentiment row and all four
    listing features present.  ``independent`` carries the ids to keep,
    ``listings`` one row per id.  Sentiment is aggregated before the join.
    """
    feats = (listings.join(independent.select("id"), "id", "left_semi")
             .select("id", "latitude", "longitude", "review_count", "rating")
             .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                    & F.col("review_count").isNotNull() & F.col("rating").isNotNull()))
    return (feats.join(sentiment.select("id", "nlp_avg_score"), "id", "inner")
            .select("id", F.col("latitude").cast("double"), F.col("longitude").cast("double"),
                    F.col("review_count").cast("int"), F.col("rating").cast("double"),
                    F.col("nlp_avg_score").cast("double")))


def _one_row(df: DataFrame, *aggs) -> dict:
    row = df.agg(*aggs).collect()[0]
    return row.asDict()


def minmax_scale(features: DataFrame, cols: list[str] = NON_SPATIAL,
                 keep: list[str] = SPATIAL, suffix: str = "_mm") -> DataFrame:
    """``(x - min) / (max - min)`` per column; a constant column gives 0."""
    stats = _one_row(features, *[F.min(c).alias(f"lo_{c}") for c in cols],
                     *[F.max(c).alias(f"hi_{c}") for c in cols])
    out = []
    for c in cols:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        if lo is None or hi is None or hi == lo:
            expr = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            expr = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))
        out.append(expr.alias(c + suffix))
    return features.select("id", *keep, *out)


def standard_scale(features: DataFrame, cols: list[str] = FEATURE_COLUMNS,
                   keep: list[str] | None = None, suffix: str = "_z") -> DataFrame:
    """Population z-scores ``(x - mean) / sd``; a constant column gives 0."""
    stats = _one_row(features, *[F.avg(c).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    out = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None or s is None or s == 0 or np.isnan(s):
            expr = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            expr = (F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s))
        out.append(expr.alias(c + suffix))
    return features.select("id", *(keep or []), *out)


def principal_axes(features: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Column means and unit principal axes (rows, by decreasing eigenvalue).

    The population covariance matrix is one aggregate row; it is
    decomposed on the driver (it is d x d).  Each axis is signed so that its
    largest-magnitude entry is positive.
    """
    d = len(cols)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}")
             for i in range(d) for j in range(i, d)]
    row = _one_row(features, *aggs)
    if row["m0"] is None:  # no rows
        return np.zeros(d), np.eye(d)
    means = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    axes = vecs[:, order].T
    for k in range(d):
        if axes[k, np.argmax(np.abs(axes[k]))] < 0:
            axes[k] = -axes[k]
    return means, axes


def spatial_pca_features(features: DataFrame, spatial: list[str] = SPATIAL,
                         other: list[str] = NON_SPATIAL, n_components: int = 2) -> DataFrame:
    """Coordinates plus principal components of the unscaled other features,
    then all of them z-scored.

    Components are projections of the mean-centred rows onto the axes of
    :func:`principal_axes`.  Output: id, <spatial>_z, pc1_z, pc2_z.
    """
    means, axes = principal_axes(features, other)
    pcs = []
    for k in range(n_components):
        expr = None
        for j, c in enumerate(other):
            term = (F.col(c).cast("double") - F.lit(float(means[j]))) * F.lit(float(axes[k, j]))
            expr = term if expr is None else expr + term
        pcs.append(expr.alias(f"pc{k + 1}"))
    projected = features.select("id", *spatial, *pcs)
    return standard_scale(projected, spatial + [f"pc{k + 1}" for k in range(n_components)])
