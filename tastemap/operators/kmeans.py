"""Euclidean k-means with a guaranteed converged assignment.

MLlib's KMeans (k-means|| start, distributed Lloyd steps, at most
``max_iter`` of them) does the heavy lifting.  Its stopping rule is a
centre-movement tolerance, so the labels it returns need not be a fixed point.  A short polish follows: assign every
point to its nearest mean (a column expression over k literal centres, so no
join and no lineage growth), recompute the means with one aggregate, and
repeat until no point moves.  Only the k centres travel to the driver.
A cluster that empties is re-seeded with the point farthest from its centre,
so exactly min(k, distinct points) clusters end up non-empty.

For repeatable results the points are hash-partitioned on the id into the
session's number of shuffle partitions and sorted inside them before the fit,
since MLlib's seeded start depends on partition contents and order.
Clusters are numbered 0, 1, ... by their least member id.

To compare many k, :func:`fit_many` fits them together: a bounded sample gives each k its
start, and every pass over the points then moves the centres of all k that still change.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.session import shuffle_partitions

#: The polish ends after so many steps in a row that do not lower the cost.
MAX_STALLED = 5


def _sq_dist(cols: list[str], centre: list[float]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre)]
    return reduce(lambda a, b: a + b, terms)


def assign(points: DataFrame, cols: list[str], centres: list[list[float]],
           out: str = "cluster") -> DataFrame:
    """Nearest centre (ties to the lowest index) as a column expression."""
    d = F.array(*[_sq_dist(cols, c) for c in centres])
    return points.withColumn(out, (F.array_position(d, F.array_min(d)) - 1).cast("int"))


def _step(labelled: DataFrame, cols: list[str], centres: list[list[float]],
          compare: bool) -> tuple[list[list[float] | None], int, float]:
    """The mean of each cluster, the points that left cluster ``_old`` and the sum of
    squared distances to ``centres``, in one pass."""
    moved = F.count_if(F.col("_old") != F.col("cluster")) if compare else F.lit(0)
    nearest = F.array_min(F.array(*[_sq_dist(cols, c) for c in centres]))
    rows = labelled.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols], moved.alias("_moved"),
                                           F.sum(nearest).alias("_cost")).collect()
    got = {r["cluster"]: [float(r[c]) for c in cols] for r in rows}
    return [got.get(j) for j in range(len(centres))], sum(r["_moved"] for r in rows), sum(r["_cost"] for r in rows)


def _farthest(labelled: DataFrame, cols: list[str], centres: list[list[float]],
              exclude: list[list[float]]) -> list[float]:
    own = F.element_at(F.array(*[_sq_dist(cols, c) for c in centres]), F.col("cluster") + 1)
    cand = labelled
    for e in exclude:
        cand = cand.where(_sq_dist(cols, e) > 0)
    row = cand.orderBy(own.desc(), F.col("id").asc()).select(*cols).limit(1).collect()
    return [float(row[0][c]) for c in cols]


def polish(points: DataFrame, cols: list[str], centres: list[list[float]]) -> list[list[float]]:
    """Lloyd steps from ``centres`` until the assignment is a fixed point;
    returns the final means."""
    before, lowest, stalled = None, math.inf, 0
    while True:
        labelled = assign(points, cols, centres)
        if before:
            labelled = assign(labelled, cols, before, "_old")
        means, moved, cost = _step(labelled, cols, centres, before is not None)
        # Each step lowers the cost, but for rounding errors between points that lie equally near.
        lowest, stalled = min(lowest, cost), 0 if cost < lowest else stalled + 1
        if before and (moved == 0 or stalled > MAX_STALLED):
            return centres
        before = centres
        empty = [j for j, m in enumerate(means) if m is None]
        if empty:
            filled = [m for m in means if m is not None]
            for j in empty:
                means[j] = _farthest(labelled, cols, centres, filled)
                filled.append(means[j])
            before = None
        centres = means


def fit_centres(points: DataFrame, cols: list[str], k: int, seed: int = 42,
                max_iter: int = 300) -> list[list[float]]:
    """Converged k-means centres (min(k, distinct points) of them)."""
    distinct = points.select(*cols).distinct().limit(k).count()
    k_eff = min(k, distinct)
    if k_eff == 0:
        return []
    laid_out = (points.select("id", *cols).repartition(shuffle_partitions(points.sparkSession), "id")
                .sortWithinPartitions("id")).persist()
    vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(laid_out).persist()
    try:
        if k_eff == 1:
            centres = [[float(v) for v in vec.agg(*[F.avg(c) for c in cols]).collect()[0]]]
        else:
            model = KMeans(k=k_eff, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="_v",
                           predictionCol="_p").fit(vec)
            centres = [[float(v) for v in c] for c in model.clusterCenters()]
            while len(centres) < k_eff:
                centres.append(_farthest(assign(vec, cols, centres), cols, centres, centres))
        return polish(laid_out, cols, centres)
    finally:
        vec.unpersist()
        laid_out.unpersist()


def renumber_by_least_id(labelled: DataFrame, col: str = "cluster") -> DataFrame:
    """Relabel clusters 0, 1, ... in order of their least member id."""
    firsts = labelled.groupBy(col).agg(F.min("id").alias("_first")).collect()
    if not firsts:
        return labelled
    order = sorted(firsts, key=lambda r: r["_first"])
    mapping = F.create_map(*[x for i, r in enumerate(order) for x in (F.lit(r[col]), F.lit(i))])
    return labelled.withColumn(col, mapping[F.col(col)].cast("int"))


def with_clusters(points: DataFrame, cols: list[str], k: int = 7, seed: int = 42,
                  out: str = "cluster") -> DataFrame:
    """``points`` with a column of converged k-means labels, numbered by least member id."""
    centres = fit_centres(points, cols, k, seed)
    if not centres:  # no points
        return points.withColumn(out, F.lit(0))
    return renumber_by_least_id(assign(points, cols, centres, out), out)


def kmeans(points: DataFrame, cols: list[str], k: int = 7, seed: int = 42,
           out: str = "cluster") -> DataFrame:
    """id and ``out``: converged k-means labels numbered by least member id."""
    return with_clusters(points.select("id", *cols), cols, k, seed, out).select("id", out)


def exact_single_cluster_inertia(points: DataFrame, cols: list[str]) -> float:
    """k = 1: n times the sum of the population variances."""
    row = points.agg(F.count(F.lit(1)).alias("n"),
                     *[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(cols)]).collect()[0]
    return float(row["n"] * sum(row[f"v{i}"] or 0.0 for i in range(len(cols))))


# ------------------------------------------------------------- many k at once

#: Points that give each k its starting centres, and how many starts are tried on them.
STARTING_POINTS, STARTS = 4096, 8


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each row, ties to the lowest index, and its squared distance."""
    columns = np.ascontiguousarray(x.T)
    found, least = np.zeros(len(x), np.int64), np.full(len(x), np.inf)
    for i, centre in enumerate(centres):  # whole columns at once; a row's few distances would be slow to search
        d = sum((column - at) ** 2 for column, at in zip(columns, centre))
        found[d < least] = i
        np.minimum(least, d, out=least)
    return found, least


def _start(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Starting centres: points far from each other (k-means++), moved to the means of the
    sample while its cost falls; the best of STARTS tries."""
    best, least = None, math.inf
    for _ in range(STARTS):
        centres, away = sample[rng.integers(len(sample))][None], np.inf
        while len(centres) < k:
            away = np.minimum(away, _nearest(sample, centres[-1:])[1])
            centres = np.vstack([centres, sample[rng.choice(len(sample), p=away / away.sum())]])
        cost = math.inf
        while True:
            found, away = _nearest(sample, centres)
            if not away.sum() < cost:
                break
            cost = away.sum()
            filled = np.unique(found)
            centres = centres.copy()
            centres[filled] = [sample[found == j].mean(axis=0) for j in filled]
        if cost < least:
            best, least = centres, cost
    return best


def _pass_over(points: DataFrame, cols: list[str], centres: dict[int, np.ndarray],
               before: dict[int, np.ndarray]) -> pd.DataFrame:
    """For every k and cluster: size, sums, points that moved since ``before``, squared
    distances, and the point farthest from its centre.  One pass, whatever the number of k."""
    sums = [f"s{i}" for i in range(len(cols))]

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, rows = batch[cols].to_numpy(float), []
            for k, own in centres.items():
                found, away = _nearest(x, own)
                moved = found != _nearest(x, before[k])[0] if k in before else np.ones(len(x), bool)
                for cluster in np.unique(found):
                    mine = np.flatnonzero(found == cluster)
                    far = mine[away[mine].argmax()]
                    rows.append([k, cluster, len(mine), moved[mine].sum(), away[mine].sum(), away[far],
                                 x[far].tolist(), *x[mine].sum(axis=0)])
            if rows:
                yield pd.DataFrame(rows, columns=["k", "cluster", "n", "moved", "cost", "far", "at", *sums])

    schema = "k int, cluster int, n long, moved long, cost double, far double, at array<double>, "
    return (points.select(*cols).mapInPandas(part, schema + ", ".join(f"{c} double" for c in sums))
            .groupBy("k", "cluster").agg(*[F.sum(c).alias(c) for c in ["n", "moved", "cost", *sums]],
                                         F.max(F.struct("far", "at")).alias("far")).toPandas())


def fit_many(points: DataFrame, cols: list[str], ks: list[int], seed: int = 42) -> dict[int, tuple[np.ndarray, float]]:
    """Converged k-means centres and their cost (sum of squared distances) for every k.

    A k above the number of distinct points gets one centre for each of them.  No points give
    an empty result.
    """
    kinds = np.array(points.select(*cols).distinct().limit(max(ks)).collect(), float).reshape(-1, len(cols))
    if not len(kinds):
        return {}
    picked = points.select("id", *cols).orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(STARTING_POINTS)
    sample = np.array(picked.select(*cols).collect(), float).reshape(-1, len(cols))
    if len(np.unique(sample, axis=0)) < len(kinds):  # copies fill the sample
        sample = np.vstack([sample, kinds[np.lexsort(kinds.T)]])
    centres = {k: _start(sample, min(k, len(kinds)), np.random.default_rng([seed, k])) for k in ks}
    before, fitted, stalled = {}, {}, dict.fromkeys(ks, 0)
    lowest = dict.fromkeys(ks, math.inf)
    while centres:
        found = _pass_over(points, cols, centres, before)
        for k, rows in found.groupby("k"):
            cost = rows["cost"].sum()
            lowest[k], stalled[k] = min(lowest[k], cost), 0 if cost < lowest[k] else stalled[k] + 1
            empty = np.setdiff1d(np.arange(len(centres[k])), rows["cluster"])
            if not len(empty) and (rows["moved"].sum() == 0 or stalled[k] > MAX_STALLED):
                fitted[k] = centres.pop(k), float(cost)
                continue
            means = centres[k].copy()
            means[rows["cluster"]] = rows[[f"s{i}" for i in range(len(cols))]].to_numpy() / rows["n"].to_numpy()[:, None]
            far = sorted((tuple(f) for f in rows["far"]), reverse=True)
            for j, (_, at) in zip(empty, far):
                means[j] = at
            before[k] = centres[k]
            centres[k] = means
    return fitted


def with_many_clusters(points: DataFrame, cols: list[str], ks: list[int], seed: int = 42,
                       out: str = "cluster_k") -> DataFrame:
    """id, ``cols`` and one column of converged labels for each k, numbered by least member id."""
    fitted = {k: centres for k, (centres, _) in fit_many(points, cols, ks, seed).items()}

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[cols].to_numpy(float)
            labels = np.column_stack([_nearest(x, fitted[k])[0] for k in ks])
            yield batch.assign(_labels=list(labels.astype(np.int32)))

    rows = points.select("id", *[F.col(c).cast("double").alias(c) for c in cols])
    labelled = rows.mapInPandas(label, rows.withColumn("_labels", F.array(F.lit(0))).schema)
    first = (labelled.select("id", F.posexplode("_labels").alias("i", "label")).groupBy("i", "label")
             .agg(F.min("id").alias("first")).orderBy("i", "first").collect())
    columns = []
    for i, k in enumerate(ks):
        order = [r["label"] for r in first if r["i"] == i]
        numbers = F.array(*[F.lit(order.index(label) if label in order else None).cast("int")
                            for label in range(max(order, default=0) + 1)])
        columns.append(F.get(numbers, F.get("_labels", F.lit(i))).alias(f"{out}{k}"))
    return labelled.select("id", *cols, *columns)
