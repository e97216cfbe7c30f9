"""Ward hierarchical clustering as rounds of reciprocal-nearest-neighbour merges.

Ward's criterion is reducible: every pair of clusters that are each other's nearest
neighbour can merge in the same round without changing the tree (Murtagh, 1983), and a
merged cluster is never nearer to a third one than its parts were.  So the table of live
clusters keeps each one's nearest neighbour.  Each round:

1. clusters without a known neighbour (new ones, and those whose neighbour merged) look
   for the nearest live cluster under the Ward height sqrt(2 na nb / (na + nb)) * |ca - cb|,
   ties to the smaller key, by a blocked kernel that returns one candidate per cluster and
   block pair;
2. reciprocal pairs merge into a cluster with the summed size and the size-weighted centroid;
3. both tables are written to the shared folder, cutting the lineage.

Once the live clusters fit one block, one task merges the rest.

Cluster keys are ``round * n + least leaf``, unique for the whole run.  At
the end merges are numbered by increasing height (children first on ties):
the i-th merge creates node n + i; leaves are 0 .. n-1 in ascending id order.

A round compares the clusters that look for a neighbour with all live ones; for large
tables, :func:`ward_microclusters` links weighted micro-clusters instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators.blocks import DEFAULT_MAX_BLOCK, cogroup_pairs, pair_blocks, row_chunks
from tastemap.operators.ranking import dense_ids, global_rank
from tastemap.session import materialize, shared_dir


def _heights(a: np.ndarray, na: np.ndarray, b: np.ndarray, nb: np.ndarray) -> np.ndarray:
    """Ward heights between clusters of given centroids and sizes."""
    acc = np.zeros((len(a), len(b)))
    for j in range(a.shape[1]):
        diff = a[:, j][:, None] - b[:, j][None, :]
        acc += diff * diff
    return np.sqrt(2.0 * na[:, None] * nb[None, :] / (na[:, None] + nb[None, :])) * np.sqrt(acc)


def _nn_kernel(cols: list[str]):
    def kernel(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"key": [], "nn": [], "h": []})
        right = right.sort_values("key")  # argmin takes the first: ties go to the smallest key
        a, b = left[cols].to_numpy(float), right[cols].to_numpy(float)
        na, nb = left["size"].to_numpy(float), right["size"].to_numpy(float)
        ka, kb = left["key"].to_numpy(), right["key"].to_numpy()
        found = []
        for sl in row_chunks(len(a)):
            h = _heights(a[sl], na[sl], b, nb)
            h[ka[sl][:, None] == kb[None, :]] = np.inf
            best = h.argmin(axis=1)
            found.append(pd.DataFrame({"key": ka[sl], "nn": kb[best], "h": h[np.arange(len(best)), best]}))
        return pd.concat(found, ignore_index=True)
    return kernel


def _with_neighbours(live: DataFrame, cols: list[str], n_live: int, max_block: int) -> DataFrame:
    """Find the nearest neighbour of the clusters that have none."""
    own = ["key", "leaf", "size", "top", *cols]
    seeking = live.where("nn is null")
    left, right = pair_blocks(seeking.select("key", "size", *cols), live.select("key", "size", *cols), "key",
                              seeking.count(), n_live, max_block)
    found = (cogroup_pairs(left, right, _nn_kernel(cols), "key long, nn long, h double")
             .where(F.col("h") < F.lit(float("inf"))).groupBy("key").agg(F.min(F.struct("h", "nn")).alias("best"))
             .select("key", "best.nn", "best.h"))
    return live.where("nn is not null").unionByName(
        seeking.select(*own).join(found, "key").select(*own, "nn", "h"))


_MERGE = "new long, ka long, kb long, h double, size double, round long"


def _finish(cols: list[str], n: int, rnd: int):
    """Merge all clusters of one table, always the pair of the least height."""
    def merge(live: pd.DataFrame) -> pd.DataFrame:
        live = live.sort_values("key")
        x, size, key = live[cols].to_numpy(float), live["size"].to_numpy(float), live["key"].to_numpy().copy()
        leaf, top = live["leaf"].to_numpy().copy(), live["top"].to_numpy(float).copy()
        x, size, alive = x.copy(), size.copy(), np.ones(len(live), bool)
        h = np.vstack([_heights(x[sl], size[sl], x, size) for sl in row_chunks(len(x))])
        np.fill_diagonal(h, np.inf)
        near = h.argmin(axis=1)
        least = h[np.arange(len(h)), near]
        merges = []
        for step in range(1, len(live)):
            a = int(least.argmin())
            b = int(near[a])
            leaf[a], top[a] = min(leaf[a], leaf[b]), max(least[a], top[a], top[b])
            new = (rnd + step) * n + leaf[a]
            merges.append((new, min(key[a], key[b]), max(key[a], key[b]), top[a], size[a] + size[b], rnd + step))
            x[a] = (x[a] * size[a] + x[b] * size[b]) / (size[a] + size[b])
            size[a], key[a], alive[b] = size[a] + size[b], new, False
            h[b], h[:, b], least[b] = np.inf, np.inf, np.inf
            h[a] = np.where(alive, _heights(x[a:a + 1], size[a:a + 1], x, size)[0], np.inf)
            h[a, a] = np.inf
            h[:, a] = h[a]
            again = np.flatnonzero(alive & ((near == a) | (near == b)))
            again = np.union1d(again, [a])
            near[again] = h[again].argmin(axis=1)
            least[again] = h[again, near[again]]
        return pd.DataFrame(merges, columns=["new", "ka", "kb", "h", "size", "round"])
    return merge


def ward_merges(nodes: DataFrame, cols: list[str], max_block: int = DEFAULT_MAX_BLOCK) -> tuple[DataFrame, int]:
    """Merge table of Ward linkage over weighted starting clusters.

    ``nodes``: leaf (0 .. n-1), size, and the centroid ``cols``.  Returns
    (merges, n) with merges: node, left, right, height, size.
    """
    shared_dir(nodes.sparkSession)
    own = ["key", "leaf", "size", "top", *cols]
    unknown = [F.lit(None).cast("long").alias("nn"), F.lit(None).cast("double").alias("h")]
    live = materialize(nodes.select(
        F.col("leaf").cast("long").alias("key"), F.col("leaf").cast("long").alias("leaf"),
        F.col("size").cast("double").alias("size"), F.lit(0.0).alias("top"),  # height of its last merge
        *[F.col(c).cast("double").alias(c) for c in cols], *unknown), "ward-live")
    n = n_live = live.count()
    merges, rnd = [], 0
    while n_live > max_block:
        rnd += 1
        live = materialize(_with_neighbours(live, cols, n_live, max_block), "ward-live")
        a, b = ([F.col(c).alias(f"{side}_{c}") for c in [*own, "nn", "h"]] for side in "ab")
        pairs = live.select(*a).join(live.select(*b), (F.col("a_nn") == F.col("b_key")) & (F.col("b_nn") == F.col("a_key"))
                                     & (F.col("a_key") < F.col("b_key")))
        size, leaf = F.col("a_size") + F.col("b_size"), F.least("a_leaf", "b_leaf")
        merged = materialize(pairs.select(
            (F.lit(rnd) * F.lit(n) + leaf).cast("long").alias("key"), leaf.alias("leaf"), size.alias("size"),
            F.greatest("a_h", "a_top", "b_top").alias("top"),
            *[((F.col(f"a_{c}") * F.col("a_size") + F.col(f"b_{c}") * F.col("b_size")) / size).alias(c) for c in cols],
            F.col("a_key").alias("ka"), F.col("b_key").alias("kb")), "ward-merged")
        n_merged = merged.count()
        if not n_merged:  # rounding errors between equal heights: look at all clusters again
            live = live.select(*own, *unknown)
            continue
        merges.append(merged.select(F.col("key").alias("new"), "ka", "kb", F.col("top").alias("h"), "size",
                                    F.lit(rnd).cast("long").alias("round")))
        gone = merged.select(F.explode(F.array("ka", "kb")).alias("gone"))
        lost = F.col("gone").isNotNull()
        live = (live.join(gone, F.col("key") == F.col("gone"), "left_anti").join(gone, F.col("nn") == F.col("gone"), "left")
                .select(*own, *[F.when(~lost, F.col(c)).alias(c) for c in ("nn", "h")])
                .unionByName(merged.select(*own, *unknown)))
        live = materialize(live, "ward-live")
        n_live -= n_merged
    if n_live > 1:  # at most max_block rows
        merges.append(live.groupBy().applyInPandas(_finish(cols, n, rnd), _MERGE))
    if not merges:
        return nodes.sparkSession.createDataFrame(
            [], "node bigint, left bigint, right bigint, height double, size bigint"), n
    allm = merges[0]
    for m in merges[1:]:
        allm = allm.unionByName(m)
    ranked = global_rank(allm, [F.col("h").asc(), F.col("round").asc(), F.col("new").asc()], "_i")
    ranked = materialize(ranked.withColumn("node", F.col("_i") - 1 + F.lit(n)), "ward-ranked")
    names = ranked.select(F.col("new").alias("_k"), F.col("node").alias("_node"))

    def child(col: str) -> DataFrame:
        return F.when(F.col(col) < n, F.col(col))

    out = (ranked.join(names.select(F.col("_k").alias("ka"), F.col("_node").alias("na")), "ka", "left")
           .join(names.select(F.col("_k").alias("kb"), F.col("_node").alias("nb")), "kb", "left")
           .select("node", F.coalesce("na", child("ka")).alias("x"), F.coalesce("nb", child("kb")).alias("y"),
                   F.col("h").alias("height"), F.col("size").cast("bigint").alias("size")))
    return out.select("node", F.least("x", "y").cast("bigint").alias("left"),
                      F.greatest("x", "y").cast("bigint").alias("right"), "height", "size"), n


def leaf_nodes(points: DataFrame, cols: list[str]) -> DataFrame:
    """Points as starting clusters: leaf = rank of id - 1, size 1."""
    ids = dense_ids(points, "id", F.col("id").asc(), "leaf")
    return points.join(ids, "id").select("id", "leaf", F.lit(1.0).alias("size"), *cols)


def ward_linkage(points: DataFrame, cols: list[str]) -> DataFrame:
    """The full merge tree: node, left, right, height, size."""
    return ward_merges(leaf_nodes(points, cols).drop("id"), cols)[0]


def _top_ancestor(merges: DataFrame, n: int, n_keep: int | None = None,
                  max_height: float | None = None) -> DataFrame:
    """For each leaf, its highest ancestor among the kept merges (pointer jumping)."""
    kept = merges
    if n_keep is not None:
        kept = kept.where(F.col("node") < F.lit(n + n_keep))
    if max_height is not None:
        kept = kept.where(F.col("height") <= F.lit(max_height))
    parent = (kept.select(F.col("left").alias("child"), F.col("node").alias("parent"))
              .unionByName(kept.select(F.col("right").alias("child"), F.col("node").alias("parent"))))
    parent = materialize(parent, "ward-parent")
    while True:
        hop = (parent.alias("p").join(parent.alias("q"), F.col("p.parent") == F.col("q.child"), "left")
               .select(F.col("p.child").alias("child"),
                       F.coalesce(F.col("q.parent"), F.col("p.parent")).alias("parent")))
        hop = materialize(hop, "ward-parent")
        changed = hop.join(parent, ["child", "parent"], "left_anti").limit(1).count()
        parent = hop
        if changed == 0:
            return parent


def cut_tree(leaves: DataFrame, merges: DataFrame, n: int, k: int | None = None,
             height: float | None = None) -> DataFrame:
    """Flat clusters: undo the last k - 1 merges (or those above ``height``).

    ``leaves``: id, leaf.  Returns id, cluster numbered by least member id.
    """
    n_keep = None if k is None else max(0, n - k)
    top = _top_ancestor(merges, n, n_keep, height)
    lab = (leaves.join(top.withColumnRenamed("child", "leaf"), "leaf", "left")
           .select("id", F.coalesce("parent", "leaf").alias("group")))
    firsts = lab.groupBy("group").agg(F.min("id").alias("_first"))
    numbered = global_rank(firsts, [F.col("_first").asc()], "_r").select(
        "group", (F.col("_r") - 1).cast("int").alias("cluster"))
    return lab.join(numbered, "group").select("id", "cluster")


def ward_clusters(points: DataFrame, cols: list[str], k: int | None = 4,
                  height: float | None = None) -> DataFrame:
    """id, cluster: flat Ward clusters read off the merge tree."""
    leaves = leaf_nodes(points, cols)
    merges, n = ward_merges(leaves.drop("id"), cols)
    return cut_tree(leaves.select("id", "leaf"), merges, n, k if height is None else None, height)


def ward_microclusters(points: DataFrame, cols: list[str], k: int = 4,
                       cell_width: float = 0.5) -> DataFrame:
    """Approximate Ward clusters for large tables.

    Rows are compressed into weighted micro-clusters, one per occupied grid
    cell of side ``cell_width`` over ``cols`` (a single aggregate, partial on
    the map side); Ward links the micro-clusters by their sizes and
    centroids, the tree is cut into ``k`` groups, and every row takes its
    micro-cluster's group.  Returns id, micro, cluster, where micro is the
    micro-cluster's least member id.
    """
    cell = F.array(*[F.floor(F.col(c) / F.lit(cell_width)).cast("long") for c in cols])
    rows = points.select("id", *cols).withColumn("_cell", cell)
    nodes = (rows.groupBy("_cell").agg(F.count(F.lit(1)).alias("size"),
                                       *[F.avg(c).alias(c) for c in cols],
                                       F.min("id").alias("micro")))
    ranked = global_rank(nodes, [F.col("micro").asc()], "_r").withColumn("leaf", F.col("_r") - 1)
    ranked = materialize(ranked, "ward-micro")
    merges, n = ward_merges(ranked.select("leaf", "size", *cols), cols)
    groups = cut_tree(ranked.select(F.col("micro").alias("id"), "leaf"), merges, n, k)
    by_cell = ranked.select("_cell", "micro").join(
        groups.withColumnRenamed("id", "micro"), "micro")
    return rows.join(by_cell, "_cell").select("id", "micro", "cluster")
