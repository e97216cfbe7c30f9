"""Connected components of a large graph, as DataFrame rounds.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turn every component into a star
around its least node in O(log^2 n) rounds.  Each round is two aggregates and
two joins; the edge table is written to the shared folder every round
so neither the lineage nor the plan statistics grow.  Edges carry a group column ``g`` so many
independent graphs (for example one per parameter setting) share one loop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import materialize


def _norm(edges: DataFrame) -> DataFrame:
    """Both directions, no self loops, no repeats."""
    both = edges.select("g", "u", "v").unionByName(edges.select("g", F.col("v").alias("u"),
                                                                F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("g", "u").agg(F.min("v").alias("mv"))
    m = m.withColumn("m", F.least("u", "mv"))
    out = (e.join(m, ["g", "u"]).where(F.col("v") > F.col("u"))
           .select("g", F.col("v").alias("u"), F.col("m").alias("v")))
    return _norm(out)


def _small_star(e: DataFrame) -> DataFrame:
    smaller = e.where(F.col("v") < F.col("u"))
    m = smaller.groupBy("g", "u").agg(F.min("v").alias("m"))
    moved = smaller.join(m, ["g", "u"]).select("g", F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("g", "u", F.col("m").alias("v"))
    return _norm(moved.unionByName(centre))


#: Edges that one task may hold, some tens of MB.
FEW_EDGES = 1 << 18


def _labels_of_few(n_levels: int):
    """The labels of one graph whose edges fit one task: each level starts from the one before."""
    def label(edges: pd.DataFrame) -> pd.DataFrame:
        nodes, ends = np.unique(edges[["u", "v"]].to_numpy(object).ravel(), return_inverse=True)
        ends, level = ends.reshape(-1, 2), edges["level"].to_numpy()
        least, labels = np.arange(len(nodes)), []
        for t in range(n_levels):
            u, v = ends[level == t].T
            while (least[u] != least[v]).any():
                low = np.minimum(least[u], least[v])
                np.minimum.at(least, least[u], low)
                np.minimum.at(least, least[v], low)
                while (least[least] != least).any():
                    least = least[least]
            labels.append(nodes[least])
        return pd.DataFrame({"g": edges["g"].iloc[0], "node": nodes, "labels": list(np.array(labels, object).T)})
    return label


def connected_components(edges: DataFrame, few_edges: int = FEW_EDGES) -> DataFrame:
    """Component label (least node) of every node that has an edge.

    ``edges``: columns g, u, v (undirected).  Returns g, node, component.
    Nodes without edges are their own component and are not listed.

    Once no more than ``few_edges`` are left, no further rounds are needed: one task
    labels each graph.
    """
    e = materialize(_norm(edges), "cc-edges")
    while True:
        if e.count() <= 2 * few_edges:  # each edge is there in both directions
            node = e.schema["u"].dataType.simpleString()
            few = e.where("u < v").withColumn("level", F.lit(0)).groupBy("g").applyInPandas(
                _labels_of_few(1), f"g {e.schema['g'].dataType.simpleString()}, node {node}, labels array<{node}>")
            return few.select("g", "node", F.col("labels")[0].alias("component"))
        e = materialize(_small_star(_large_star(e)), "cc-edges")
        # Stars: a node with a smaller neighbour has no other neighbour.
        nodes = e.groupBy("g", "u").agg(F.min("v").alias("least"), F.count(F.lit(1)).alias("n"))
        if nodes.where((F.col("least") < F.col("u")) & (F.col("n") > 1)).limit(1).count() == 0:
            break
    stars = e.where(F.col("v") < F.col("u")).select("g", F.col("u").alias("node"),
                                                    F.col("v").alias("component"))
    roots = stars.select("g", F.col("component").alias("node"), "component").distinct()
    return stars.unionByName(roots).distinct()


def components_by_level(edges: DataFrame, n_levels: int, few_edges: int = FEW_EDGES) -> DataFrame:
    """Components of growing graphs: an edge of ``level`` t is there from level t on.

    ``edges``: g, u, v, level (0 .. n_levels - 1).  Returns g, node and labels, whose element
    t is the node's component (its least node) at level t; nodes without edges are not listed.

    The levels are halved like in a binary search, all halves at once.  The components of the
    middle level are found first.  Edges below it go on among the same nodes, those above it
    between whole components, so every edge takes part once in each of log2(n_levels) steps.
    Up to ``few_edges`` edges need no steps: one task labels all levels of a graph.
    """
    if edges.count() <= few_edges:
        return edges.groupBy("g").applyInPandas(_labels_of_few(n_levels), "g int, node string, labels array<string>")
    width = 1 << n_levels.bit_length()  # a range has width - 1 levels: its middle and two halves
    key = lambda df: df.select((F.col("g") * width).cast("int").alias("g"), "u", "v", "level")
    edges, half, steps = materialize(key(edges), "level-edges"), width // 2 - 1, []
    while True:
        middle = F.col("g") % width + half
        found = materialize(connected_components(edges.where(F.col("level") <= middle), few_edges), "level-components")
        steps.append((edges, found, half))
        if half == 0:
            break
        end = lambda name: found.select("g", F.col("node").alias(name), F.col("component").alias(f"_{name}"))
        above = (edges.where(F.col("level") > middle).join(end("u"), ["g", "u"], "left").join(end("v"), ["g", "v"], "left")
                 .select((F.col("g") + half + 1).alias("g"), F.coalesce("_u", "u").alias("u"),
                         F.coalesce("_v", "v").alias("v"), "level").where("u <> v"))
        edges = materialize(edges.where(F.col("level") < middle).unionByName(above), "level-edges")
        half //= 2
    labels = None
    for edges, found, half in reversed(steps):
        nodes = edges.select("g", F.col("u").alias("node")).union(edges.select("g", "v")).distinct()
        nodes = nodes.join(found, ["g", "node"], "left").withColumn("component", F.coalesce("component", "node"))
        parts = [F.array("component")]
        if labels is not None:
            below = labels.select("g", "node", F.col("labels").alias("_below"))
            above = labels.select((F.col("g") - half - 1).alias("g"), F.col("node").alias("component"),
                                  F.col("labels").alias("_above"))
            nodes = nodes.join(below, ["g", "node"], "left").join(above, ["g", "component"], "left")
            parts = [F.coalesce("_below", F.array_repeat("node", half)), *parts,
                     F.coalesce("_above", F.array_repeat("component", half))]
        labels = materialize(nodes.select("g", "node", F.concat(*parts).alias("labels")), "level-labels")
    return labels.select((F.col("g") / width).cast("int").alias("g"), "node", F.slice("labels", 1, n_levels).alias("labels"))
