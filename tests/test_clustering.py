from unittest.mock import MagicMock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tastemap.operators import components as CC
from tastemap.operators import features as FE
from tastemap.operators import kmeans as KM
from tastemap.operators import ward as WD


def _points(spark, xs):
    return spark.createDataFrame([(f"p{i}", float(x)) for i, x in enumerate(xs)], "id string, x double")


def _brute_silhouette(x, lab):
    d = np.abs(x[:, None] - x[None, :]) if x.ndim == 1 else np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_ward_four_points(spark):
    merges = WD.ward_linkage(_points(spark, [0, 1, 10, 12]), ["x"]).orderBy("node").collect()
    assert [(m.node, m.left, m.right, m.size) for m in merges] == [(4, 0, 1, 2), (5, 2, 3, 2), (6, 4, 5, 4)]
    assert [m.height for m in merges] == pytest.approx([1.0, 2.0, 14.849242], abs=1e-6)
    flat = {r.id: r.cluster for r in WD.ward_clusters(_points(spark, [0, 1, 10, 12]), ["x"], 2).collect()}
    assert flat == {"p0": 0, "p1": 0, "p2": 1, "p3": 1}


def _plain_ward(x):
    """Merge the pair of the least height until one cluster is left: the members of each merge and its height."""
    live, merges = [(frozenset([i]), x[i], 1.0) for i in range(len(x))], []
    while len(live) > 1:
        h, i, j = min((np.sqrt(2 * a[2] * b[2] / (a[2] + b[2]) * ((a[1] - b[1]) ** 2).sum()), i, j)
                      for i, a in enumerate(live) for j, b in enumerate(live[:i]))
        (m, c, n), (o, d, k) = live[i], live[j]
        live = [c for t, c in enumerate(live) if t not in (i, j)] + [(m | o, (c * n + d * k) / (n + k), n + k)]
        merges.append((m | o, h))
    return merges


@pytest.mark.parametrize("max_block", [8, 2048])
def test_ward_tree_matches_brute_force(spark, max_block):
    x = np.random.default_rng(6).normal(size=(45, 2))
    df = spark.createDataFrame([(i, 1.0, float(a), float(b)) for i, (a, b) in enumerate(x)],
                               "leaf long, size double, a double, b double")
    merges, n = WD.ward_merges(df, ["a", "b"], max_block)
    members = {i: frozenset([i]) for i in range(n)}
    got = {}
    for m in sorted(merges.collect(), key=lambda m: m.node):
        members[m.node] = members[m.left] | members[m.right]
        assert m.size == len(members[m.node])
        got[members[m.node]] = m.height
    assert got == pytest.approx(dict(_plain_ward(x)))


def test_ward_tree_of_many_copies(spark):
    df = spark.createDataFrame([(i, 1.0, float(i % 3)) for i in range(40)], "leaf long, size double, a double")
    merges = sorted(WD.ward_merges(df, ["a"], 8)[0].collect(), key=lambda m: m.node)
    assert [m.node for m in merges] == list(range(40, 79)) and merges[-1].size == 40
    assert all(max(m.left, m.right) < m.node for m in merges) and [m.height for m in merges[:37]] == [0.0] * 37


def test_components_match_brute_force(spark):
    rng = np.random.default_rng(3)
    edges = [(0, f"n{a:03d}", f"n{b:03d}") for a, b in rng.integers(0, 80, size=(70, 2))]
    got = CC.connected_components(spark.createDataFrame(edges, "g int, u string, v string")).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for _, a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for _, a, b in edges for n in (a, b) if a != b}
    got_map = {r.node: r.component for r in got}
    for node, root in want.items():
        assert got_map[node] == min(m for m in want if find(m) == root)


def _brute_dbscan(x, ids, r, m):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    near = d <= r
    core = near.sum(1) >= m
    comp = {}
    order = np.argsort(ids)
    for i in order:
        if core[i] and i not in comp:
            stack, comp[i] = [i], i
            while stack:
                j = stack.pop()
                for k in np.nonzero(near[j] & core)[0]:
                    if k not in comp:
                        comp[k] = i
                        stack.append(k)
    label = {}
    for i in range(len(x)):
        if core[i]:
            label[ids[i]] = comp[i]
        else:
            cores = [k for k in np.nonzero(near[i] & core)[0]]
            label[ids[i]] = comp[min(cores, key=lambda k: ids[k])] if cores else None
    groups = {}
    for i_id, c in label.items():
        if c is not None:
            groups.setdefault(c, []).append(i_id)
    names = {c: n for n, c in enumerate(sorted(groups, key=lambda c: min(groups[c])))}
    return {i: (-1 if c is None else names[c]) for i, c in label.items()}, {ids[i]: bool(core[i]) for i in range(len(x))}


def test_components_of_a_path_whose_middle_has_two_smaller_ends(spark):
    path = spark.createDataFrame([(0, 1, 3), (0, 3, 2), (0, 2, 4), (0, 4, 0)], "g int, u int, v int")
    assert sorted((r.node, r.component) for r in CC.connected_components(path).collect()) == [(n, 0) for n in range(5)]


def test_components_of_small_graphs_need_no_rounds(spark, monkeypatch):
    rng = np.random.default_rng(6)
    edges = [(int(g), int(a), int(b)) for g, a, b in zip(rng.integers(0, 3, 150), *rng.integers(0, 90, (2, 150)))]
    df = spark.createDataFrame(edges + [(3, i, i + 1) for i in range(40)], "g int, u long, v long")
    by_rounds = sorted(CC.connected_components(df, few_edges=0).collect())
    monkeypatch.delattr(CC, "_large_star")
    assert sorted(CC.connected_components(df).collect()) == by_rounds
    assert CC.connected_components(df.where("u = v")).collect() == []


def test_components_by_level_match_each_level_alone(spark):
    rng = np.random.default_rng(4)
    edges = [(int(g), f"n{a:02d}", f"n{b:02d}", int(t)) for g, a, b, t in
             zip(rng.integers(0, 2, 90), rng.integers(0, 60, 90), rng.integers(0, 60, 90), rng.integers(0, 5, 90)) if a != b]
    df = spark.createDataFrame(edges, "g int, u string, v string, level int")
    got = {(r.g, r.node): list(r.labels) for r in CC.components_by_level(df, 5, few_edges=0).collect()}
    assert got == {(r.g, r.node): list(r.labels) for r in CC.components_by_level(df, 5).collect()}
    for t in range(5):
        alone = {(r.g, r.node): r.component for r in CC.connected_components(df.where(F.col("level") <= t)).collect()}
        assert {k: v[t] for k, v in got.items()} == {k: alone.get(k, k[1]) for k in got}


def test_kmeans_converged(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(c, 0.5, (40, 2)) for c in (0, 4, 8)])
    df = spark.createDataFrame([(f"k{i:03d}", float(a), float(b)) for i, (a, b) in enumerate(x)],
                               "id string, a double, b double")
    lab = {r.id: r.cluster for r in KM.kmeans(df, ["a", "b"], 3).collect()}
    labels = np.array([lab[f"k{i:03d}"] for i in range(len(x))])
    assert len(set(labels)) == 3
    means = np.array([x[labels == j].mean(0) for j in range(3)])
    nearest = np.argmin(((x[:, None] - means[None]) ** 2).sum(-1), axis=1)
    assert (nearest == labels).all()
    firsts = [min(i for i in range(len(x)) if labels[i] == j) for j in range(3)]
    assert firsts == sorted(firsts)


def test_many_k_converge_in_shared_passes(spark, monkeypatch):
    rng = np.random.default_rng(12)
    x = np.vstack([rng.normal(c, 0.8, (60, 2)) for c in (0, 3, 7, 12)])
    df = spark.createDataFrame([(f"k{i:03d}", float(a), float(b)) for i, (a, b) in enumerate(x)],
                               "id string, a double, b double").repartition(3)
    monkeypatch.setattr(KM, "STARTING_POINTS", 40)  # the start must not settle the result
    ks, passes = [1, 2, 4, 9], []
    one_pass = KM._pass_over
    monkeypatch.setattr(KM, "_pass_over", lambda *args: passes.append(sorted(args[2])) or one_pass(*args))
    costs = {k: cost for k, (_, cost) in KM.fit_many(df, ["a", "b"], ks).items()}
    assert passes[0] == ks and passes[-1] and len(passes) < 60  # all k share the first pass
    got = KM.with_many_clusters(df, ["a", "b"], ks).orderBy("id").toPandas()
    for k in ks:
        labels = got[f"cluster_k{k}"].to_numpy()
        assert list(dict.fromkeys(labels)) == list(range(k))  # numbered by least id, none empty
        means = np.array([x[labels == j].mean(0) for j in range(k)])
        apart = ((x[:, None] - means[None]) ** 2).sum(-1)
        assert (apart.argmin(1) == labels).all()
        assert apart.min(1).sum() == pytest.approx(costs[k])
    assert sorted(costs.values(), reverse=True) == [costs[k] for k in ks]


def test_a_pass_for_many_k_sends_one_table_a_batch(monkeypatch):
    class Points:  # runs the function over two batches in place of Spark
        select = lambda self, *cols: self
        groupBy = agg = lambda self, *cols: self

        def mapInPandas(self, part, schema):
            self.tables = list(part(iter([pd.DataFrame({"a": [0.0, 1.0, 9.0]}), pd.DataFrame({"a": [8.0, 2.0]})])))
            return self

        def toPandas(self):
            return self.tables

    monkeypatch.setattr(KM, "F", MagicMock())
    tables = KM._pass_over(Points(), ["a"], {2: np.array([[0.0], [9.0]]), 1: np.array([[4.0]])}, {})
    assert [len(t) for t in tables] == [3, 3]
    assert pd.concat(tables).groupby(["k", "cluster"]).n.sum().to_dict() == {(1, 0): 5, (2, 0): 3, (2, 1): 2}


def test_many_k_of_few_and_no_points(spark):
    df = spark.createDataFrame([(str(i), float(i % 3)) for i in range(9)], "id string, a double")
    got = KM.with_many_clusters(df, ["a"], [2, 5]).toPandas()
    assert got.cluster_k2.nunique() == 2 and got.cluster_k5.nunique() == 3
    assert KM.with_many_clusters(df.limit(0), ["a"], [2, 5]).collect() == []


def test_standard_scale_example(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "id string, v double")
    got = [r.v_z for r in FE.standard_scale(df, ["v"]).orderBy("id").collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_kmeans_of_no_points(spark):
    empty = spark.createDataFrame([], "id string, a double")
    assert KM.kmeans(empty, ["a"], 3).collect() == []
