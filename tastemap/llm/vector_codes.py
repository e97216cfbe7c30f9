"""Vector codes: each quarter of a vector is replaced by its nearest codebook entry.

The codebooks are fitted with exact integers, so every run gives the same codes.  To
spare comparisons, the parts of some thousand vectors at a time are arranged in a metric
tree by the anchors hierarchy (Moore, 2000): anchors far from each other collect the parts
nearest to them, neighbouring anchors are joined into larger balls up to one root, and
crowded anchors are divided again.  Every ball keeps the sum and number of its parts.  In a
fitting round the balls inherit the entries that may be nearest to one of their parts.  The
list shrinks on the way down; once one entry is left, it owns the ball and takes its sum
without a look at the parts.  The trees are written once and serve all rounds.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Vectors in one tree, and parts in a ball that is not divided further.
BLOCK, LEAF = 4096, 64
#: Times that anchors are divided again: a few far outliers at a time need no deep tree.
DEPTH = 20


@dataclass
class Tree:
    """Balls over the rows of ``points[order]``; a ball holds ``order[start:end]``.
    Parents come before their children; leaves have no child."""

    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    parent: np.ndarray
    leaf: np.ndarray
    radius: np.ndarray  # around the mean, rounded up
    sums: np.ndarray

    def rows(self, ball: int) -> np.ndarray:
        return self.order[self.start[ball]:self.end[ball]]


def _anchors(points: np.ndarray, rows: np.ndarray, count: int) -> list[np.ndarray]:
    """Divide rows among up to ``count`` anchors, each the farthest part from its anchor so far."""
    x = points[rows]
    owner, far = np.zeros(len(rows), np.int64), ((x - x[0]) ** 2).sum(1)
    for anchor in range(1, count):
        pivot = int(far.argmax())
        if far[pivot] == 0:
            break  # only copies are left
        away = ((x - x[pivot]) ** 2).sum(1)
        closer = away < far
        owner[closer], far[closer] = anchor, away[closer]
    return [rows[owner == anchor] for anchor in np.unique(owner)]


def build_tree(points: np.ndarray, leaf: int = LEAF) -> Tree:
    """The anchors hierarchy over the rows of ``points``."""
    balls: list[tuple[int, int, int, bool]] = []  # start, end, parent, leaf
    order: list[np.ndarray] = []

    def place(node, parent: int, begin: int) -> int:
        """Write a ball and those inside it; returns where the next one begins."""
        me = len(balls)
        balls.append((begin, begin, parent, isinstance(node, np.ndarray)))
        if isinstance(node, np.ndarray):
            order.append(node)
            end = begin + len(node)
        else:
            end = begin
            for child in node:
                end = place(child, me, end)
        balls[me] = (begin, end, parent, balls[me][3])
        return end

    def divide(rows: np.ndarray, depth: int):
        if len(rows) <= leaf or depth == DEPTH:
            return rows
        groups = _anchors(points, rows, math.ceil(math.sqrt(len(rows) / leaf)) + 1)
        return rows if len(groups) == 1 else _joined(points, groups, [divide(g, depth + 1) for g in groups])

    place(divide(np.arange(len(points)), 0), -1, 0)
    order = np.concatenate(order)
    start, end, parent, is_leaf = (np.array(column) for column in zip(*balls))
    moved = points[order]
    sums = np.vstack([np.zeros(points.shape[1], np.int64), np.cumsum(moved, axis=0, dtype=np.int64)])
    sums = sums[end] - sums[start]
    radius = np.zeros(len(balls))
    for i, (a, b) in enumerate(zip(start, end)):
        if b > a:
            radius[i] = np.sqrt(((moved[a:b] - sums[i] / (b - a)) ** 2).sum(1).max()) * (1 + 1e-9) + 1e-9
    return Tree(order, start, end, parent, is_leaf, radius, sums)


def _joined(points: np.ndarray, groups: list[np.ndarray], nodes: list):
    """Join the two balls that fit the smallest ball, again and again; returns nested pairs."""
    centres = np.array([points[rows].mean(0) for rows in groups])
    sizes = np.array([len(rows) for rows in groups], float)
    reach = np.array([np.sqrt(((points[rows] - c) ** 2).sum(1).max()) for rows, c in zip(groups, centres)])
    apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(2))
    cost = apart + reach[:, None] + reach[None]  # the width of a ball around both
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(nodes) - 1):
        a, b = np.unravel_index(int(cost.argmin()), cost.shape)
        nodes[a] = (nodes[a], nodes[b])
        reach[a] = max(reach[a], reach[b], cost[a, b] / 2)
        centres[a] = (centres[a] * sizes[a] + centres[b] * sizes[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        cost[b], cost[:, b], sizes[b] = np.inf, np.inf, 0
        alive = sizes > 0
        alive[a] = False
        cost[a] = np.where(alive, np.sqrt(((centres - centres[a]) ** 2).sum(1)) + reach + reach[a], np.inf)
        cost[:, a] = cost[a]
    return nodes[int(sizes.argmax())]


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer rows (see ``largest_component``)."""
    if 4 * points.shape[1] * max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) ** 2 < 2 ** 53:
        points, entries = points.astype(float), entries.astype(float)  # still exact, and faster
    return (points ** 2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(1)[None]


def owners(tree: Tree, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[int, int | np.ndarray]]:
    """Balls that cover all parts, with their nearest entries, ties to the lowest index: one
    index for a ball that an entry owns, else one for each part in it."""
    apart = np.sqrt(((entries[:, None].astype(float) - entries[None]) ** 2).sum(2))
    listed: dict[int, np.ndarray] = {-1: np.arange(len(entries))}
    for i in range(len(tree.start)):
        inherited = listed.get(int(tree.parent[i]))
        if inherited is None or tree.end[i] == tree.start[i]:
            continue  # a larger ball is owned already
        centre = tree.sums[i] / (tree.end[i] - tree.start[i])
        away = ((entries[inherited] - centre) ** 2).sum(1)
        best = int(away.argmin())
        # An entry stays unless the best one is nearer to every place in the ball.
        kept = inherited[away - away[best] <= 2 * tree.radius[i] * apart[inherited[best], inherited]
                         + 1e-9 * (away + away[best] + 1)]
        if len(kept) == 1:
            yield i, int(kept[0])
        elif tree.leaf[i]:
            yield i, kept[_squares(points[tree.rows(i)], entries[kept]).argmin(1)]
        else:
            listed[i] = kept


def totals(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the parts that each entry is nearest to."""
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    for ball, entry in owners(tree, points, entries):
        if isinstance(entry, int):
            sums[entry] += tree.sums[ball]
            counts[entry] += tree.end[ball] - tree.start[ball]
        else:
            np.add.at(sums, entry, points[tree.rows(ball)])
            counts += np.bincount(entry, minlength=len(entries))
    return sums, counts


def nearest(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part and the squared distance to it."""
    found = np.zeros(len(points), np.int64)
    for ball, entry in owners(tree, points, entries):
        found[tree.rows(ball)] = entry
    return found, ((points - entries[found]) ** 2).sum(1)


# ------------------------------------------------------------------ Spark jobs

def largest_component(dimensions: int) -> int:
    """Scaled components are held within this bound, so that squared distances fit 64 bits."""
    return math.isqrt(2 ** 62 // max(dimensions, 1)) // 2


def _parts(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Scaled integer components by part, vector and position; short last parts end in zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    bound = largest_component(dimensions)
    values = np.clip(np.floor(values * SCALE), -bound, bound).astype(np.int64)
    values = np.pad(values, ((0, 0), (0, -dimensions % PARTS)))
    return np.ascontiguousarray(values.reshape(len(values), PARTS, values.shape[1] // PARTS).transpose(1, 0, 2))


def _whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and vector of the rows that have all their components."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("vector")).where(
        (F.size("vector") > 0) & whole)


def _write_trees(dimensions: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                parts = _parts(block.column("vector"), dimensions)
                small = parts.astype(np.int32) if np.abs(parts).max(initial=0) < 2 ** 31 else parts
                trees = pickle.dumps((small, [build_tree(points) for points in parts]))
                whole = lambda column: pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), column)
                yield pa.RecordBatch.from_arrays(
                    [whole(block.column("vec_id")), whole(block.column("label")), pa.array([trees], pa.binary())],
                    names=["vec_id", "label", "trees"])
    return build


def _sum_parts(codebooks: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(codebooks.shape, np.int64)
        counts = np.zeros(codebooks.shape[:2], np.int64)
        for trees in (t.as_py() for b in batches for t in b.column("trees")):
            for part, (points, tree) in enumerate(zip(*pickle.loads(trees))):
                more = totals(tree, points.astype(np.int64), codebooks[part])
                sums[part] += more[0]
                counts[part] += more[1]
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry]),
             *[pa.array(column) for column in sums[part, entry].T]],
            names=["part", "entry", "n", *[f"s{i}" for i in range(codebooks.shape[2])]])
    return add


def fit_codebooks(trees: DataFrame, codebooks: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Move every entry to the mean, rounded down, of the parts nearest to it, ``rounds`` times.
    Entries without parts stay.  Each round brings one sum per entry to the driver."""
    columns = [f"s{i}" for i in range(codebooks.shape[2])]
    for _ in range(rounds):
        sums = (trees.select("trees").mapInArrow(
            _sum_parts(codebooks), "part int, entry int, n long, " + ", ".join(f"{c} long" for c in columns))
            .groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ["n", *columns]]).toPandas())
        codebooks = codebooks.copy()
        codebooks[sums["part"], sums["entry"]] = sums[columns].to_numpy() // sums["n"].to_numpy()[:, None]
    return codebooks


def _write_codes(codebooks: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            found = [nearest(tree, points.astype(np.int64), codebooks[part]) for part, (points, tree)
                     in enumerate(zip(*pickle.loads(row.column("trees")[0].as_py())))]
            codes = np.column_stack([entries for entries, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [row.column("vec_id").flatten(), row.column("label").flatten(),
                 pa.array([bytes(c) for c in codes], pa.binary()), pa.array(sum(error for _, error in found))],
                names=["vec_id", "label", "code", "error"])
    return code


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by its nearest codebook entries.

    ``vectors`` has vec_id (integer), embedding (array of numbers) and label; other columns
    are left out.  Components are scaled by SCALE and rounded down.  Each of the PARTS parts
    has a codebook that starts as that part of the ENTRIES vectors with the least ids.

    Returns the table vec_id, label, code (one byte a part), error (squared distance in scaled
    units) and the codebooks by part, entry and position.  Left out are vectors that are null
    or empty, hold a null or non-finite component, or are not as long as the one with the
    least id.  Rows that share an id are coded each for itself.  Components beyond
    ``largest_component`` count as that bound.
    """
    whole = _whole_vectors(vectors)
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    start = first.column("vector").combine_chunks() if first.num_rows else pa.array([], pa.list_(pa.float64()))
    dimensions = len(start[0]) if len(start) else 1
    same = start.filter(pc.equal(pc.list_value_length(start), dimensions))
    if len(same) < len(start):  # lengths differ: start again with the right ones
        whole = whole.where(F.size("vector") == dimensions)
        first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
        same = first.column("vector").combine_chunks()
    codebooks = _parts(same, dimensions)
    label = vectors.schema["label"].dataType.simpleString()
    trees = materialize(whole.where(F.size("vector") == dimensions).mapInArrow(
        _write_trees(dimensions), f"vec_id array<bigint>, label array<{label}>, trees binary"), "vector-trees")
    codebooks = fit_codebooks(trees, codebooks, rounds)
    codes = trees.mapInArrow(_write_codes(codebooks), f"vec_id long, label {label}, code binary, error long")
    return codes, codebooks
