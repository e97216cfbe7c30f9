"""Near-duplicate groups by an n-gram Jaccard join.

The join is a sparse matrix product, documents by n-grams times its transpose,
cut down without losing a link:

* Documents with the same set of n-grams are one row, known by the set's hash.
* Rows are cut to the n-grams that a linked pair can't all miss: the first fifth,
  in an order that puts frequent n-grams last.
* Columns with few rows give pairs.  Their overlap is summed over all columns,
  and pairs below the bound that follows from their sizes are dropped.
* Columns with many rows, as groups of near copies have them, tie their rows to a
  cluster.  Clusters are compared in blocks of bounded size, never pair by pair.

Pairs and clusters that hang together are then compared over their full sets in one
task, to which each text travels once.  Only where more than a block of rows hang
together, pairs and blocks are compared on their own.  There, short sketches of the sets
come first: two sets differ at least as much as their sketches, so texts travel only for
rows that may link.  Links become groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.tokens import (WHITE_SPACE, Words, bit_table, gram_hashes, in_table,
                                 run_starts, slices, words_of)
from tastemap.operators.components import connected_components
from tastemap.session import materialize

SHINGLE = 5
#: Two documents link if 100 * overlap >= PERCENT * union.
PERCENT = 80
#: A column with more rows than this is handled by blocks.
FEW = 16
#: Rows in a block.
BLOCK = 512
#: Numbers in a sketch, and sketches in a block.
SKETCH, SKETCHES = 512, 4096
#: Most frequent n-grams that are put last.  Their number changes the speed only.
FREQUENT = 1 << 18


def _sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of each text, and where each text's begin.  A text of
    fewer words is one n-gram; one without words has none."""
    text, counts = words.text, words.counts
    hashes, owners = [], []
    for size in {n, *np.unique(counts[counts < n]).tolist()} - {0}:
        grams = gram_hashes(words.hashes, size)
        fits = text[:len(grams)] == text[len(text) - len(grams):]
        if size < n:
            fits &= (counts == size)[text[:len(grams)]]
        at = np.flatnonzero(fits)
        hashes.append(grams[at])
        owners.append(text[at])
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(hashes)
    order = order[np.argsort(owners[order], kind="stable")]
    hashes, owners = hashes[order], owners[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[:len(hashes)]
    return hashes[new], np.searchsorted(owners[new], np.arange(len(counts) + 1))


def _set_ids(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set; of an empty one 0."""
    mixed = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    sums = np.append(np.uint64(0), np.cumsum(mixed ^ mixed >> np.uint64(32), dtype=np.uint64))
    return (sums[first[1:]] - sums[first[:-1]]) * np.uint64(0x94D049BB133111EB)


def _parts(batches: Iterator[pa.RecordBatch], n: int):
    for part in (p for b in batches for p in slices(b)):
        grams, first = _sets(words_of(part.column("text"), WHITE_SPACE, lower=True), n)
        yield part, grams, first, _set_ids(grams, first)


def _picked(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams of a set are enough to meet every linked set."""
    return sizes - -(-percent * sizes // 100) + 1


def _columns(n: int, percent: int, frequent: np.ndarray):
    """The picked n-grams of each distinct set, as entries of the sparse matrix."""
    def run(batches):
        for _, grams, first, ids in _parts(batches, n):
            sizes = np.diff(first)
            distinct = np.zeros(len(ids), bool)
            distinct[np.unique(ids, return_index=True)[1]] = True
            owner = np.repeat(np.arange(len(ids)), sizes)
            if len(frequent):
                late = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] == grams
                order = np.flatnonzero(late)
                if len(order):  # texts are in order, and so are n-grams but for the frequent ones
                    order = np.argsort(owner * 2 + late, kind="stable")
                    grams = grams[order]
            rank = np.arange(len(grams)) - first[owner]
            at = np.flatnonzero((rank < _picked(sizes, percent)[owner]) & distinct[owner])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[at].view(np.int64)), pa.array(ids[owner[at]].view(np.int64)),
                 pa.array(sizes[owner[at]].astype(np.int32)), pa.array(rank[at].astype(np.int32))],
                names=["gram", "set_id", "size", "rank"])
    return run


def _pairs(percent: int):
    """Entries, ordered by column and size, to pairs of rows whose sizes allow a link.  Each row
    meets the FEW rows before it.  If the row before those is near enough in size, too, the row
    is tied to it and to its neighbour, so that ties join all rows that may link but don't meet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None  # the last FEW + 1 entries
        for batch in batches:
            entries = [batch.column(c).to_numpy() for c in ("gram", "set_id", "size", "rank")]
            old = 0
            if tail is not None:
                old, entries = len(tail[0]), [np.concatenate(x) for x in zip(tail, entries)]
            gram, ids = entries[:2]
            new = np.append(True, (gram[1:] != gram[:-1]) | (ids[1:] != ids[:-1]))[:len(gram)]  # once for all copies
            new[:old] = True
            gram, ids, size, rank = entries = [x[new] for x in entries]
            out = []
            for back in range(1, FEW + 2):
                at = np.arange(max(old, back), len(gram))
                out.append(at[(gram[at] == gram[at - back]) & (ids[at] != ids[at - back])
                              & (100 * size[at - back].astype(np.int64) >= percent * size[at].astype(np.int64))])
            far = out.pop()
            left, right = np.concatenate([at - back for back, at in enumerate(out, 1)]), np.concatenate(out)
            yield _pair_batch(ids[left], ids[right], size[left], size[right], rank[left], rank[right])
            none = np.full(2 * len(far), -1, np.int32)
            yield _pair_batch(np.concatenate([ids[far - 1], ids[far - FEW - 1]]), np.tile(ids[far], 2),
                              none, none, none, none)
            tail = [x[-FEW - 1:] for x in entries]
    return run


def _pair_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                      names=["a", "b", "size_a", "size_b", "rank_a", "rank_b"])


def _members(n: int, table: np.ndarray):
    """The set of each document, and the text of those whose sets may be in ``table``:
    it takes less room than its n-grams."""
    def run(batches):
        for part, _, first, ids in _parts(batches, n):
            compared = np.zeros(len(ids), bool)
            compared[np.unique(ids, return_index=True)[1]] = True
            compared &= in_table(table, ids) & (np.diff(first) > 0)
            text = part.column("text").take(pa.array(np.arange(len(ids)), mask=~compared))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(ids.view(np.int64)), pa.array(np.diff(first)), text],
                names=["doc_id", "set_id", "n_shingles", "text"])
    return run


def _links(n: int, percent: int):
    """Compare all left with all right texts of a task; returns a tree for each group found."""
    def run(task: pa.Table) -> pa.Table:
        grams, sizes, ids = (np.concatenate(x) for x in zip(*(
            (grams, np.diff(first), ids.view(np.int64)) for _, grams, first, ids in _parts(task.to_batches(), n))))
        left, right = (np.flatnonzero(task.column(c).to_numpy(zero_copy_only=False)) for c in ("is_left", "is_right"))
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, column, counts = np.unique(grams, return_inverse=True, return_counts=True)
        shared = counts[column] > 1
        owner, column = owner[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        overlap = np.zeros((len(left), len(right)), np.float32)
        width = 2048
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, (low, low + width))
            part = np.zeros((len(ids), width), np.float32)
            part[owner[a:b], column[a:b] - low] = 1
            overlap += part[left] @ part[right].T
        union = sizes[left][:, None] + sizes[right][None, :] - overlap
        linked = 100 * overlap.astype(np.int64) >= percent * union.astype(np.int64)
        group = np.arange(len(ids))
        while True:
            before = group.copy()
            least = np.where(linked, group[right][None, :], len(ids)).min(axis=1, initial=len(ids))
            group[left] = np.minimum(group[left], least)
            least = np.where(linked, group[left][:, None], len(ids)).min(axis=0, initial=len(ids))
            group[right] = np.minimum(group[right], least)
            if (group == before).all():
                break
        at = np.flatnonzero(group != np.arange(len(ids)))
        return pa.table({"u": ids[at], "v": ids[group[at]]})
    return run


def _sketches(n: int):
    """The size of each set and its sketch: how many of its n-grams fall into each of SKETCH bins."""
    def run(batches):
        for part, grams, first, _ in _parts(batches, n):
            sizes = np.diff(first)
            bins = np.repeat(np.arange(len(sizes)), sizes) * SKETCH + (grams % np.uint64(SKETCH)).astype(np.int64)
            counts = np.minimum(np.bincount(bins, minlength=len(sizes) * SKETCH), 255).astype(np.uint8)
            sketches = pa.FixedSizeBinaryArray.from_buffers(pa.binary(SKETCH), len(sizes), [None, pa.py_buffer(counts)])
            yield pa.RecordBatch.from_arrays([part.column("set_id"), pa.array(sizes), sketches.cast(pa.binary())],
                                             names=["set_id", "size", "sketch"])
    return run


def _sketch_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SKETCH)


def _may_link(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these sketches and this sum of sizes can be similar enough."""
    apart = (np.maximum(a, b) - np.minimum(a, b)).sum(axis=1, dtype=np.int64)
    return apart <= sizes - 2 * -(-percent * sizes // (100 + percent))


def _likely_pairs(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_sketch_rows(batch.column(c)) for c in ("sketch_a", "sketch_b"))
            kept = _may_link(a, b, batch.column("sizes").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(kept))
    return run


def _likely_groups(percent: int):
    """Compare all left with all right sketches of a task; returns a tree for each group that may link."""
    def run(task: pa.Table) -> pa.Table:
        task = task.sort_by("size")
        ids, sizes, rows = task["set_id"].to_numpy(), task["size"].to_numpy(), _sketch_rows(task["sketch"])
        left, right = (np.flatnonzero(task.column(c).to_numpy(zero_copy_only=False)) for c in ("is_left", "is_right"))
        others, other_sizes, group = rows[right], sizes[right], np.arange(len(ids))
        for i in left:
            low = np.searchsorted(100 * other_sizes, percent * sizes[i])
            high = np.searchsorted(percent * other_sizes, 100 * sizes[i], "right")
            near = right[low:high][_may_link(others[low:high], rows[i], other_sizes[low:high] + sizes[i], percent)]
            met = np.unique(group[np.append(near, i)])
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
        at = np.flatnonzero(group != np.arange(len(ids)))
        return pa.table({"u": ids[at], "v": ids[group[at]]})
    return run


def _frequent_grams(columns: DataFrame) -> np.ndarray:
    """The most frequent n-grams, FREQUENT at most, sorted."""
    counts = materialize(columns.groupBy("gram").count().where(F.col("count") > FEW), "frequent-grams")
    level = F.floor(F.log2("count")).cast("int")
    least, total = 64, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        if total + row["count"] > FREQUENT:
            break
        least, total = row["level"], total + row["count"]
    found = counts.where(level >= least).select("gram").toPandas()["gram"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _cluster_tasks(clusters: DataFrame, size: int) -> DataFrame:
    """Deal the nodes of each cluster to blocks of about ``size``, and each two blocks to a task."""
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return (clusters.join(blocks, "component").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.concat_ws(":", F.lit("c"), "component", low, high).alias("task"), F.col("node").alias("set_id"),
                    (F.col("own") == low).alias("is_left"), (F.col("own") == high).alias("is_right")))


def _large_area_tasks(pairs: DataFrame, tied: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Compare each row with its pairs, and clusters in blocks, where sketches allow a link."""
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("set_id").alias(side), F.col("size").alias(f"n_{side}"),
                                           F.col("sketch").alias(f"sketch_{side}")), side)
    pairs = materialize(pairs.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("sizes"), "sketch_a", "sketch_b")
                        .mapInArrow(_likely_pairs(percent), "a long, b long"), "likely-pairs")
    yes, no = F.lit(True), F.lit(False)
    name = F.concat(F.lit("p"), F.col("a").cast("string")).alias("task")
    tasks = (pairs.select(name, F.col("a").alias("set_id"), yes.alias("is_left"), no.alias("is_right")).distinct()
             .unionByName(pairs.select(name, F.col("b").alias("set_id"), no.alias("is_left"), yes.alias("is_right"))))
    clusters = materialize(connected_components(tied).select("node", "component"), "clusters")
    likely = (_cluster_tasks(clusters, SKETCHES).join(sketches, "set_id").groupBy("task")
              .applyInArrow(_likely_groups(percent), "u long, v long").withColumn("g", F.lit(0)))
    clusters = materialize(connected_components(likely).select("node", "component"), "likely-clusters")
    return tasks.unionByName(_cluster_tasks(clusters, BLOCK))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Groups of documents joined by links, directly or through others.

    ``docs`` has doc_id (integer) and text.  Words stand between white space, A-Z in
    lower case; a document's set holds its distinct ``shingle``-word sequences, or
    the whole text if that is shorter.  Two documents link if their sets' Jaccard
    similarity is ``percent`` or more.  Returns, for each row: doc_id, n_shingles and
    component_id, the smallest doc_id of the group.  A null or empty text has no
    shingles and is alone.  Needs the session's shared folder for its steps.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    entry = "gram long, set_id long, size int, rank int"
    frequent = _frequent_grams(docs.mapInArrow(_columns(shingle, percent, np.empty(0, np.uint64)), entry))
    entries = docs.mapInArrow(_columns(shingle, percent, frequent), entry)
    found = materialize(
        entries.repartition("gram").sortWithinPartitions("gram", "size", "set_id")
        .mapInArrow(_pairs(percent), "a long, b long, size_a int, size_b int, rank_a int, rank_b int")
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count(F.lit(1)).alias("overlap"), F.max("rank_a").alias("rank_a"),
             F.max("rank_b").alias("rank_b")), "candidate-pairs")
    # Linked sets differ in no more than this; up to the last column they share, too.
    both = F.col("size_a") + F.col("size_b")
    may_differ = both - 2 * F.ceil(both * percent / (100 + percent) - 1e-9)
    pairs = found.where((F.col("size_a") > 0) & (F.col("rank_a") + F.col("rank_b") + 2 - 2 * F.col("overlap")
                                                 <= may_differ)
                        & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")))
    tied = found.where("size_a < 0")
    ends = lambda df: df.select(F.lit(0).alias("g"), F.col("a").alias("u"), F.col("b").alias("v"))
    areas = materialize(connected_components(ends(pairs.unionByName(tied))).select(
        F.col("node").alias("set_id"), "component"), "areas")
    large = materialize(areas.groupBy("component").count().where(F.col("count") > BLOCK), "large-areas")
    yes = F.lit(True)
    tasks = areas.join(large, "component", "left_anti").select(
        F.col("component").cast("string").alias("task"), "set_id", yes.alias("is_left"), yes.alias("is_right"))
    members = materialize(docs.mapInArrow(_members(shingle, bit_table(areas, "set_id")),
                                          "doc_id long, set_id long, n_shingles long, text string"), "members")
    texts = members.where("text is not null").groupBy("set_id").agg(F.first("text").alias("text"))
    if large.take(1):
        inside = areas.join(large, "component", "left_semi").select("set_id")
        sketches = materialize(texts.join(inside, "set_id").mapInArrow(
            _sketches(shingle), "set_id long, size long, sketch binary"), "sketches")
        inside = inside.withColumnRenamed("set_id", "a")
        tasks = tasks.unionByName(_large_area_tasks(pairs.join(inside, "a").select("a", "b"), ends(tied.join(inside, "a")),
                                                    sketches, percent))
    tasks = materialize(tasks, "tasks")
    links = (tasks.join(texts, "set_id").groupBy("task")
             .applyInArrow(_links(shingle, percent), "u long, v long").withColumn("g", F.lit(0)))
    groups = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group"))

    # Empty sets stay apart, and copies of one text are counted before they meet.
    alone = F.col("n_shingles") == 0
    least = (members.where(~alone).groupBy("set_id").agg(F.min("doc_id").alias("least"))
             .join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id")))
    least = least.select("set_id", "group").join(
        least.groupBy("group").agg(F.min("least").alias("component_id")), "group").drop("group")
    joined = members.where(~alone).join(least, "set_id").select("doc_id", "n_shingles", "component_id")
    return joined.unionByName(members.where(alone).select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
