"""Substring deduplication by compacting a De Bruijn graph of word sequences.

Every window of ``window`` words is an edge of the graph.  Neighbouring edges
that share the least hash of their ``seed``-word grams (their minimiser) lie on
one path, and travel as one row: equal windows have equal minimisers, so they
meet in one place.  There, each edge seen before is mapped to the place of its
first occurrence, and edges that follow each other in both places compact into
one path.  Paths from different minimisers are joined end to end by their
coordinates, which gives long repeated spans together with their sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.tokens import (TABLE_SLOTS, WHITE_SPACE, binary_array, gram_hashes, run_starts, slices,
                                 sliding, within_text, words_of)
from tastemap.session import materialize

WINDOW = 20
SEED = 6

_ROWS = ("key long, doc_id long, start int, windows int, source_id long, source_start int, "
         "codes binary")
_ROW_TYPES = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()),
                        ("windows", pa.int32()), ("source_id", pa.int64()),
                        ("source_start", pa.int32()), ("codes", pa.binary())])
#: Null ids sort before all others, as in Spark.
_NULL_ID = np.iinfo(np.int64).min


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(_NULL_ID).to_numpy(zero_copy_only=False)


def _id_column(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, mask=ids == _NULL_ID)


def _first_places(codes: np.ndarray) -> np.ndarray:
    """For each code, the index of its first occurrence."""
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    heads = np.flatnonzero(new)
    first = np.empty(len(codes), np.int64)
    first[order] = np.repeat(order[heads], np.diff(np.append(heads, len(codes))))
    return first


def _paths(doc: np.ndarray, at: np.ndarray, source: np.ndarray, source_at: np.ndarray) -> pa.RecordBatch:
    """Compact repeated windows, given in order of their place, into paths."""
    if not len(doc):
        return pa.RecordBatch.from_pylist([], _ROW_TYPES)
    heads = run_starts(doc[1:] != doc[:-1], np.diff(at) != 1, source[1:] != source[:-1],
                       np.diff(source_at) != 1)
    n = np.diff(np.append(heads, len(doc)))
    key = (doc[heads] * 31 + at[heads]) * 0x9E3779B97F4A7C1  # any even spread
    return pa.RecordBatch.from_arrays(
        [pa.array(key), _id_column(doc[heads]), pa.array(at[heads].astype(np.int32)),
         pa.array(n.astype(np.int32)), _id_column(source[heads]),
         pa.array(source_at[heads].astype(np.int32)), pa.nulls(len(heads), pa.binary())],
        schema=_ROW_TYPES)


def _cut(window: int, seed: int):
    """Edges of each document as rows by minimiser.  Windows repeated within the
    same few megabytes of text are settled at once, so that of a passage in very
    many documents only one copy for each such part travels."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            ids = _ids(part.column("doc_id"))
            by_id = np.argsort(ids, kind="stable")
            ids = ids[by_id]
            words = words_of(part.column("text").take(pa.array(by_id)), WHITE_SPACE, lower=False)
            whole = np.flatnonzero(within_text(words, window))
            if not len(whole):
                continue
            edges = gram_hashes(words.hashes, window)[whole]
            least = sliding(np.minimum, gram_hashes(words.hashes, seed), window - seed + 1)[whole]
            text = words.text[whole]
            doc, at = ids[text], whole - words.first[text]
            first = _first_places(edges)
            again = (doc[first] != doc) | (at[first] != at)
            rep = np.flatnonzero(again)
            yield _paths(doc[rep], at[rep], doc[first[rep]], at[first[rep]])
            new = np.flatnonzero(~again)
            key, where = least[new], whole[new]
            heads = run_starts(key[1:] != key[:-1], np.diff(where) != 1, np.diff(text[new]) != 0)
            n = len(heads)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[heads].view(np.int64)), _id_column(doc[new][heads]),
                 pa.array(at[new][heads].astype(np.int32)), pa.nulls(n, pa.int32()),
                 pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), binary_array(edges[new], heads)],
                schema=_ROW_TYPES)
    return cut


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each edge to its first occurrence.  Rows come ordered by key and place;
    of a key that goes on in the next batch, only distinct edges are kept."""
    seen_key, seen = None, [np.empty(0, np.uint64)] + [np.empty(0, np.int64)] * 2  # code, document, place
    for batch in batches:
        is_path = batch.column("codes").is_null()
        if is_path.true_count:
            yield batch.filter(is_path)
            batch = batch.filter(pc.invert(is_path))
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        codes = batch.column("codes")
        bounds = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset:codes.offset + len(codes) + 1]
        flat = np.frombuffer(codes.buffers()[2], np.uint8)[bounds[0]:bounds[-1]].view(np.uint64)
        n = np.diff(bounds) // 8
        inner = np.arange(len(flat)) - np.repeat(np.cumsum(n) - n, n)
        group = np.repeat(np.cumsum(np.append(0, keys[1:] != keys[:-1])), n)
        doc = np.repeat(_ids(batch.column("doc_id")), n)
        at = np.repeat(batch.column("start").to_numpy().astype(np.int64), n) + inner
        old = len(seen[0]) if seen_key == keys[0] else 0
        if old:
            flat, doc, at = (np.concatenate(x) for x in zip(seen, (flat, doc, at)))
            group = np.concatenate([np.zeros(old, np.int64), group])
        first = _first_places(flat)  # whole hashes: equal ones have equal keys
        again = (doc[first] != doc) | (at[first] != at)
        again[:old] = False
        rep = np.flatnonzero(again)
        yield _paths(doc[rep], at[rep], doc[first[rep]], at[first[rep]])
        last = np.flatnonzero((group == group[-1]) & (first == np.arange(len(first))))
        seen_key, seen = keys[-1], [flat[last], doc[last], at[last]]


def repeated_spans(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Spans of at least ``window`` words that also start earlier in the corpus.

    ``docs`` has doc_id (integer) and text.  Earlier means a smaller doc_id, or
    the same document and an earlier start.  Returns doc_id, start, n_words and
    the place of an earlier occurrence: source_id, source_start; all count words
    from 0.  Spans of one document may overlap.  Null and short texts have none.
    Rows that share a doc_id count as one document.
    """
    edges = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut(window, seed), _ROWS)
    paths = (edges.repartition("key").sortWithinPartitions("key", "doc_id", "start")
             .mapInArrow(_match, _ROWS))
    # Join the paths that go on where another ends, here and at the source.
    by_place = Window.partitionBy("doc_id").orderBy("start", "source_id", "source_start")
    ends = F.struct(F.col("start") + F.col("windows"), "source_id", F.col("source_start") + F.col("windows"))
    starts = F.struct("start", "source_id", "source_start")
    return (paths.withColumn("path", F.when(F.lag(ends).over(by_place).eqNullSafe(starts), 0).otherwise(1))
            .withColumn("path", F.sum("path").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "path")
            .agg(F.min(F.struct("start", "source_id", "source_start")).alias("at"),
                 (F.sum("windows") + window - 1).cast("int").alias("n_words"))
            .select("doc_id", "at.start", "n_words", "at.source_id", "at.source_start"))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (p for b in batches for p in slices(b)):
        texts, totals, removed = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
            words = (text.as_py() or b"").split()
            totals.append(len(words))
            if spans.is_valid:
                keep = np.ones(len(words) + 1, bool)
                for span in spans.as_py():
                    keep[span["start"]:span["start"] + span["n_words"]] = False
                words = [words[i] for i in np.flatnonzero(keep[:-1])]
            texts.append(b" ".join(words))
            removed.append(totals[-1] - len(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
             pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            names=["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Remove every word of a span that repeats earlier text (``repeated_spans``).

    Returns one row for each row of ``docs``: doc_id, text (the words kept, joined
    by one space), n_words and n_removed.  A null text gives an empty one.  Other
    columns of ``docs`` are left out.

    Only documents that may have a span travel to meet their spans; a bit table of fixed
    size tells most of the others apart, and may send some too many.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = materialize(repeated_spans(docs, window, seed).groupBy(F.col("doc_id").alias("span_id"))
                        .agg(F.collect_list(F.struct("start", "n_words")).alias("spans")), "repeated-spans")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(TABLE_SLOTS))
    bits = (spans.select(F.pmod(F.xxhash64("span_id"), F.lit(TABLE_SLOTS)).alias("slot"))
            .groupBy((F.col("slot") / 64).cast("int").alias("block"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")))
    marked = (docs.withColumn("slot", slot).withColumn("block", (F.col("slot") / 64).cast("int"))
              .join(F.broadcast(bits), "block", "left")  # at most TABLE_SLOTS / 64 rows
              .withColumn("has_spans", F.expr("coalesce(getbit(bits, cast(slot % 64 as int)), 0) = 1")))
    found = marked.where("has_spans").join(spans, F.col("doc_id").eqNullSafe(F.col("span_id")), "left")
    others = marked.where("not has_spans").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return (found.select("doc_id", "text", "spans").unionByName(others.select("doc_id", "text", "spans"))
            .mapInArrow(_keep, "doc_id long, text string, n_words long, n_removed long"))
