"""Benchmark decontamination by winnowing.

A window of words is represented by its fingerprint: the least hash of the
``seed``-word grams inside it.  Windows with the same words have the same
fingerprint, so joining document and benchmark fingerprints misses no shared
span of ``window`` words.  Documents first drop the windows whose fingerprint no
benchmark item has, with a bit table of fixed size; what is left travels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.tokens import (NOT_ALPHANUMERIC, bit_table, gram_hashes, in_table, slices,
                                 sliding, within_text, words_of)

WINDOW = 13
SEED = 5
#: A document is contaminated from one hit word in so many words on.
WORDS_PER_HIT = 20

_BLOCK = pa.list_(pa.struct([("fingerprint", pa.int64()), ("code", pa.int64()), ("start", pa.int32()),
                             ("length", pa.int32())]))
_BLOCK_SQL = "array<struct<fingerprint: long, code: long, start: int, length: int>>"


def _windows(hashes: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and full hash of every ``length`` words."""
    gram = min(seed, length)
    return (sliding(np.minimum, gram_hashes(hashes, gram), length - gram + 1),
            gram_hashes(hashes, length))


def _lists(text: np.ndarray, n_texts: int, columns: list[np.ndarray]) -> pa.Array:
    """Rows in the order of their text, as one list for each text."""
    bounds = np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_BLOCK.value_type))
    return pa.ListArray.from_arrays(pa.array(bounds), rows)


def _fingerprints(lengths: list[int] | None, window: int, seed: int, table: np.ndarray | None):
    """Windows of each text.  Without ``lengths``, a text shorter than ``window`` is one window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            words = words_of(part.column("text"), NOT_ALPHANUMERIC, lower=True)
            text, counts, found = words.text, words.counts, []
            for length in lengths if lengths is not None else np.unique(np.minimum(counts, window)):
                if not 0 < length <= len(words.hashes):
                    continue
                least, codes = _windows(words.hashes, int(length), seed)
                take = within_text(words, int(length))
                if lengths is None and length < window:
                    take &= (counts == length)[text[:len(take)]]
                if table is not None:
                    take &= in_table(table, least)
                at = np.flatnonzero(take)
                found.append((text[at], least[at].view(np.int64), codes[at].view(np.int64),
                              (at - words.first[text[at]]).astype(np.int32),
                              np.full(len(at), length, np.int32)))
            if found:
                found = [np.concatenate(c) for c in zip(*found)]
                order = np.argsort(found[0], kind="stable")
                found = [c[order] for c in found]
            else:
                found = [np.empty(0, t) for t in (int, np.int64, np.int64, np.int32, np.int32)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(counts), _lists(found[0], part.num_rows, found[1:])],
                names=["id", "n_words", "windows"])
    return cut


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                           seed: int = SEED, words_per_hit: int = WORDS_PER_HIT) -> DataFrame:
    """How much of each document stands in benchmark items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Words are runs
    of letters and digits, A-Z in lower case.  A document word is hit if it lies
    in ``window`` consecutive words of an item, or in the whole item if that is
    shorter.  Returns, for each doc_id: n_words, n_hit, item_ids (strings, sorted)
    and contaminated (at least one word in
    ``words_per_hit`` is hit).  Null and
    empty texts have no words and are never contaminated; an item with a
    null item_id counts, but adds no id.  Rows that share a doc_id
    count as one document.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text")
    items = (items.mapInArrow(_fingerprints(None, window, seed, None),
                              f"id string, n_words long, windows {_BLOCK_SQL}")
             .select(F.col("id").alias("item_id"), F.inline("windows"))
             .select("item_id", "fingerprint", "code", "length").distinct())
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # window of them at most
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (docs.select(F.col("doc_id").alias("id"), "text")
             .mapInArrow(_fingerprints(lengths, window, seed, bit_table(items, "fingerprint")),
                         f"id {kind}, n_words long, windows {_BLOCK_SQL}")
             .select(F.col("id").alias("doc_id"), "n_words", F.inline_outer("windows")))
    # Documents without candidates get a key of their own, so that they spread over all tasks.
    found = found.withColumn("length", F.coalesce("length", F.lit(0))).withColumn(
        "code", F.coalesce("code", F.xxhash64("doc_id"))).withColumn(
        "fingerprint", F.coalesce("fingerprint", F.lit(0)))
    hits = found.join(items.withColumn("is_hit", F.lit(True)), ["fingerprint", "code", "length"], "left")
    span = F.when(F.col("is_hit"), F.struct("start", (F.col("start") + F.col("length")).alias("end")))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["reach"]))).alias("n"),
            F.greatest(acc["reach"], s["end"]).alias("reach")), lambda acc: acc["n"].cast("long"))
    return (hits.groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"), F.collect_set(span).alias("spans"),
                 F.array_sort(F.collect_set("item_id")).alias("item_ids"))
            .select("doc_id", "n_words", covered.alias("n_hit"), "item_ids")
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (F.col("n_hit") * words_per_hit >= F.col("n_words"))))
