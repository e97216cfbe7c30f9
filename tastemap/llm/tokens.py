"""Words of many texts at once, as NumPy arrays of hashes.

The operators on word sequences run inside ``mapInArrow``.  They look at a few
megabytes of text at a time, whatever the batch size, so memory stays bounded
and no per-word Python object is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 6 << 20

#: Bytes between words: white space only, or everything in ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

#: Slots of a bit table: 2 MB, selective for millions of values.
TABLE_SLOTS = 1 << 24

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_HALF = np.uint64(32)


@dataclass
class Words:
    """Hashes of all words; those of text i are ``hashes[first[i]:first[i + 1]]``.

    Word j is ``distinct[codes[j]]``, of hash ``distinct_hashes[codes[j]]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    codes: np.ndarray
    distinct: np.ndarray
    distinct_hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    yield from _cut(batch, sizes, size)


def _cut(batch: pa.RecordBatch, sizes: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows] if batch.num_rows else [0]
    for begin, end in zip(cuts, cuts[1:]):
        yield batch.slice(begin, end - begin)


def list_slices(batch: pa.RecordBatch, values: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` list elements, or one longer list."""
    yield from _cut(batch, pc.fill_null(pc.list_value_length(batch.column(values)), 0).to_numpy(zero_copy_only=False), size)


def words_of(texts: pa.Array, between: np.ndarray, lower: bool) -> Words:
    """Hash the words of each text; null has no words.  ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.empty(0, np.int32),
                     np.empty(0, object), np.empty(0, np.uint64))
    inside = ~between[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begin[heads] = inside[heads]
    end[heads[1:] - 1] = inside[heads[1:] - 1]
    starts = np.flatnonzero(begin)
    lengths = np.flatnonzero(end) - starts + 1
    kept = data[inside]
    if lower:
        kept = _LOWER[kept]
    bounds = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(kept)])
    coded = words.dictionary_encode()
    distinct, codes = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy()
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.empty(0, np.uint64)
    return Words(hashes[codes], np.searchsorted(starts, offsets), codes, distinct, hashes)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * _A
    out += right * _B
    out ^= out >> _HALF
    out *= _C
    out ^= out >> _HALF
    return out


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on, also across text borders."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    power, width, out, done = words, 1, None, 0
    while True:  # by the binary digits of n
        if n & width:
            size = len(words) - done - width + 1
            out = power if out is None else _joined(out[:size], power[done:done + size])
            done += width
        if done == n:
            return out
        power = _joined(power[:-width], power[width:])
        width *= 2


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) of each ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def within_text(words: Words, n: int) -> np.ndarray:
    """Whether the n words from each position on belong to one text."""
    text = words.text
    return text[:len(text) - n + 1] == text[n - 1:] if len(text) >= n else np.empty(0, bool)


def run_starts(*changes: np.ndarray) -> np.ndarray:
    """Where runs begin, given for each neighbour pair whether a new run starts."""
    changed = changes[0].copy()
    for more in changes[1:]:
        changed |= more
    return np.concatenate([[0], np.flatnonzero(changed) + 1])


def binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values``."""
    bounds = np.append(starts, len(values)).astype(np.int64) * values.itemsize
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int32)),
                                   pa.py_buffer(np.ascontiguousarray(values))])


def bit_table(df: DataFrame, column: str) -> np.ndarray:
    """Which hashes occur in a column, as a bit table whose size doesn't depend on their number.

    ``in_table`` may take a few hashes too many, never one too few.
    """
    slot = F.pmod(F.col(column), F.lit(TABLE_SLOTS))
    blocks = (df.select(slot.alias("slot")).groupBy((F.col("slot") / 32).cast("int").alias("block"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits")).toPandas())
    table = np.zeros(TABLE_SLOTS // 32, np.uint32)
    table[blocks["block"].to_numpy(int)] = blocks["bits"].to_numpy(np.int64).astype(np.uint32)
    return table.view(np.uint8)


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes & np.uint64(TABLE_SLOTS - 1)).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).view(bool)
