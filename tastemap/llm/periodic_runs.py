"""Periodic runs of words, found on a grammar of the text.

Looping generators and broken pages repeat the same words over and over.  A run is a
stretch with a period: words that many places apart are the same.  Texts are compressed
as Re-Pair does (Larsson & Moffat, 1999): frequent pairs of neighbouring symbols become a
new symbol, in rounds, until every text is one symbol.  A run either lies inside one half
of a symbol or crosses the border between its halves, so looking at the border of each
distinct symbol once finds a piece of every run.  The pieces are carried over to all
places where the symbol stands, and those inside longer ones fall away.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemap.llm.tokens import WHITE_SPACE, gram_hashes, slices, within_text, words_of

MIN_WORDS, MIN_PERIODS = 24, 3
#: A run has at least 1.5 periods and half of its words on one side of a border, so this
#: many words at the border come again one period further on.
_SEED = MIN_WORDS // 2 - MIN_WORDS // MIN_PERIODS
#: Every run repeats so many words in a row.
_REPEATED = MIN_WORDS - MIN_WORDS // MIN_PERIODS


@dataclass
class Symbols:
    """Where the symbols of a grammar stand: ``rule`` names the pair that was joined, which
    covers the words ``start:end`` and has its border at ``middle``."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def _pairs_to_join(symbol: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Left places of the pairs to join in this round, and a number for each distinct pair.

    Repeated pairs are joined where no more frequent pair overlaps them.  When none repeats,
    neighbours are joined two by two.
    """
    inside = np.flatnonzero(text[1:] == text[:-1])
    key = symbol[inside] * (int(symbol.max()) + 1) + symbol[inside + 1]
    _, pair, counts = np.unique(key, return_inverse=True, return_counts=True)
    if counts.max() < 2:
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        offset = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
        chosen = offset[inside] % 2 == 0
        return inside[chosen], pair[chosen]
    # Frequent pairs first; equal counts in a mixed order, so that many places win at once.
    mixed = (np.arange(len(counts), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    order = np.empty(len(counts), np.int64)
    order[np.lexsort((mixed, counts))] = np.arange(len(counts))
    order[counts < 2] = -1
    rank = np.full(len(symbol) + 1, -1)
    rank[inside + 1] = order[pair]  # shifted by one, so that both neighbours exist
    # Pairs that overlap copies of themselves stand in a row; every second one is joined.
    head = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    size = np.diff(np.append(head, len(rank)))
    value = rank[head]
    wins = (value >= 0) & (value > np.append(-1, value[:-1])) & (value > np.append(value[1:], -1))
    offset = np.arange(len(rank)) - np.repeat(head, size)
    chosen = (np.repeat(wins, size) & (offset % 2 == 0))[inside + 1]
    return inside[chosen], pair[chosen]


def grammar(words: np.ndarray, bounds: np.ndarray) -> Symbols:
    """Join the words of each text ``bounds[i]:bounds[i + 1]`` pair by pair into one symbol.
    Texts share their symbols."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    symbol, start = words.astype(np.int64), np.arange(len(words))
    end = start + 1
    next_symbol, joined = int(symbol.max(initial=0)) + 1, []
    while (text[1:] == text[:-1]).any():
        left, pair = _pairs_to_join(symbol, text)
        _, pair = np.unique(pair, return_inverse=True)
        joined.append((pair + next_symbol, start[left], end[left], end[left + 1]))
        symbol[left] = pair + next_symbol
        end[left] = end[left + 1]
        next_symbol += int(pair.max()) + 1
        keep = np.ones(len(symbol), bool)
        keep[left + 1] = False
        symbol, start, end, text = symbol[keep], start[keep], end[keep], text[keep]
    return Symbols(*(np.concatenate(column) for column in zip(*joined))) if joined else Symbols(*[start[:0]] * 4)


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from each ``first`` up to its ``last``, and which range they are from."""
    sizes = np.maximum(last - first, 0)
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[which], which


def _matching(hashes: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are the same, at most ``limit``; a step of -1
    counts backwards from the words before them."""
    found = np.zeros(len(a), np.int64)
    width = 1 << int(limit.max(initial=1)).bit_length()
    while width:
        grams = gram_hashes(hashes, width)
        at = found * step + (0 if step > 0 else -width)
        fits = np.flatnonzero(found + width <= limit)
        same = fits[grams[(a + at)[fits]] == grams[(b + at)[fits]]]
        found[same] += width
        width //= 2
    return found


def _border_runs(hashes: np.ndarray, start: np.ndarray, middle: np.ndarray,
                 end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs across the border of each symbol, as far as the symbol reaches: symbol, start, end, period."""
    seeds = gram_hashes(hashes, _SEED)
    _, seeds = np.unique(seeds, return_inverse=True)
    places = np.sort(seeds * len(hashes) + np.arange(len(seeds)))
    longest = (end - start) // MIN_PERIODS

    def again(seed: np.ndarray, first: np.ndarray, last: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places from ``first`` to ``last`` that start with the words at ``seed``."""
        key = seeds[seed[use]] * len(hashes)
        at, which = _ranges(np.searchsorted(places, key + first[use]), np.searchsorted(places, key + last[use], "right"))
        return places[at] - key[which], use[which]

    right, from_right = again(middle, middle + 1, np.minimum(middle + longest, end - _SEED),
                              np.flatnonzero(middle + _SEED < end))
    left, from_left = again(middle - _SEED, np.maximum(middle - _SEED - longest, start), middle - _SEED - 1,
                            np.flatnonzero(middle - _SEED > start))
    period = np.concatenate([right - middle[from_right], middle[from_left] - _SEED - left])
    symbol = np.concatenate([from_right, from_left])
    at = np.concatenate([middle[from_right], left + _SEED])
    after = _matching(hashes, at, at + period, end[symbol] - at - period, 1)
    before = _matching(hashes, at, at + period, at - start[symbol], -1)
    begin, stop = at - before, at + after + period
    long = stop - begin >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    symbol, begin, stop, period = symbol[long], begin[long], stop[long], period[long]
    order = np.lexsort((period, stop, begin, symbol))  # multiples of a period give the same stretch
    symbol, begin, stop, period = symbol[order], begin[order], stop[order], period[order]
    new = np.append(True, (np.diff(symbol) != 0) | (np.diff(begin) != 0) | (np.diff(stop) != 0))[:len(symbol)]
    return symbol[new], begin[new], stop[new], period[new]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maximal runs: start, end and smallest period, by start and period.

    ``words`` numbers the words of all texts, text i is ``bounds[i]:bounds[i + 1]``.  A run has
    MIN_WORDS words and MIN_PERIODS periods at least.
    """
    symbols = grammar(words, bounds)
    large = symbols.end - symbols.start >= MIN_WORDS
    symbols = Symbols(symbols.rule[large], symbols.start[large], symbols.middle[large], symbols.end[large])
    _, first, rule = np.unique(symbols.rule, return_index=True, return_inverse=True)
    if not len(first):
        return tuple(np.empty(0, np.int64) for _ in range(3))
    by_rule = np.argsort(rule, kind="stable")
    n_places = np.bincount(rule)
    places_from = np.cumsum(n_places) - n_places
    numbers = np.arange(int(words.max()) + 1, dtype=np.uint64)
    for seed in itertools.count(1):
        mixed = (numbers + np.uint64(seed)) * np.uint64(0xD1342543DE82EF95)
        hashes = (mixed ^ (mixed >> np.uint64(29)))[words] * np.uint64(0xBF58476D1CE4E5B9)
        symbol, start, end, period = _border_runs(hashes, symbols.start[first], symbols.middle[first], symbols.end[first])
        at, which = _ranges(places_from[symbol], places_from[symbol] + n_places[symbol])
        moved = symbols.start[by_rule[at]] - symbols.start[first][symbol[which]]
        start, end, period = start[which] + moved, end[which] + moved, period[which]
        order = np.lexsort((-end, start, period))
        start, end, period = start[order], end[order], period[order]
        reach = np.maximum.accumulate(period * (len(words) + 1) + end) if len(end) else end
        outer = np.append(True, reach[1:] > reach[:-1])[:len(end)]
        start, end, period = start[outer], end[outer], period[outer]
        place, run = _ranges(start, end - period)
        if (words[place] == words[place + period[run]]).all():  # else two hashes were equal by chance
            order = np.lexsort((period, start))
            return start[order], end[order], period[order]


def _texts_that_repeat(words) -> np.ndarray:
    """Texts in which some _REPEATED words in a row stand twice; others have no runs."""
    whole = np.flatnonzero(within_text(words, _REPEATED))
    text = words.text[whole]
    grams = gram_hashes(words.hashes, _REPEATED)[whole] + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort(grams)
    return np.unique(text[np.isin(grams, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))])


_COLUMNS = "n_words long, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b)):
        words = words_of(part.column("text"), WHITE_SPACE, lower=False)
        chosen = _texts_that_repeat(words)
        sizes = words.counts[chosen]
        bounds = np.append(0, np.cumsum(sizes))
        place, _ = _ranges(words.first[chosen], words.first[chosen + 1])
        start, end, period = find_runs(words.codes[place], bounds)
        extra = np.zeros(len(place) + 1, np.int64)
        np.add.at(extra, start + period, 1)
        np.add.at(extra, end, -1)
        kept = np.cumsum(extra)[:-1] == 0
        texts = [b" ".join((text or b"").split()) for text in part.column("text").cast(pa.large_binary()).to_pylist()]
        owner = np.searchsorted(bounds, start, "right") - 1
        for i in np.unique(owner):
            mask = kept[bounds[i]:bounds[i + 1]]
            texts[chosen[i]] = b" ".join(itertools.compress(texts[chosen[i]].split(b" "), mask))
        n_runs = np.bincount(chosen[owner], minlength=part.num_rows) if len(owner) else np.zeros(part.num_rows, int)
        runs = pa.StructArray.from_arrays(
            [pa.array(start - bounds[owner]), pa.array(end - start), pa.array(period)], names=["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(words.counts),
             pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_runs)).astype(np.int32)), runs),
             pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and keep the first period of each.

    ``docs`` has doc_id and text; other columns are left out.  Words stand between white
    space.  A run is a stretch of MIN_WORDS words and MIN_PERIODS periods at least, as long
    as its smallest period lasts.  Returns doc_id, n_words, runs (start in words from 0,
    length and period, by start and period) and text: the words that are in no run, or in
    the first period of every run that holds them, joined by one space.  A null text has no
    words.  Each row is treated for itself, also if ids repeat.
    """
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(_collapse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_COLUMNS}")
