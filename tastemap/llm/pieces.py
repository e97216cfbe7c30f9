"""SentencePiece encoding and decoding with NumPy merge rounds.

Reads a byte-pair model of the sentencepiece library and gives the same ids.  The
symbols of many texts lie in one flat array.  A text is cut where no piece of the
vocabulary could reach across, which gives word-like segments; equal segments are
encoded once.  In every round each segment finds the least rank among its pairs of
neighbours and merges the pairs of that rank from the left, all segments at once.
Segments without a pair left drop out of the array, until it is empty.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.tokens import list_slices, slices

SPACE = "▁"  # stands for a space inside pieces
#: Bytes of text that are encoded and ids that are decoded at a time.
TEXT_SLICE, ID_SLICE = 2 << 20, 1 << 19
_NEVER = np.iinfo(np.int64).max
_CODE_POINTS = 0x110000

# Bytes that are no UTF-8 each decode to one replacement character.
codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


@dataclass
class PieceModel:
    """The vocabulary of a byte-pair model as arrays, small enough to send to every task.

    Symbols below ``len(texts)`` are piece ids; a character outside the vocabulary is
    the symbol ``len(texts) + code point``.
    """

    texts: list[bytes]  # what each id decodes to
    spaced: np.ndarray  # which ids are pieces that begin with a space
    pairs: np.ndarray  # left symbol * len(texts) + right symbol, ascending
    merged: np.ndarray  # the piece that each pair forms
    ranks: np.ndarray  # merge order of each pair: equal scores have equal ranks
    neighbours: list[str]  # pairs of characters that stand side by side in some piece
    single: dict[str, int]  # ids of the pieces of one character
    byte_ids: np.ndarray  # ids of the 256 bytes, or the unknown id for each
    has_bytes: bool
    end_id: int
    longest_space: int = 0  # see ``_space_run``

    @cached_property
    def symbol_of(self) -> np.ndarray:
        """Symbol of every code point."""
        table = np.arange(_CODE_POINTS, dtype=np.int32) + len(self.texts)
        for char, piece in self.single.items():
            table[ord(char)] = piece
        return table

    @cached_property
    def _letters(self) -> tuple[np.ndarray, np.ndarray]:
        letters = sorted({c for pair in self.neighbours for c in pair})
        number = np.zeros(_CODE_POINTS, np.int32)
        number[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        joined = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        for a, b in self.neighbours:
            joined[number[ord(a)], number[ord(b)]] = True
        return number, joined

    def may_join(self, chars: np.ndarray) -> np.ndarray:
        """For each character but the first, whether a piece could hold it and the one before."""
        number, joined = self._letters
        letter = number[chars]
        return joined[letter[:-1], letter[1:]]

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of symbol pairs; pairs that form no piece rank last."""
        size = len(self.texts)
        key = np.where((left < size) & (right < size), left.astype(np.int64) * size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], _NEVER), self.merged[at]

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The decoded texts end to end, and where each begins."""
        return (np.frombuffer(b"".join(self.texts), np.uint8),
                np.cumsum([0, *map(len, self.texts)], dtype=np.int64))


def load_pieces(model_file: str) -> PieceModel:
    """Read a sentencepiece byte-pair model that leaves characters as they are and
    writes a space before each text.  Other kinds of models raise a ValueError."""
    source = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = source.get_piece_size()
    if source.normalize(" A Ａ  b ") != f"{SPACE}{SPACE}A Ａ{SPACE}{SPACE}b{SPACE}":
        raise ValueError("the model changes characters or spaces before it encodes")
    if any(source.is_unused(i) for i in range(size)):
        raise ValueError("the model has unused pieces")
    special = [source.is_control(i) or source.is_unknown(i) or source.is_byte(i) for i in range(size)]
    names = [source.id_to_piece(i) for i in range(size)]
    ids = {name: i for i, name in enumerate(names) if not special[i]}
    order = {score: rank for rank, score in
             enumerate(sorted({source.get_score(i) for i in ids.values()}, reverse=True))}
    pairs = sorted((ids[name[:cut]] * size + ids[name[cut:]], i, order[source.get_score(i)])
                   for name, i in ids.items() for cut in range(1, len(name))
                   if name[:cut] in ids and name[cut:] in ids)
    if not pairs or any(c not in ids for name in ids for c in name):
        raise ValueError("this is no byte-pair model")
    has_bytes = any(source.is_byte(i) for i in range(size))
    byte_ids = [source.piece_to_id(f"<0x{b:02X}>") if has_bytes else source.unk_id() for b in range(256)]
    texts = [b"" if source.is_control(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
    texts[source.unk_id()] = source.decode([source.unk_id()]).encode()
    if has_bytes:
        for value, i in enumerate(byte_ids):
            texts[i] = bytes([value])
    keys, merged, ranks = (np.array(column, np.int64) for column in zip(*pairs))
    model = PieceModel(texts, np.array([name in ids and name[0] == SPACE for name in names]), keys, merged.astype(np.int32), ranks,
                       sorted({a + b for name in ids for a, b in zip(name, name[1:])}),
                       {name: i for name, i in ids.items() if len(name) == 1},
                       np.array(byte_ids, np.int32), has_bytes, source.eos_id())
    model.longest_space = _space_run(model, max((len(n) for n in ids if not n.strip(SPACE)), default=0))
    return model


def _space_run(model: PieceModel, longest: int) -> int:
    """``longest`` if a long run of spaces becomes pieces of that length, else 0.
    Such runs may be cut beforehand, which spares them one round for each space."""
    symbols = np.full(4 * longest, model.symbol_of[ord(SPACE)], np.int32)
    if not longest:
        return 0
    return longest if len(merge_rounds(model, symbols, np.array([0, len(symbols)]))[0]) == 4 else 0


def _segments(model: PieceModel, chars: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Where segments begin: at ``heads`` and wherever no piece reaches across."""
    cut = np.ones(len(chars), bool)
    cut[1:] = ~model.may_join(chars)
    cut[heads] = True
    if model.longest_space:
        space = chars == ord(SPACE)
        first = space & (np.append(True, ~space[:-1]) | cut)
        at = np.arange(len(chars))
        begin = np.maximum.accumulate(np.where(first, at, 0))
        inner = space & (begin < at) & ((at - begin) % model.longest_space == 0)
        rest = at[inner] + model.longest_space  # enough spaces must follow
        whole = rest < len(chars)
        whole[whole] = space[rest[whole]] & (begin[rest[whole]] == begin[inner][whole])
        cut[at[inner][whole]] = True
    return np.flatnonzero(cut)


def merge_rounds(model: PieceModel, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of each segment ``bounds[i]:bounds[i + 1]`` until no pair is left.

    Returns the flat symbols and their new bounds.  In sentencepiece's order the pair of
    the least rank goes first, and of equal ones the leftmost.  A merge may form a pair of
    a rank no greater than its own, which then goes before the pairs further right: such a
    segment waits there until the next round.
    """
    n_segments = len(bounds) - 1
    segment = np.repeat(np.arange(n_segments), np.diff(bounds))
    rank = np.full(len(symbols), _NEVER)
    rank[:-1] = np.where(segment[1:] == segment[:-1], model.find(symbols[:-1], symbols[1:])[0], _NEVER)
    done_symbols, done_segments = [], []
    while len(symbols):
        heads = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        sizes = np.diff(np.append(heads, len(symbols)))
        least = np.minimum.reduceat(rank, heads)
        going = np.repeat(least < _NEVER, sizes)
        if not going.all():
            done_symbols.append(symbols[~going])
            done_segments.append(segment[~going])
            symbols, segment, rank = symbols[going], segment[going], rank[going]
            sizes, least = sizes[least < _NEVER], least[least < _NEVER]
            if not len(symbols):
                break
        least = np.repeat(least, sizes)
        at = np.flatnonzero(rank == least)
        # Of pairs that overlap, every second one is merged, counted from the left.
        run = np.flatnonzero(np.append(True, np.diff(at) != 1))
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        new = model.find(symbols[at], symbols[at + 1])[1]
        # Neighbours at the time of each merge: left ones are merged already, right ones not yet.
        left = symbols[at - 1]
        touching = np.append(False, np.diff(at) == 2)
        left[touching] = new[:-1][touching[1:]]
        before = np.where((at > 0) & (segment[at - 1] == segment[at]), model.find(left, new)[0], _NEVER)
        after = np.minimum(at + 2, len(symbols) - 1)
        behind = np.where((at + 2 < len(symbols)) & (segment[after] == segment[at]),
                          model.find(new, symbols[after])[0], _NEVER)
        stops = np.minimum(before, behind) <= least[at]
        if stops.any():
            passed = np.cumsum(stops) - stops
            first = np.flatnonzero(np.append(True, np.diff(segment[at]) != 0))
            ready = passed == np.repeat(passed[first], np.diff(np.append(first, len(at))))
            at, new = at[ready], new[ready]
        symbols[at] = new
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[at] = True
        symbols, segment, rank, changed = symbols[keep], segment[keep], rank[keep], changed[keep]
        changed[:-1] |= changed[1:]
        again = np.flatnonzero(changed)
        after = np.minimum(again + 1, len(symbols) - 1)
        rank[again] = np.where((after > again) & (segment[after] == segment[again]),
                               model.find(symbols[again], symbols[after])[0], _NEVER)
    if not done_symbols:
        return symbols, np.zeros(n_segments + 1, np.int64)
    segment = np.concatenate(done_segments)
    order = np.argsort(segment, kind="stable")
    return np.concatenate(done_symbols)[order], np.append(0, np.cumsum(np.bincount(segment, minlength=n_segments)))


def _as_ids(model: PieceModel, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write characters outside the vocabulary as bytes."""
    size = len(model.texts)
    unknown = np.flatnonzero(symbols >= size)
    if not len(unknown):
        return symbols, bounds
    distinct, which = np.unique(symbols[unknown], return_inverse=True)
    spelled = [model.byte_ids[list(chr(s - size).encode())] if model.has_bytes else model.byte_ids[:1]
               for s in distinct]
    lengths = np.ones(len(symbols), np.int64)
    lengths[unknown] = np.array([len(s) for s in spelled])[which]
    places = np.append(0, np.cumsum(lengths))
    ids = np.zeros(places[-1], np.int32)
    known = symbols < size
    ids[places[:-1][known]] = symbols[known]
    flat, inner = _gather(np.concatenate(spelled), np.cumsum([0, *map(len, spelled)]), which)
    ids[np.repeat(places[unknown] - inner[:-1], np.diff(inner)) + np.arange(len(flat))] = flat
    return ids, places[bounds]


def _gather(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges of ``values`` named by ``rows``, end to end, and their bounds."""
    lengths = np.diff(bounds)[rows]
    out = np.append(0, np.cumsum(lengths))
    return values[np.repeat(bounds[rows] - out[:-1], lengths) + np.arange(out[-1])], out


def encode_texts(model: PieceModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Flat ids of all texts and the bounds of each text."""
    texts = [SPACE + text if text else "" for text in texts]
    lengths = np.array([len(text) for text in texts], np.int64)
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(chars):
        return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    chars = np.where(chars == ord(" "), np.uint32(ord(SPACE)), chars)
    ends = np.append(0, np.cumsum(lengths))
    starts = _segments(model, chars, ends[:-1][lengths > 0])
    coded = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts),
        [None, pa.py_buffer(np.append(starts, len(chars)) * 4), pa.py_buffer(chars)]).dictionary_encode()
    distinct = coded.dictionary
    bounds = np.frombuffer(distinct.buffers()[1], np.int64)[:len(distinct) + 1] // 4
    symbols = model.symbol_of[np.frombuffer(distinct.buffers()[2], np.uint32)[:bounds[-1]]]
    ids, bounds = _as_ids(model, *merge_rounds(model, symbols, bounds))
    flat, places = _gather(ids, bounds, coded.indices.to_numpy())
    return flat, places[np.searchsorted(starts, ends)]


def encode_pieces(docs: DataFrame, model: PieceModel, add_end: bool = True) -> DataFrame:
    """Add ``piece_ids``, the ids of each text, to ``doc_id``.

    ``docs`` has doc_id and text; other columns are left out.  Ids follow the model's own
    order of merges, and ``add_end`` puts the model's end id behind every text.  A null
    text counts as empty: it has the end id only.
    """
    end = np.full(1 if add_end else 0, model.end_id, np.int32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, size=TEXT_SLICE)):
            ids, bounds = encode_texts(model, part.column("text").to_pylist())
            ids = np.insert(ids, np.repeat(bounds[1:], len(end)), np.tile(end, part.num_rows))
            bounds = bounds + len(end) * np.arange(len(bounds))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "piece_ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece_ids array<int>")


def decode_ids(model: PieceModel, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The text of each range of ids."""
    table, starts = model.table
    data, places = _gather(table, starts, ids)
    begins, ends = places[bounds[:-1]], places[bounds[1:]]
    # The encoder wrote a space before the text: the first piece that shows anything gives it back.
    first = np.searchsorted(places, begins, "right") - 1
    begins = begins + ((begins < ends) & np.append(model.spaced[ids], False)[first])
    data = data.tobytes()
    return [data[begin:end].decode("utf-8", "each-byte") for begin, end in zip(begins.tolist(), ends.tolist())]


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``text``, decoded from ``piece_ids``, to ``doc_id`` and ``piece_ids``.

    Control ids such as the end id show nothing.  Null lists decode to an empty text,
    null ids and ids outside the vocabulary count as control ids.
    """
    size = len(model.texts)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in list_slices(b, "piece_ids", ID_SLICE)):
            lists = batch.column("piece_ids").fill_null(pa.scalar([], batch.column("piece_ids").type))
            ids = lists.flatten().fill_null(model.end_id).to_numpy(zero_copy_only=False)
            ids = np.where((ids >= 0) & (ids < size), ids, model.end_id)
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("piece_ids"), pa.array(decode_ids(model, ids, bounds), pa.string())],
                names=["doc_id", "piece_ids", "text"])

    encoded = encoded.select("doc_id", F.col("piece_ids").cast("array<int>").alias("piece_ids"))
    return encoded.mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, "
                                      "piece_ids array<int>, text string")
