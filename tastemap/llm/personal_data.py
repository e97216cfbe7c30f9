"""Personal data in text, also where it is disguised.

Identifiers are found in the text as it is.  Then transducers rewrite disguises:
characters that look like others, spelled digits, and "at" and "dot" written as
words.  Every rewrite keeps its place, so what is found in the rewritten text is
mapped back to characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.tokens import slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str) -> Iterator[Span]:
    """From each @ with a domain, back over the characters of the local part."""
    free = 0
    for m in _AT_DOMAIN.finditer(text):
        start = m.start()
        while start > free:  # in steps, so that a long text isn't copied for each @
            step = text[max(free, start - 64):start]
            rest = len(step.rstrip(_LOCAL))
            start -= len(step) - rest
            if rest:
                break
        if start < m.start():
            free = m.end()
            yield start, free


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _is_ip(match: str) -> bool:
    parts = [part.lstrip("0") for part in match.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(match: str) -> bool:
    digits = _NOT_DIGIT.sub("", match)
    return 16 <= len(digits) <= 19 and _luhn(digits)


def _is_phone(match: str) -> bool:
    return 8 <= len(_NOT_DIGIT.sub("", match)) <= 15


def _checked(pattern: re.Pattern, good: Callable[[str], bool]) -> Callable[[str], Iterator[Span]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if good(m.group()))


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = {
    "email": _emails, "ip": _checked(_IP, _is_ip), "card": _checked(_CARD, _is_card),
    "phone": _checked(_PHONE, _is_phone)}


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Undisguised identifiers: start and end in code points, by kind."""
    return {kind: list(find(text)) for kind, find in FINDERS.items()}


#: Characters that look like ASCII ones: full-width forms, and Cyrillic and Greek letters.
LOOKALIKES = {0xFF01 + i: chr(0x21 + i) for i in range(94)} | dict(zip(
    map(ord, "аеорсухіјѕԁ" "АВЕКМНОРСТХІЈ" "οανικρτ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "․。"),
    "aeopcyxijsd" "ABEKMHOPCTXIJ" "oavikpt" "ABEZHIKMNOPTYX" ".."))
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
          "seven": "7", "eight": "8", "nine": "9"}

_LOOKALIKE = re.compile("[%s]" % "".join(map(re.escape, map(chr, LOOKALIKES))))
_DIGIT = "(?:%s)" % "|".join(DIGITS)
_OPEN, _CLOSE = r"\s?[\[({<]\s?", r"\s?[\])}>]\s?"
_DOT = rf"(?:{_OPEN}dot{_CLOSE}|\sdot\s)"
_LABEL = r"[A-Za-z0-9-]+"
_DOMAIN = rf"{_LABEL}{_DOT}{_LABEL}"
#: Where "at" and "dot" are plain words, only a domain with one of these endings counts: prose has both words too.
_ENDING = "(?:com|org|net|edu|gov|mil|info|biz|io|app|dev|eu|uk|de|fr|es|it|nl|ch|pl|ru|cn|jp|br|ca|au|example|test)"
_PLAIN_DOMAIN = rf"(?:{_LABEL}{_DOT})+{_ENDING}\b"
#: What is rewritten: "at" before a domain, "dot" between names or numbers, "plus" before a number, and
#: spelled digits, joined where they follow each other.  The finders decide what the result is.
_DISGUISE = re.compile(
    rf"(?P<at>(?<=[A-Za-z0-9._%+-])(?:{_OPEN}at{_CLOSE}(?={_DOMAIN}|{_LABEL}\.{_LABEL})|\sat\s(?={_PLAIN_DOMAIN})))"
    rf"|(?P<dot>(?<=[A-Za-z0-9_%+-]){_DOT}(?=[A-Za-z0-9]))"
    rf"|(?P<plus>\bplus\s(?={_DIGIT}\b|[1-9][0-9]{{0,2}}\b))"
    rf"|\b(?P<digit>{_DIGIT})\b(?:[\s,-]{{1,2}}(?={_DIGIT}\b))?", re.IGNORECASE | re.ASCII)
#: A cheap test for texts that can hold a disguise.
_HINT = re.compile(rf"[\s\[({{<]dot[\s\])}}>]|[\[({{<]\s?at\s?[\])}}>]|{_DIGIT}[\s,.-]{{1,2}}(?:{_DIGIT}|[0-9])"
                   rf"|[0-9][\s,.-]{{1,2}}{_DIGIT}|plus\s[0-9]", re.IGNORECASE | re.ASCII)
_SIGNS = {"at": "@", "dot": ".", "plus": "+"}


def _rewrites(text: str) -> Iterator[tuple[int, int, str]]:
    """Pieces of the text to replace, in order: start, end and replacement."""
    for m in _DISGUISE.finditer(text):
        yield *m.span(), _SIGNS.get(m.lastgroup) or DIGITS[m["digit"].lower()]


def disguised_spans(text: str) -> dict[str, list[Span]]:
    """Identifiers that only show after rewriting, as spans of the source text."""
    changed: list[Span] = []
    plain = text
    if not text.isascii() and _LOOKALIKE.search(text):
        changed = [m.span() for m in _LOOKALIKE.finditer(text)]
        plain = text.translate(LOOKALIKES)  # one character for one: places stay
    pieces, to, source, at, length = [], [0], [0], 0, 0  # places in the new text, and in the source
    if _HINT.search(plain):
        for start, end, new in _rewrites(plain):
            pieces += [plain[at:start], new]
            length += start - at
            to += [length, length + len(new)]
            source += [start, end]
            length, at = length + len(new), end
            changed.append((start, end))
    if not changed:
        return {kind: [] for kind in KINDS}
    rewritten = "".join(pieces) + plain[at:]
    changed.sort()

    def back(place: int, end: bool) -> int:
        i = bisect_right(to, place - end) - 1
        inside = i % 2 == 1  # in a replacement: its whole source piece
        return source[i + 1] if inside and end else source[i] if inside else source[i] + place - to[i]

    found = {}
    for kind, spans in plain_spans(rewritten).items():
        mapped = [(back(a, False), back(b, True)) for a, b in spans]
        found[kind] = [(a, b) for a, b in mapped
                       if (i := bisect_right(changed, (b, -1)) - 1) >= 0 and changed[i][1] > a]
    return found


def personal_spans(text: str | None) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain spans, and all spans: disguised ones are added where no plain one of their kind is."""
    text = text or ""
    plain = plain_spans(text)
    every = {kind: sorted(plain[kind] + [s for s in more if all(s[1] <= a or b <= s[0] for a, b in plain[kind])])
             for kind, more in disguised_spans(text).items()}
    return plain, every


_SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _flat(spans: dict[str, list[Span]]) -> list[dict]:
    return [{"kind": kind, "start": a, "end": b} for kind in KINDS for a, b in spans[kind]]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b)):
        found = [personal_spans(text.as_py()) for text in part.column("text")]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array([_flat(f[i]) for f in found], _SPANS_TYPE) for i in (0, 1))],
            names=["doc_id", "plain", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Emails, IP addresses, card and phone numbers of each document.

    ``docs`` has doc_id and text.  Returns, for each row: doc_id, plain (identifiers
    as they are written) and spans (with the disguised ones), each a list of kind,
    start and end in code points, by kind in the order of KINDS.  A null text has none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_find, f"doc_id {kind}, plain {_SPANS}, spans {_SPANS}")


def masked(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in angle brackets."""
    if text is None:
        return None
    spans = sorted((a, -b, kind) for kind, found in personal_spans(text)[1].items() for a, b in found)
    out, at = [], 0
    for start, end, kind in spans:
        if -end > at:  # what overlaps an earlier one is covered by its mark
            out += [text[at:max(at, start)], f"<{kind}>" if start >= at else ""]
            at = -end
    return "".join(out) + text[at:]


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with identifiers in the text column masked; rows and other columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, text)):
            i = part.schema.get_field_index(text)
            new = pa.array([masked(t.as_py()) for t in part.column(i)], pa.string())
            yield part.set_column(i, pa.field(text, pa.string()), new)
    return docs.mapInArrow(run, docs.schema)
