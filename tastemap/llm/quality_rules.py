"""Quality rules: counts on words and lines, and distance from the usual text of a language.

The share of character classes and of common words in a document is compared
with the mean of its language by Jensen-Shannon distance.  Tables of symbols,
shouting and word lists lie far from it; prose of any topic lies near.  How far is
too far follows from the spread of the distances within each language.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.columns import with_values, words
from tastemap.session import shared_dir

SYMBOLS = r"[#*$%&|<>]"

#: The most common words of each language, as counted in any large corpus of it.
COMMON_WORDS = {
    "en": "the of and to in is that for it was with as on be at by this from are or an".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
OTHER = ""
N_COMMON = max(map(len, COMMON_WORDS.values()))


@dataclass(frozen=True)
class QualityLimits:
    """When a document is rejected.

    The two distances add up to at most 2.  Short texts lie farther from the mean
    by chance, as one over the root of their length, and get that much slack.  What
    is left may pass the median of its language by ``max_spreads`` standard deviations,
    estimated from the median deviation, which a few unusual texts hardly move.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_spreads: float = 5.0
    #: Least spread, for languages with few texts or many copies.
    min_spread: float = 0.02
    slack: float = 1.6
    #: Shorter texts are not compared with their language.
    min_compared_words: int = 50


def _named(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Columns under names of our own, so that none of ``docs`` can clash with an added one."""
    return docs.toDF(*[f"_in{i}" for i in range(len(docs.columns))]).withColumns(
        {"_text": F.coalesce(F.col(f"_in{docs.columns.index(text)}"), F.lit("")),
         "_lang": F.col(f"_in{docs.columns.index(lang)}")})


def _shares(docs: DataFrame) -> DataFrame:
    """Add the words of a text and the shares that are compared with its language."""
    size = lambda pattern: F.char_length(F.regexp_replace("_text", pattern, ""))
    docs = with_values(docs, _words=words(F.col("_text")), _upper=size("[^A-Z]+"), _digits=size("[^0-9]+"),
                       _foreign=F.octet_length("_text") - F.char_length("_text"),
                       n_symbols=F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"))
    languages = F.create_map(*[x for k, v in COMMON_WORDS.items()
                               for x in (F.lit(k), F.array(*map(F.lit, v)))])
    known = sorted({w for v in COMMON_WORDS.values() for w in v})
    docs = with_values(
        docs, _language=F.when(F.col("_lang").isin(*COMMON_WORDS), F.col("_lang")).otherwise(OTHER),
        _list=F.coalesce(languages[F.col("_lang")], F.array().cast("array<string>")),
        _common=F.filter("_words", lambda w: w.isin(known)),
        n_words=F.size("_words").cast("long"),
        word_chars=F.char_length(F.array_join("_words", "")).cast("long"))
    n_words, n_chars = (F.greatest(c, F.lit(1)) for c in ("n_words", "word_chars"))
    return with_values(
        docs, _classes=F.array(*[F.col(c) / n_chars for c in ("_upper", "_digits", "_foreign", "n_symbols")]),
        _usual=F.transform("_list", lambda w: (F.size("_common") - F.size(F.array_remove("_common", w))) / n_words))


def _repeated(docs: DataFrame, places: Column, seed: int) -> DataFrame:
    """Set _places to those of ``places`` whose three-word windows have equal hashes under ``seed``.

    Each window is one number: its hash, with the lowest bits replaced by its place.
    Sorted, equal windows are neighbours.
    """
    code = lambda at, i: F.get("_codes", at.cast("int") + i)
    docs = with_values(docs, _windows=F.sort_array(F.transform(
        places, lambda at: F.xxhash64(F.lit(seed), code(at, 0), code(at, 1), code(at, 2))
        .bitwiseAND(F.col("_mask")).bitwiseOR(at.cast("long"))))).drop("_places")
    same = lambda a, b: F.coalesce(a.bitwiseXOR(b).bitwiseAND(F.col("_mask")) == 0, F.lit(False))
    again = F.filter("_windows", lambda w, i: same(w, F.get("_windows", i + 1)) | same(w, F.get("_windows", i - 1)))
    return with_values(docs, _places=F.transform(again, lambda w: w.bitwiseAND(-F.col("_mask") - 1))).drop("_windows")


def _counts(docs: DataFrame) -> DataFrame:
    """Add n_dup_lines and n_repeat_words to documents with shares.

    The hashes of windows leave room for their places, so the longer a text, the shorter
    they are: 44 bits for a million words.  Windows that repeat are therefore compared
    once more by a second, independent hash.
    """
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    docs = with_values(docs, _codes=F.transform("_words", lambda w: F.xxhash64(w)), _lines=lines,
                       _mask=F.expr("-shiftleft(1L, length(bin(n_words)))"))
    starts = F.slice(F.transform("_codes", lambda _, i: i), 1, F.greatest(F.size("_codes") - 2, F.lit(0)))
    docs = _repeated(_repeated(docs, starts, 1), F.col("_places"), 2)
    docs = with_values(docs, _at=F.sort_array("_places"))
    return with_values(
        docs, n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        n_repeat_words=F.aggregate(
            F.transform("_at", lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(
                F.get("_at", i + 1) - x, F.lit(3)))), F.lit(0).cast("long"), lambda a, b: a + b))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, base 2; what the shares lack to 1 is one more class."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    half = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    both = lambda a, b: (half(a, b) + half(b, a)) / 2
    rest = lambda a: F.greatest(1 - total(a), F.lit(0.0))
    return F.sqrt(F.greatest(total(F.zip_with(p, q, both)) + both(rest(p), rest(q)), F.lit(0.0)))


References = dict[str, tuple[list[float], list[float]]]


def language_references(shares: DataFrame, limits: QualityLimits = QualityLimits()) -> References:
    """Mean shares of character classes and of common words, for each language of
    COMMON_WORDS and for all others together, over all documents long enough."""
    rows = (shares.where(F.col("n_words") >= limits.min_compared_words).groupBy("_language")
            .agg(F.array(*[F.avg(F.get("_classes", F.lit(i))) for i in range(4)]).alias("classes"),
                 F.array(*[F.avg(F.get("_usual", F.lit(i))) for i in range(N_COMMON)]).alias("usual")).collect())
    return {r["_language"]: (r["classes"], [x for x in r["usual"] if x is not None]) for r in rows}


def _distances(df: DataFrame, references: References, limits: QualityLimits) -> DataFrame:
    """Add class_distance, word_distance and their sum without the slack for short texts."""
    def reference(k: int) -> Column:
        known = [x for name, v in references.items()
                 for x in (F.lit(name), F.array(*map(F.lit, v[k])).cast("array<double>"))]
        return F.create_map(*known)[F.col("_language")] if known else F.lit(None).cast("array<double>")

    df = with_values(df, _class_reference=reference(0), _word_reference=reference(1))
    compared = F.col("n_words") >= limits.min_compared_words
    df = with_values(
        df, class_distance=F.when(compared, _distance(F.col("_classes"), F.col("_class_reference"))),
        word_distance=F.when(compared & (F.size("_word_reference") > 0),
                             _distance(F.col("_usual"), F.col("_word_reference"))))
    return with_values(df, _beyond=F.col("class_distance") + F.coalesce("word_distance", F.lit(0.0))
                       - limits.slack / F.sqrt("n_words"))


def _median(counts: list[tuple[int, int]]) -> int:
    """Lower median of values given with their counts."""
    counts = sorted(counts)
    total = list(accumulate(n for _, n in counts))
    return counts[bisect_left(total, total[-1] / 2)][0]


def distance_limits(shares: DataFrame, references: References, limits: QualityLimits = QualityLimits()) -> dict[str, float]:
    """The largest distance that is kept in each language, from all documents long enough.

    Medians are read from counts of distances in steps of a thousandth, which are
    few for any number of documents."""
    steps = (_distances(shares, references, limits).where(F.col("_beyond").isNotNull())
             .groupBy("_language", F.round(F.col("_beyond") * 1000).cast("int").alias("step")).count().collect())
    found = {}
    for language in {r["_language"] for r in steps}:
        counts = [(r["step"], r["count"]) for r in steps if r["_language"] == language]
        middle = _median(counts)
        spread = 1.4826 * _median([(abs(step - middle), n) for step, n in counts]) / 1000  # of a normal distribution
        found[language] = middle / 1000 + limits.max_spreads * max(spread, limits.min_spread)
    return found


def _verdicts(df: DataFrame, shares: DataFrame, limits: QualityLimits) -> DataFrame:
    """Judge ``df`` by the references and limits that follow from ``shares``."""
    references = language_references(shares, limits)
    most = [F.lit(x) for pair in distance_limits(shares, references, limits).items() for x in pair]
    far = F.col("_beyond") > F.create_map(*most)[F.col("_language")] if most else F.lit(False)
    df = with_values(
        _distances(df, references, limits), base_failed=(F.col("n_words") < limits.min_words)
        | (F.col("n_repeat_words") > F.col("n_words") * limits.max_repeat_share))
    return with_values(df, kept=~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))


VERDICT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance",
           "word_distance", "base_failed", "kept"]


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Judge each document; one row for each row of ``docs``.

    Returns ``key`` and: n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words in
    three-word windows that occur twice or more), class_distance and word_distance
    (null if too short or without a reference), base_failed (too few words, or too
    many repeated) and kept.  A null text is an empty one and fails for its length.
    """
    shares = _counts(_shares(_named(docs.select(key, text, lang), text, lang))).select(
        "_in0", "_language", "_classes", "_usual", *VERDICT[:5])
    shared_dir(docs.sparkSession)
    shares = shares.checkpoint()  # a few numbers for each document, read twice
    return _verdicts(shares, shares, limits).select(
        F.col("_in0").alias(key), *VERDICT)


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang",
              limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their own columns only."""
    named = _shares(_named(docs, text, lang))
    judged = _verdicts(_counts(named), named, limits)
    return judged.where("kept").select(*[F.col(f"_in{i}").alias(c) for i, c in enumerate(docs.columns)])
