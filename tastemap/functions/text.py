"""Review text cleaning as built-in column expressions.

The cleaner runs, in order: entity replacement, digit removal, removal of the
exact phrase ``happy hour``, expansion of n't and 'd contractions,
tokenisation into runs of Unicode letters, digits and underscore,
lower-casing, and stop-word removal that keeps negations.  Deletions come
before lower-casing and leave no space, so ``Happy Hour`` survives and
``unhappy hours`` becomes ``uns``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The classic English stop-word list, "i" to "now", in its usual order, with
# the negations "no", "nor" and "not" taken out so that sentiment survives.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just",
    "don", "should", "now",
]
# Fragments left by splitting contractions on the apostrophe.
CONTRACTION_FRAGMENTS = ["d", "ll", "m", "o", "re", "ve"]
# Words about visit times that carry no sentiment in restaurant reviews.
VISIT_TIME_WORDS = [
    "came", "come", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday",
    "sunday", "morning", "afternoon", "night", "am", "pm", "one", "two", "three", "four",
    "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve", "min", "mins",
    "minute", "minutes",
]


def stop_words() -> list[str]:
    """The effective stop list, without repeats, in first-seen order."""
    seen: dict[str, None] = {}
    for w in ENGLISH_STOP_WORDS + CONTRACTION_FRAGMENTS + VISIT_TIME_WORDS:
        seen.setdefault(w, None)
    return list(seen)


# HTML entities the review site leaves in descriptions, with their
# replacements, applied in this order.  No other entity is handled.
ENTITY_REPLACEMENTS = [("&apos;", "'"), ("&quot;", ""), ("&amp;", "")]
REMOVED_PHRASE = "happy hour"

_WORD = r"[\p{L}\p{N}_]"
_APOS = "['’]"


def strip_entities(text: Column) -> Column:
    for entity, replacement in ENTITY_REPLACEMENTS:
        text = F.replace(text, F.lit(entity), F.lit(replacement))
    return text


def strip_digits_and_phrase(text: Column, phrase: str = REMOVED_PHRASE) -> Column:
    text = F.regexp_replace(text, "[0-9]", "")
    return F.replace(text, F.lit(phrase), F.lit(""))


def expand_contractions(text: Column) -> Column:
    """n't becomes `` not`` (can't and won't become ``can not``, ``will not``)
    and 'd becomes `` would``, for straight and curly apostrophes, any case."""
    start, end = f"(?<!{_WORD})", f"(?!{_WORD})"
    text = F.regexp_replace(text, f"(?i){start}won{_APOS}t{end}", "will not")
    text = F.regexp_replace(text, f"(?i){start}can{_APOS}t{end}", "can not")
    text = F.regexp_replace(text, f"(?i)(?<={_WORD})n{_APOS}t{end}", " not")
    return F.regexp_replace(text, f"(?i)(?<={_WORD}){_APOS}d{end}", " would")


def tokenize_lower(text: Column) -> Column:
    """Maximal runs of Unicode letters, digits and underscore, lower-cased."""
    tokens = F.regexp_extract_all(text, F.lit(f"({_WORD}+)"), 1)
    return F.transform(tokens, lambda t: F.lower(t))


def remove_stop_words(tokens: Column, words: list[str] | None = None) -> Column:
    """Drops stop words, keeping order and repeats of the rest."""
    stop = F.array(*[F.lit(w) for w in (words or stop_words())])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def clean_text(text: Column) -> Column:
    """The whole cleaner; NULL text, or text with no words left, gives NULL."""
    t = expand_contractions(strip_digits_and_phrase(strip_entities(text)))
    words = remove_stop_words(tokenize_lower(t))
    return F.when(F.size(words) > 0, F.array_join(words, " "))
