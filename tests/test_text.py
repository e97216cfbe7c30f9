from pyspark.sql import functions as F

from tastemap.functions.text import clean_text, stop_words


def _clean(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(clean_text(F.col("t"))).collect()]


def test_example_sentence(spark):
    assert _clean(spark, ["We didn&apos;t like the 2 tacos"]) == ["not like tacos"]


def test_deletions_before_lowercasing(spark):
    out = _clean(spark, ["Happy Hour was fun", "happy hour deals", "unhappy hours here"])
    assert out == ["happy hour fun", "deals", "uns"]


def test_contractions_and_apostrophes(spark):
    out = _clean(spark, ["I can't go, WON'T stay", "They wouldn’t say", "I'd eat &quot;here&quot; &amp; there"])
    assert out == ["not go not stay", "would not say", "would eat"]


def test_null_and_unicode(spark):
    out = _clean(spark, [None, "Café Ñandú was great on Monday morning"])
    assert out == [None, "café ñandú great"]


def test_stop_list_keeps_negations():
    words = stop_words()
    assert len(words) == 159
    assert "no" not in words and "not" not in words and "nor" not in words
    assert {"d", "ll", "m", "o", "re", "ve", "monday", "twelve", "minutes"} <= set(words)
