import math

from pyspark.sql import functions as F

from tastemap.functions.prices import level_to_price, price_to_level
from tastemap.functions.sentiment import with_signed_sentiment


def test_signed_sentiment(spark):
    df = spark.createDataFrame([("LABEL_1", 0.75), ("LABEL_0", 0.5), ("LABEL_0", 1.0), ("other", 0.9),
                                (None, 0.8), ("LABEL_1", None)], "labels string, scores double")
    rows = with_signed_sentiment(df).collect()
    assert rows[0].scores_final == 0.5 and rows[0].labels_final == "Positive"
    assert rows[1].scores_final == 0.0 and math.copysign(1, rows[1].scores_final) == 1
    assert rows[2].scores_final == -1.0 and rows[2].labels_final == "Negative"
    assert rows[3].labels_final == "Negative"
    assert rows[4].scores_final is None and rows[4].labels_final is None
    assert rows[5].scores_adj is None


def test_price_levels_and_bands(spark):
    df = spark.createDataFrame([("$",), ("$$$$",), ("$$$$$",), ("",), (None,)], "p string")
    assert [r[0] for r in df.select(price_to_level(F.col("p"))).collect()] == [1, 4, None, None, None]
    lv = spark.createDataFrame([(1.49,), (1.5,), (2.5,), (3.5,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in lv.select(level_to_price(F.col("x"))).collect()] == ["$", "$$", "$$$", "$$$$", None, None]
