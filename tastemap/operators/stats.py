"""Reports over scored reviews and feature tables.

Exact quantiles and medians are found in two aggregate passes (a sketch
brackets the position, then only the bracket is examined), never by
collecting a column into one task; the approximate profile uses Spark's
mergeable quantile sketch alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.session import group_side

QUARTILES = [0.25, 0.5, 0.75]


def label_counts(scored: DataFrame, label_col: str = "labels") -> DataFrame:
    """Rows per non-NULL predicted label: labels, n."""
    return (scored.where(F.col(label_col).isNotNull())
            .groupBy(label_col).agg(F.count(F.lit(1)).alias("n")))


def rating_label_crosstab(scored: DataFrame, label_col: str = "labels") -> DataFrame:
    """Reviews by star rating and predicted label, in long form: rating,
    labels, n.  Pairs that never occur have no row."""
    return (scored.where(F.col("rating").isNotNull() & F.col(label_col).isNotNull())
            .groupBy("rating", label_col).agg(F.count(F.lit(1)).alias("n")))


def reviews_with_label(scored: DataFrame, label: str = "LABEL_1",
                       label_col: str = "labels") -> DataFrame:
    """Scored reviews given one label exactly: batch, row_index, id, rating, scores."""
    return (scored.where(F.col(label_col) == F.lit(label))
            .select("batch", "row_index", "id", "rating", "scores"))


def score_range(scored: DataFrame, score_col: str = "scores") -> DataFrame:
    """Min and max confidence, raw and rescaled by (x - 0.5) * 2."""
    s = F.col(score_col)
    return scored.agg(F.min(s).alias("min_score"), F.max(s).alias("max_score")).select(
        "min_score", "max_score",
        ((F.col("min_score") - 0.5) * 2).alias("min_adj"),
        ((F.col("max_score") - 0.5) * 2).alias("max_adj"))


def long_text_audit(scored: DataFrame, limit: int = 512, text_col: str = "clean_text") -> DataFrame:
    """Reviews whose text is longer than ``limit`` characters, with the length."""
    n = F.char_length(F.col(text_col))
    return scored.where(n > limit).select("batch", "row_index", n.cast("int").alias("n_chars"))


def distinct_business_count(scored: DataFrame) -> DataFrame:
    """Number of distinct non-NULL business ids (one row)."""
    return scored.agg(F.count_distinct("id").cast("bigint").alias("n_businesses"))


def score_histogram(scored: DataFrame, bins: int = 30, label_col: str = "labels",
                    score_col: str = "scores") -> DataFrame:
    """Per label, a density histogram of confidence over ``bins`` equal bins
    between that label's own min and max (widened by 0.5 each way when equal).

    Bin b covers [lo, hi); the last bin also takes the maximum.  Every bin is
    listed, empty ones with n = 0.  Bounds are a per-label aggregate joined
    back; a value's bin is computed, then nudged so that it honours exactly
    the lo <= x < hi bounds reported.
    """
    vals = scored.where(F.col(label_col).isNotNull() & F.col(score_col).isNotNull()).select(
        F.col(label_col).alias("labels"), F.col(score_col).alias("x"))
    bounds = (vals.groupBy("labels")
              .agg(F.min("x").alias("mn"), F.max("x").alias("mx"), F.count(F.lit(1)).alias("total"))
              .select("labels", "total",
                      F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo0"),
                      F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi0"))
              .withColumn("w", (F.col("hi0") - F.col("lo0")) / F.lit(bins)))
    bounds = group_side(bounds, "histogram-bounds")

    def lo(b):
        return F.col("lo0") + (b - 1) * F.col("w")

    def hi(b):
        return F.col("lo0") + b * F.col("w")

    raw = F.floor((F.col("x") - F.col("lo0")) / F.col("w")).cast("int") + 1
    placed = (vals.join(bounds, "labels")
              .withColumn("b", F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
              .withColumn("b", F.when((F.col("b") > 1) & (F.col("x") < lo(F.col("b"))), F.col("b") - 1)
                          .otherwise(F.col("b")))
              .withColumn("b", F.when((F.col("b") < bins) & (F.col("x") >= hi(F.col("b"))), F.col("b") + 1)
                          .otherwise(F.col("b"))))
    counts = placed.groupBy("labels", "b").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select("labels", "total", "lo0", "w",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("b"))
    return (grid.join(counts, ["labels", "b"], "left")
            .select("labels", F.col("b").cast("int").alias("bin"),
                    lo(F.col("b")).alias("lo"), hi(F.col("b")).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    (F.coalesce("n", F.lit(0)) / (F.col("total") * F.col("w"))).alias("density")))


def _exact_quantiles(long: DataFrame, group: str, probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Exact linearly interpolated quantiles of ``x`` per group, without a sort
    of the whole column and without gathering a group in one task.

    Pass 1 counts each group and runs a mergeable quantile sketch with rank
    error at most n / ``accuracy``; it brackets each wanted position
    (n - 1) p between two values (groups smaller than ``accuracy`` are not
    bracketed: they are small).  Pass 2 counts the values below the bracket
    and the occurrences of each distinct value inside it (ties collapse to one
    row), and a running sum over those few rows finds the values at the two
    positions around (n - 1) p.
    """
    margin = 2.0 / accuracy
    edges = sorted({v for p in probs for v in (p - margin, p + margin) if 0.0 < v < 1.0})
    where = {v: i for i, v in enumerate(edges)}
    spec = F.array(*[F.struct(F.lit(p).alias("p"),
                              F.lit(where.get(p - margin, -1)).alias("li"),
                              F.lit(where.get(p + margin, -1)).alias("hi_i")) for p in probs])
    sketch_aggs = [F.count(F.lit(1)).alias("n")]
    if edges:
        sketch_aggs.append(F.percentile_approx("x", F.array(*[F.lit(e) for e in edges]),
                                               accuracy).alias("_e"))
    sketch = long.groupBy(group).agg(*sketch_aggs)
    if not edges:
        sketch = sketch.withColumn("_e", F.array().cast("array<double>"))
    small = F.col("n") < accuracy
    brackets = (sketch.select(group, "n", "_e", F.explode(spec).alias("s"))
                .select(group, "n", F.col("s.p").alias("p"),
                        F.when(small | (F.col("s.li") < 0), F.lit(None))
                        .otherwise(F.get(F.col("_e"), F.col("s.li"))).alias("lo"),
                        F.when(small | (F.col("s.hi_i") < 0), F.lit(None))
                        .otherwise(F.get(F.col("_e"), F.col("s.hi_i"))).alias("hi")))
    brackets = group_side(brackets, "quantile-brackets")
    joined = long.join(brackets, group)
    inside = ((F.col("lo").isNull() | (F.col("x") >= F.col("lo")))
              & (F.col("hi").isNull() | (F.col("x") <= F.col("hi"))))
    below = joined.groupBy(group, "p").agg(
        F.count_if(F.col("lo").isNotNull() & (F.col("x") < F.col("lo"))).alias("below"))
    counts = joined.where(inside).groupBy(group, "p", "x").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(group, "p").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    runs = (counts.withColumn("end", F.sum("c").over(w))
            .withColumn("start", F.col("end") - F.col("c")))
    targets = (brackets.join(below, [group, "p"])
               .withColumn("pos", (F.col("n") - 1) * F.col("p"))
               .withColumn("k_lo", F.floor("pos") - F.col("below"))
               .withColumn("k_hi", F.ceil("pos") - F.col("below")))
    hit = targets.join(runs, [group, "p"]).where(
        ((F.col("k_lo") >= F.col("start")) & (F.col("k_lo") < F.col("end")))
        | ((F.col("k_hi") >= F.col("start")) & (F.col("k_hi") < F.col("end"))))
    picked = hit.groupBy(group, "p", "pos").agg(
        F.max(F.when((F.col("k_lo") >= F.col("start")) & (F.col("k_lo") < F.col("end")), F.col("x"))).alias("x_lo"),
        F.max(F.when((F.col("k_hi") >= F.col("start")) & (F.col("k_hi") < F.col("end")), F.col("x"))).alias("x_hi"))
    frac = F.col("pos") - F.floor("pos")
    return picked.select(group, "p", (F.col("x_lo") + (F.col("x_hi") - F.col("x_lo")) * frac).alias("q"))


def _long(features: DataFrame, cols: list[str]) -> DataFrame:
    """(column, x) pairs from one scan of the feature table."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"))
                                for c in cols]))
    return features.select(pairs.alias("_p")).select("_p.column", "_p.x").where(F.col("x").isNotNull())


def table_profile(features: DataFrame, cols: list[str], exact: bool = True,
                  accuracy: int = 10000) -> DataFrame:
    """Per column: n, mean, sample std (NULL when n < 2), min, quartiles, max.
    A column without values has n = 0 and NULL for the rest.

    ``exact`` interpolates quartiles from a distributed sort; otherwise a
    mergeable sketch with rank error about 1 / ``accuracy`` of n is used.
    """
    long = _long(features, cols)
    moments = long.groupBy("column").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    if exact:
        q = _exact_quantiles(long, "column", QUARTILES)
        qs = q.groupBy("column").pivot("p", QUARTILES).agg(F.first("q"))
        qs = qs.select("column", *[F.col(f"`{p}`").alias(f"q{int(p * 100)}") for p in QUARTILES])
    else:
        qs = long.groupBy("column").agg(
            F.percentile_approx("x", F.array(*[F.lit(p) for p in QUARTILES]), accuracy).alias("qa"))
        qs = qs.select("column", *[F.col("qa")[i].alias(f"q{int(p * 100)}")
                                   for i, p in enumerate(QUARTILES)])
    names = features.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(moments, "column", "left").join(qs, "column", "left").select(
        "column", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "std", "min", "q25", "q50", "q75", "max")


def score_stats_by_label(signed: DataFrame) -> DataFrame:
    """Mean, exact median, min and max of scores_final per labels_final."""
    vals = (signed.where(F.col("labels_final").isNotNull() & F.col("scores_final").isNotNull())
            .select("labels_final", F.col("scores_final").alias("x")))
    base = vals.groupBy("labels_final").agg(F.avg("x").alias("mean"), F.min("x").alias("min"),
                                             F.max("x").alias("max"))
    med = _exact_quantiles(vals, "labels_final", [0.5]).select("labels_final", F.col("q").alias("median"))
    return base.join(med, "labels_final", "left").select("labels_final", "mean", "median", "min", "max")


def stage_row_counts(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row and column counts of each named stage, as one table."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
             .select(F.lit(name).alias("stage"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
             for name, df in stages]
    return reduce(DataFrame.unionByName, parts)


def sample_exact(df: DataFrame, key: list[str], n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) rows without replacement.

    Rows are ordered by a seeded hash of their key and the first ``n`` kept:
    a top-n (each partition keeps at most n rows), independent of
    partitioning.  Rows with equal keys are interchangeable copies.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return (df.withColumn("_h", h)
            .orderBy(F.col("_h"), *[F.col(k).asc_nulls_first() for k in key])
            .limit(n).drop("_h"))
