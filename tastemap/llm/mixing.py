"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source is wanted the same fractional number of times.  The
whole part is taken as it is; the fractions are rounded so that their sum stays:
two documents meet, one hands its fraction to the other at random until one of
them is integral, and the other goes on to the next.  Blocks of documents do this
at the same time, and what is left over in each meets in the next level of a tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.columns import join_side, words
from tastemap.session import shared_dir

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source, and no document, is taken more often than this.
MAX_REPEAT = 3.0
#: Documents that meet in one block.
BLOCK = 512


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   max_repeat: float = MAX_REPEAT) -> dict[str | None, float]:
    """Share the sum of all sizes by weight, at most ``max_repeat`` times its size for
    each source; what is above goes to the others by weight, until none is above."""
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    targets, left, open_ = {}, float(sum(sizes.values())), set(ordered)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > max_repeat * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: max_repeat * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def _draw(level: int) -> Column:
    """A repeatable random number from 0 to 1 for each unit."""
    return F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.lit(1 << 52)) / float(1 << 52)


def _meet(acc: Column, unit: Column) -> Column:
    """One step: ``acc`` holds the unit left over so far and the winners."""
    total, p = acc["p"] + unit["p"], unit["p"]
    hand_over = unit["draw"] * total < p  # below 1: one gets all, the other nothing
    wins = unit["draw"] * (2 - total) < 1 - p  # else one is taken, the other keeps the rest
    return F.when(total < 1, F.struct(
        total.alias("p"), F.when(hand_over, unit["at"]).otherwise(acc["at"]).alias("at"), acc["won"].alias("won"))
    ).otherwise(F.struct(
        (total - 1).alias("p"), F.when(wins, unit["at"]).otherwise(acc["at"]).alias("at"),
        F.array_append(acc["won"], F.when(wins, acc["at"]).otherwise(unit["at"])).alias("won")))


def _round(units: DataFrame, level: int) -> DataFrame:
    """Let the units of each block meet, largest first.  ``extra`` becomes 0 or 1, and
    stays null for the one left over, whose ``p`` is what remains."""
    kept = [c for c in units.columns if c not in ("p", "extra", "block")]
    row = F.struct((-F.col("size")).alias("order"), _draw(level).alias("draw"), "p", *kept)
    blocks = units.groupBy("source_no", "block").agg(F.sort_array(F.collect_list(row)).alias("units"))
    met = F.aggregate(
        F.transform("units", lambda u, i: F.struct(u["p"].alias("p"), u["draw"].alias("draw"), i.alias("at"))),
        F.struct(F.lit(0.0).alias("p"), F.lit(-1).alias("at"), F.array().cast("array<int>").alias("won")), _meet)
    rows = blocks.withColumn("met", F.explode(F.array(met))).select("met", F.posexplode("units").alias("at", "unit"))
    left = F.col("at") == F.col("met.at")
    return rows.select(*[F.col(f"unit.{c}").alias(c) for c in kept], F.when(left, F.col("met.p")).alias("p"),
                       F.when(~left, F.array_contains("met.won", F.col("at")).cast("int")).alias("extra"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeat: float = MAX_REPEAT) -> DataFrame:
    """How often to take each document so that sources reach their target sizes.

    ``docs`` has doc_id, source and text; sizes count words between white space, a
    null text has none.  Null is a source of its own.  Returns, for each row:
    doc_id, size, source_size, target (both of its source) and copies.  The same
    input gives the same mix.  The driver holds one size and target for each source.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")).checkpoint()
    sources = {r["source"]: r for r in sized.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({s: r["size"] for s, r in sources.items()}, weights, max_repeat)
    rates = spark.createDataFrame(
        [(i, s, sources[s]["size"], float(t), t / max(sources[s]["size"], 1), -(-sources[s]["n"] // BLOCK))
         for i, (s, t) in enumerate(targets.items())],
        "source_no int, of_source string, source_size long, target double, rate double, blocks long")
    units = (sized.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
             .withColumn("whole", F.floor("rate").cast("int")).withColumn("p", F.col("rate") - F.col("whole"))
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
             .drop("source", "of_source", "rate"))
    done, level, left = [], 0, len(sized.take(1))
    while left:
        met = _round(units, level).checkpoint()
        done.append(met.where(F.col("extra").isNotNull()))
        units = met.where(F.col("extra").isNull())
        most = units.groupBy("source_no").count().agg(F.max("count")).first()[0]
        if most is None:  # every fraction was rounded on the way
            break
        if most == 1:  # one for each source: chance decides
            done.append(units.withColumn("extra", (_draw(-1) < F.col("p")).cast("int")))
            break
        level += 1
        units = units.withColumn("blocks", F.ceil(F.col("blocks") / BLOCK)).withColumn(
            "block", F.pmod(F.xxhash64("doc_id", F.lit(level)), "blocks"))
    if not done:
        done = [units.withColumn("extra", F.lit(0))]
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select("doc_id", "size", "source_size", "target",
                         (F.col("whole") + F.col("extra")).cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                    max_repeat: float = MAX_REPEAT) -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` takes it.  Rows that
    share a doc_id are taken equally often."""
    copies = join_side(mix_sources(docs, weights, max_repeat).groupBy(F.col("doc_id").alias("_taken"))
                       .agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0"))
    named = docs.toDF(*[f"_in{i}" for i in range(len(docs.columns))])  # so that no column can clash
    taken = named.join(copies, F.col(f"_in{docs.columns.index('doc_id')}").eqNullSafe(F.col("_taken")))
    return (taken.withColumn("_copies", F.explode(F.array_repeat(F.lit(1), F.col("_copies"))))
            .select(*[F.col(f"_in{i}").alias(c) for i, c in enumerate(docs.columns)]))
