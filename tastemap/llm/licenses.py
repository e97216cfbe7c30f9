"""License scans by diagonal voting.

All pairs of neighbouring words of the documents are joined to the same pairs in
the license templates.  A hit votes for its diagonal, the difference of the two
positions: a copied passage gives many votes on one diagonal, and an inserted or
missing word moves the rest to a neighbouring one.  Neighbouring diagonals are
merged, and the span they cover is verified against the template's length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.llm.columns import ascii_lower, with_values, words


#: Between words of letters and digits in any case (Java pattern).
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words that announce a license.  An exact template allows no other word between."""

    label: str
    text: str
    exact: bool = False


#: Short names count wherever they stand; longer passages are the usual notices.
TEMPLATES = (
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
                    "software and associated documentation files to deal in the software without restriction"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy "
                       "of the license at"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of "
                    "the gnu general public license as published by the free software foundation"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
                    "permitted provided that the following conditions are met"),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa"),
    Template("cc-by", "licensed under a creative commons attribution"),
    Template("mpl", "subject to the terms of the mozilla public license"),
)
#: Diagonals this close to each other are merged.
MAX_SHIFT = 2
#: Share of a template's word pairs that a passage must have.
MIN_COVER = 0.8


def _template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    rows = [(i, t.label, t.exact, len(w) - 1, at, *pair) for i, t in enumerate(templates)
            for w in [t.text.split()] for at, pair in enumerate(zip(w, w[1:]))]
    return (spark.createDataFrame(rows, "template int, label string, exact boolean, n_pairs int, template_at int, "
                                        "left string, right string")
            .select("*", F.xxhash64("left", "right").alias("pair")).drop("left", "right"))


def license_passages(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Passages of a document that vote for a template.

    ``docs`` has doc_id and text.  Words are runs of letters and digits, A-Z in
    lower case.  Returns doc_id, n_words, label, exact, start (first word of the
    passage, from 0) and cover: the share of the template's word pairs found, 1.0
    in exact templates.  Passages below MIN_COVER, and documents without any, have
    a null label, so every document has a row.  Null texts are empty.  Rows that
    share a doc_id count as one document.
    """
    df = with_values(docs.select("doc_id", "text"), tokens=words(F.col("text"), BETWEEN))
    df = df.select("doc_id", F.size("tokens").cast("long").alias("n_words"), "tokens",
                   F.posexplode_outer("tokens").alias("at", "word"))
    wanted = sorted({w for t in templates for w in t.text.split()})
    first = F.coalesce("at", F.lit(0)) == 0  # stands for the document, whether it hits or not
    pair = F.xxhash64(ascii_lower(F.col("word")), ascii_lower(F.get("tokens", F.col("at") + 1)))
    hits = (df.where(first | F.lower("word").isin(wanted))
            .select("doc_id", "n_words", "at", pair.alias("pair"), first.alias("first"))
            .join(F.broadcast(_template_pairs(docs.sparkSession, templates)), "pair", "left")
            .where(F.col("first") | F.col("template").isNotNull())
            .withColumn("diagonal", F.col("at") - F.col("template_at")))
    # All steps below keep a document together, so its few hits travel once.
    votes = (hits.repartition("doc_id").groupBy("doc_id", "template", "diagonal")
             .agg(F.max("n_words").alias("n_words"), F.first("label").alias("label"),
                  F.first("exact").alias("exact"), F.first("n_pairs").alias("n_pairs"),
                  F.collect_set("template_at").alias("found")))
    strong = F.when(F.col("exact"), F.size("found") == F.col("n_pairs")).otherwise(F.size("found") > 1)
    near = Window.partitionBy("doc_id", "template", "strong").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(near) > MAX_SHIFT)
    passages = (votes.withColumn("strong", strong)
                .withColumn("passage", F.when(apart, 1).otherwise(0))
                .withColumn("passage", F.sum("passage").over(near.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("doc_id", "template", "strong", "passage")
                .agg(F.max("n_words").alias("n_words"), F.first("label").alias("label"),
                     F.first("exact").alias("exact"), F.min("diagonal").alias("start"),
                     (F.size(F.array_distinct(F.flatten(F.collect_list("found"))))
                      / F.first("n_pairs")).alias("cover")))
    good = F.col("strong") & (F.col("cover") >= MIN_COVER)
    return passages.select("doc_id", "n_words", F.when(good, F.col("label")).alias("label"), "exact",
                           F.greatest("start", F.lit(0)).cast("long").alias("start"), "cover")


def license_labels(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """The licenses that each document names or quotes, one row per doc_id.

    Returns n_words, n_exact (places of exact templates), first_word and last_word
    (smallest and largest start of such a place, else null), exact_labels and
    labels (distinct, sorted) and score (the best cover of any template, else 0).
    """
    found, exact = F.col("label").isNotNull(), F.col("label").isNotNull() & F.col("exact")
    return (license_passages(docs, templates).groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"), F.count_if(exact).alias("n_exact"),
                 F.min(F.when(exact, F.col("start"))).alias("first_word"),
                 F.max(F.when(exact, F.col("start"))).alias("last_word"),
                 F.array_sort(F.collect_set(F.when(exact, F.col("label")))).alias("exact_labels"),
                 F.array_sort(F.collect_set("label")).alias("labels"),
                 F.coalesce(F.max(F.when(found, F.col("cover"))), F.lit(0.0)).alias("score")))
