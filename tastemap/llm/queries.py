"""Corpus jobs over the tables of a folder, each with its production settings.

Every function takes ``(spark, data_dir)`` and returns one row per document or
page.  Long results (texts, lists of ids) are given as SHA-256 digests, so that
two runs can be compared.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.contamination import contaminated_documents
from tastemap.llm.licenses import license_labels
from tastemap.llm.mixing import mix_sources
from tastemap.llm.near_duplicates import near_duplicate_groups
from tastemap.llm.periodic_runs import collapse_runs
from tastemap.llm.personal_data import KINDS, find_personal_data
from tastemap.llm.pieces import decode_pieces, encode_pieces, load_pieces
from tastemap.llm.quality_classifier import score_quality, train_quality
from tastemap.llm.quality_rules import judge_quality
from tastemap.llm.substrings import remove_repeated_spans
from tastemap.llm.toxicity import labelled_sample, score_toxicity, train_toxicity
from tastemap.llm.url_reputation import host_and_path, judge_urls, junk_page
from tastemap.llm.vector_codes import compress_vectors
from tastemap.session import group_side, materialize


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 20-word spans that stand earlier in the corpus."""
    return (remove_repeated_spans(_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in how many of them."""
    found = contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts on words and lines of every document, and whether it is kept."""
    return judge_quality(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    found = license_labels(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", F.col("n_exact").alias("n_base"), "first_word", "last_word",
                        F.array_join("exact_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that every document is good text, learnt without labels."""
    docs = _table(spark, data_dir, "documents")
    return score_quality(docs, train_quality(docs))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(places("plain"), 256).alias("base_sha256"), places("spans").alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url; junk pages count against their host."""
    pages = _table(spark, data_dir, "pages")
    outcomes = pages.select(host_and_path(F.col("url"))[0].alias("host"), junk_page(F.col("html")).alias("bad"))
    return judge_urls(pages, outcomes)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that every document is toxic.  A third of the ids is held out of training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(labelled_sample(docs, labels.where(~held_out)))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def piece_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Subword ids of every document and the text they decode to.

    ``model_file`` is a sentencepiece byte-pair model, by default piece_bpe_32k.model in the
    folder that TOKENIZER_DIR names.
    """
    model = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = decode_pieces(encode_pieces(_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("piece_ids", " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for every embedding and what the coding costs, also summed by label."""
    codes, codebooks = compress_vectors(_table(spark, data_dir, "embeddings"))
    codes = materialize(codes, "vector-codes")
    by_label = group_side(codes.groupBy(F.col("label").alias("known")).agg(F.sum("error").alias("label_error")))
    entries = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("known"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(entries).alias("codebooks_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, the one with the most periods in front.

    Equal numbers of periods go to the earlier start, then to the shorter period.
    """
    found = collapse_runs(docs)
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    rated = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"),
                                                   (-r["period"]).alias("period"), r["length"].alias("length")))
    top = F.array_max(rated)
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), "top.length",
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
