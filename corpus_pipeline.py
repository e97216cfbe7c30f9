"""From raw documents to a training mix: filter, deduplicate, decontaminate, mask and mix.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before it kept.  ``run`` writes the result of every stage to the shared
folder and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.columns import join_side
from tastemap.llm.contamination import contaminated_documents
from tastemap.llm.mixing import mixed_documents
from tastemap.llm.near_duplicates import near_duplicate_groups
from tastemap.llm.personal_data import mask_personal_data
from tastemap.llm.quality_rules import keep_good
from tastemap.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    groups = near_duplicate_groups(docs).groupBy(F.col("doc_id").alias("known_id")).agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    known = lambda side: docs["doc_id"].eqNullSafe(side["known_id"])
    found = join_side(groups.where(~F.col("known_id").eqNullSafe(F.col("component_id")) | (F.col("n") > 1)))
    repeated = found.where(F.col("known_id").eqNullSafe(F.col("component_id")))
    return docs.join(found, known(found), "left_anti").unionByName(
        docs.join(repeated, known(repeated), "left_semi").dropDuplicates(["doc_id"]))  # rows that share an id


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = join_side(contaminated_documents(docs, benchmark).where("contaminated")
                      .select(F.col("doc_id").alias("found_id")))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")


def mask_identifiers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target sizes."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_identifiers),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
