"""The review and listing jobs over Structured Streaming sources.

Each job reads one of the project's tables as a file stream, processes every
micro-batch with the same DataFrame operators as the batch jobs, and writes
with exactly-once semantics: either Spark's file sink (whose commit log makes
a restarted batch invisible until it completes) or ``foreachBatch`` writing
each epoch to its own folder with overwrite, so a batch replayed after a
restart replaces its own output instead of adding to it.  Checkpoints live
under the given folder, so a restarted job resumes where it stopped.

``run_*`` functions start the query with an ``availableNow`` trigger (process
what has arrived, then stop) and return the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap import schemas
from tastemap.operators import features as FE
from tastemap.operators import listings as L
from tastemap.operators import scoring as SC
from tastemap.plans.sentiment import score_review_table
from tastemap.sources import pages as P
from tastemap.sources import search as S


#: Enough files to keep a cluster busy, few enough for a batch to be repeated soon after a failure.
FILES_PER_BATCH = 256


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream over one table of the folder, with its declared schema.

    The table is one file, or a folder to which files are added.  The path is given
    as a pattern because Spark takes a plain one for a folder of partitions.
    """
    return (spark.readStream.schema(schemas.TABLES[name])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{data_dir}/{name}.parque[t]"))


def _epochs(spark: SparkSession, path: str) -> list[str]:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted((s.getPath().toString() for s in fs.listStatus(jpath)
                   if s.isDirectory() and s.getPath().getName().startswith("epoch=")
                   and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))),
                  key=lambda p: int(p.rsplit("epoch=", 1)[1]))


def _read_all_epochs(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of all complete epochs, with the number of each in ``epoch``."""
    parts = _epochs(spark, path)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*parts)


def _write_changes(aggregate: DataFrame, path: str, checkpoint: str) -> None:
    """Run a streaming aggregate over what has arrived.  Each epoch's folder gets only the
    groups that changed in it, so what is written grows with the input, not with the state."""
    def batch(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")

    query = (aggregate.writeStream.outputMode("update").foreachBatch(batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------------- review pages

def extract_reviews_stream(pages: DataFrame, out_dir: str) -> "object":
    """Start extracting reviews and quarantining failed pages from a page stream."""
    def batch(df: DataFrame, epoch: int) -> None:
        decoded = P.decode_pages(df).persist()
        P.explode_reviews(decoded).write.mode("overwrite").parquet(f"{out_dir}/reviews/epoch={epoch}")
        (decoded.where(F.col("status") == "failed").select("page_id", "id", "reason")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/epoch={epoch}"))
        decoded.unpersist()

    return (pages.writeStream.foreachBatch(batch)
            .option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(availableNow=True).start())


def run_extract_reviews(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    query = extract_reviews_stream(table_stream(spark, data_dir, "review_pages"), out_dir)
    query.awaitTermination()
    return _read_all_epochs(spark, f"{out_dir}/reviews", schemas.EXTRACTED_REVIEWS).drop("epoch")


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The side output of :func:`run_extract_reviews`: failed pages with reasons."""
    return _read_all_epochs(spark, f"{out_dir}/quarantine", "page_id bigint, id string, reason string").drop("epoch")


# ------------------------------------------------------------------ scoring

SCORED_SCHEMA = ("id string, author string, rating int, clean_text string, labels string, "
                 "scores double, scores_adj double, scores_final double, labels_final string")


def run_score_reviews(spark: SparkSession, data_dir: str, out_dir: str,
                      scorer: SC.ScorerFactory = SC.lexicon_scorer) -> DataFrame:
    """Score stored reviews as they arrive; the file sink's commit log makes
    every input row appear exactly once in the output."""
    scored = score_review_table(table_stream(spark, data_dir, "stored_reviews"), scorer)
    query = (scored.writeStream.format("parquet").option("path", f"{out_dir}/scored")
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(SCORED_SCHEMA).parquet(f"{out_dir}/scored")


# ------------------------------------------------------- business sentiment

def run_business_sentiment(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Keep each business's mean signed sentiment up to date.

    A streaming aggregate whose state lives in the checkpoint, so a restart
    resumes the running sums without counting any row twice.  Each epoch writes
    the businesses with new reviews; the latest row of each business is the answer.
    """
    signed = FE.signed_sentiment(table_stream(spark, data_dir, "scored_reviews"))
    _write_changes(FE.business_sentiment(signed), f"{out_dir}/state", f"{out_dir}/_checkpoint")
    changes = _read_all_epochs(spark, f"{out_dir}/state", "id string, nlp_avg_score double, n_scored bigint, epoch bigint")
    latest = changes.groupBy("id").agg(F.max_by(F.struct("nlp_avg_score", "n_scored"), "epoch").alias("latest"))
    return latest.select("id", "latest.*")


# ---------------------------------------------------------- listing dedup

def run_listing_dedup(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Flatten and deduplicate search responses as they arrive.

    The deduplication is a streaming aggregate over the 21 content columns
    keeping the least provenance; of the listings that each epoch writes, the
    least provenance counts again.  A second query appends each response's
    usability facts, from which the retry list is derived
    (:func:`listing_retry_list`).
    """
    stream = table_stream(spark, data_dir, "search_responses")
    flat = S.flatten_listings(stream)
    _write_changes(L.dedup_listings(flat), f"{out_dir}/listings", f"{out_dir}/_checkpoint_listings")
    facts = S.response_reasons(table_stream(spark, data_dir, "search_responses"))
    q2 = (facts.writeStream.format("parquet").option("path", f"{out_dir}/responses")
          .option("checkpointLocation", f"{out_dir}/_checkpoint_responses")
          .trigger(availableNow=True).start())
    q2.awaitTermination()
    return L.dedup_listings(_read_all_epochs(spark, f"{out_dir}/listings", schemas.LISTING))


def listing_retry_list(spark: SparkSession, out_dir: str) -> DataFrame:
    """Side output of :func:`run_listing_dedup`: the calls to request again."""
    facts = spark.read.parquet(f"{out_dir}/responses")
    latest_good = (facts.where("good").groupBy("zip", "offset")
                   .agg(F.max(F.struct("fetched_at", "request_id")).alias("_latest_good")))
    return (facts.where(~F.col("good")).join(latest_good, ["zip", "offset"], "left")
            .where(F.col("_latest_good").isNull()
                   | (F.struct("fetched_at", "request_id") > F.col("_latest_good")))
            .select("request_id", "zip", "offset", "reason"))
