"""Scored reviews saved as numbered CSV files, read back as one typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.functions.numbers import text_to_double, text_to_whole_int
from tastemap.session import group_side
from tastemap.sources.tables import csv_scan


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """file and names: the column names of every file, in the file's own order."""
    first = F.min_by("value", "row")
    line = F.regexp_replace(first, "^\\ufeff|\\r$", "")
    return (spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("start"),
                                         F.monotonically_increasing_id().alias("row"))
            .where(F.col("start") == 0).groupBy("file").agg(line.alias("line"))
            .select("file", F.transform(F.split("line", ","), lambda c: F.replace(F.trim(c), F.lit('"'), F.lit("")))
                    .alias("names")))


def read_scored_batches(spark: SparkSession, path: str) -> DataFrame:
    """All files of the folder ``path`` as one table of scored reviews.

    Each file has a header; its unnamed column is ``row_index``.  Columns are matched
    by name, so files may order them differently; a column that a file lacks is NULL.
    The last number in a file's name is its batch.  Empty text is read as NULL.
    """
    headers = group_side(_headers(spark, path), "csv-headers")
    width = headers.agg(F.max(F.size("names"))).collect()[0][0] or 1
    by_place = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    rows = csv_scan(spark, path, by_place).select(
        F.array(*by_place.fieldNames()).alias("fields"), F.col("_metadata.file_path").alias("file"))

    def field(name: str) -> Column:
        value = F.get("fields", F.array_position("names", name).cast("int") - 1)
        return F.when(value != "", value)

    file_name = F.url_decode(F.element_at(F.split("file", "/"), -1))
    return rows.join(headers, "file").select(
        F.regexp_extract(file_name, r"(\d+)\D*$", 1).try_cast("int").alias("batch"),
        field("").try_cast("bigint").alias("row_index"), field("id").alias("id"), field("author").alias("author"),
        text_to_whole_int(field("rating")).alias("rating"), field("clean_text").alias("clean_text"),
        field("labels").alias("labels"), text_to_double(field("scores")).alias("scores"))
