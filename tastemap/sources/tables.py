"""Declared-schema readers and writers for the project's tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tastemap import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, paths: str | Iterable[str],
                 schema: T.StructType) -> DataFrame:
    """Read one or more Parquet locations as one table with a declared schema.

    A table that grows by appended snapshots is simply the union of its
    folders; a single multi-path scan keeps it one relation for Catalyst.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(schema).parquet(*list(paths))


#: Stands for an empty field while CSV is read; no text holds it.
_NO_VALUE = "\x00\x00"


def csv_scan(spark: SparkSession, paths: str | Iterable[str],
             schema: T.StructType | None = None,
             columns: list[str] | None = None) -> DataFrame:
    """Read UTF-8 CSV with a header, quoted multi-line fields and doubled quotes.

    Without a schema every column is read as text, as the listing table is
    stored.  A leading unnamed index column (``_c0``) is dropped.  An empty field is
    NULL, a quoted empty field is empty text.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("encoding", "UTF-8")
              .option("nullValue", _NO_VALUE).option("emptyValue", ""))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    df = reader.csv(list(paths))
    if "_c0" in df.columns:
        df = df.drop("_c0")
    return df.select(*columns) if columns else df


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV with a header and no index column, keeping white space as is."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders inside ``path``, by name; none if it doesn't exist."""
    parent = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = parent.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().toString() for s in fs.listStatus(parent) if s.isDirectory()) if fs.exists(parent) else []


def finished_runs(spark: SparkSession, store_dir: str, kind: str) -> list[str]:
    """Folders of the completely written runs of one kind, oldest first."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(f"{store_dir}/{kind}")
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(jvm_path)
                  if s.isDirectory() and s.getPath().getName().startswith("run=")
                  and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
