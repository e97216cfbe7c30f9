"""Session helpers: a sensibly configured session and the shared work folder."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that every job in this library expects.  AQE re-plans joins and
# shuffle sizes at runtime (including broadcasting sides that turn out small
# and splitting skewed join partitions); the session time zone is pinned so
# timestamps mean the same on every executor.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tastemap", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Iterative operators cut their lineage there with ``DataFrame.checkpoint``
    and jobs write their intermediate tables under it.  The folder must be on
    storage every executor can reach.  Where the setting is missing, a folder in
    the warehouse is used, which executors share too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Folder for job outputs: ``tastemap.output.dir``, else under the shared folder."""
    configured = spark.conf.get("tastemap.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/tastemap-output"


def new_run_id() -> str:
    """A unique name for one job run, used for snapshot folders.  Later runs sort last."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def write_output(df: DataFrame, name: str) -> DataFrame:
    """Write a job's result to a new folder of the output folder; returns the written table."""
    path = f"{output_dir(df.sparkSession)}/{name}-{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Iterative jobs cut their lineage this way each round.  Unlike
    ``checkpoint()``, the re-read table carries real file-size statistics, so
    Catalyst's size estimates do not compound from round to round.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{name}-{new_run_id()}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


#: Rows of a table with one row a group that may be sent to every executor.
MAX_GROUPS = 1 << 16


def group_side(groups: DataFrame, name: str = "groups") -> DataFrame:
    """Write a table with one row a group, to be joined with the rows of the groups.

    Up to MAX_GROUPS groups go to every executor, so that a few groups with very many
    rows need no shuffle; more groups are joined by a shuffle.
    """
    table = materialize(groups, name)
    return F.broadcast(table) if table.count() <= MAX_GROUPS else table
