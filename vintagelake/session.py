"""Spark session settings and the shared scratch folder for written state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "vintagelake") -> SparkSession:
    """A session configured the way the operators expect.

    The time zone is UTC because every stored timestamp is a UTC wall-clock
    value; adaptive execution re-plans joins and coalesces partitions at run
    time and splits skewed join partitions (a single series may hold a large
    share of all rows).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate state.

    This is the folder named by ``spark.checkpoint.dir`` (or the one set with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without
    either falls back to a fresh local temporary folder; on a cluster a
    machine-local folder would not be visible to the executors, so that case
    is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="vintagelake-")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job."""
    return f"{shared_folder(spark)}/vintagelake-{purpose}-{uuid.uuid4().hex}"
