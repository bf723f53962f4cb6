"""Written intermediate tables and document reading shared by the corpus jobs."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.session import new_work_folder


_shared_with: set[str] = set()


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow``, with this package sent to the executors once per
    application, so that they need not have it installed."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shared_with:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shared_with.add(context.applicationId)
    return df.mapInArrow(function, schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then start from committed files: a lost executor costs its
    running tasks, not the steps before.  Spark also knows the exact size of
    a read table, so it broadcasts it in a join only below the session's
    broadcast threshold and shuffles it otherwise.
    """
    path = f"{new_work_folder(df.sparkSession, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_text(df: DataFrame) -> str:
    """The columns of ``df`` as the text of a schema."""
    return ", ".join(f"`{c.name.replace('`', '``')}` {c.dataType.simpleString()}" for c in df.schema)


def sized(df: DataFrame, rows: int = 400_000) -> DataFrame:
    """``df``, a narrow table read from files, marked for broadcast if it has at
    most ``rows`` rows; a larger one is left to a shuffled join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def training_fold(doc_id: str | Column) -> Column:
    """True for rows that models may learn from: four fifths of the documents,
    by a checksum of the id; the rest is held out to measure them."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 != 0


def held_out(doc_id: str) -> Column:
    """True for rows no model learns from (a NULL id counts as held out)."""
    return ~F.coalesce(training_fold(doc_id), F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, value: int, rows: int, seed: int = 7) -> DataFrame:
    """At most ``rows`` training-fold documents labelled ``value``, chosen by a
    seeded hash of the id, as (doc_id, text).

    The bound keeps a model's training set the same size for any corpus.  Of
    ids with several labels only those that agree count.
    """
    agreed = (labels.where(training_fold("doc_id") & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("_low"), F.max(label).alias("_high"))
              .where((F.col("_low") == value) & (F.col("_high") == value)))
    chosen = agreed.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(rows).select("doc_id")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
