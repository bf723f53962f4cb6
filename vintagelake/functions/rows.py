"""Row selection helpers: the latest row per group, positions in a global
order and the previous row in that order.

The latest row per group is an aggregate (``max`` of a struct whose first
field is the ordering), not a window, so Spark combines partial maxima on the
map side before the shuffle.  That keeps a hot group, such as one series
holding a large share of the rows, from landing whole in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     columns: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of ``columns`` from the row that is
    largest by ``order`` (compared field by field, NULL lowest)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c) for c in columns])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns]))


#: About the rows of a partition whose task keeps them all, in hash maps and sorts.
ROWS_PER_TASK = 500_000


def spread_by_key(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Distribute ``df``, of at most ``rows`` rows, by ``keys``.

    A large table gets as many partitions as it takes to keep each at about
    ``ROWS_PER_TASK`` rows.  Sizes in bytes, which Spark goes by, say little
    here: repetitive rows are compressed many times over.

    There are never more partitions than a task can write to directly
    (``spark.shuffle.sort.bypassMergeThreshold``).  Beyond that, a task that
    reads a file keeps all of its rows in memory to sort them by partition,
    and a compressed file holds many more rows than a partition.
    """
    context = df.sparkSession.sparkContext
    direct = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    partitions = min(math.ceil(rows / ROWS_PER_TASK), direct)
    return df.repartition(partitions, *keys) if partitions > context.defaultParallelism else df.repartition(*keys)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        from vintagelake.session import shared_folder
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows 1 to n in the total order ``order`` (which must break
    every tie), without moving all rows into one task.

    Rows are range-partitioned on the order, so each partition holds one
    contiguous, evenly sized slice of it.  The assignment is checkpointed to
    the shared checkpoint folder, so the numbering within each partition and
    the partition sizes are read from the same rows even if tasks rerun.
    Each row's position is its rank inside its partition plus the sizes of
    the partitions before it, taken from a summary with one row per
    partition.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(partitions, *order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
               .select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")))
    numbered = ranged.withColumn("_rank", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_rank")).cast("bigint"))
            .drop("_part", "_offset", "_rank"))


def with_previous(df: DataFrame, order: Sequence[Column], values: Sequence[str],
                  prefix: str = "previous_") -> DataFrame:
    """Add the ``values`` of the row just before each row in the total order
    ``order`` (NULL for the first row): positions from
    :func:`global_positions`, then an equi-join of each position with the one
    before it."""
    numbered = global_positions(df, order, "_pos")
    prior = numbered.select((F.col("_pos") + 1).alias("_pos"), *[F.col(v).alias(f"{prefix}{v}") for v in values])
    return numbered.join(prior, "_pos", "left").drop("_pos")
