"""Reproducible shuffling of rows into shards by a Feistel permutation.

Rows are numbered from 0 in an order that depends on their content alone.  A
keyed permutation of these numbers then names each row's shard and its place
there.  Both can be computed for any row number alone, and the same rows and
seed always give the same shuffle, however they were partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagelake.llm.tables import stored

ROUNDS = 6
BUCKETS = 4096


class Permutation:
    """A keyed permutation of the numbers 0 to rows - 1, as SQL text.

    A Feistel network shuffles the cells of a grid with less than one row of
    cells to spare: a cell's row and column take turns in being shifted by a
    hash of the other, which can be undone, so no two cells meet.  A number
    that lands on a spare cell is permuted again until it does not.
    """

    def __init__(self, spark: SparkSession, rows: int, seed: int):
        self.rows, self.seed = max(rows, 1), seed
        self.height = math.isqrt(self.rows - 1) + 1
        self.width = -(-self.rows // self.height)
        self.walks = self._longest_walk(spark)

    def once(self, number: str) -> str:
        """One pass of ``number`` through the network."""
        h, w, seed = f"{self.height}L", f"{self.width}L", f"{self.seed}L"
        turn = (f"if(k % 2 = 0, named_struct('l', (s.l + pmod(xxhash64(s.r, k, {seed}), {h})) % {h}, 'r', s.r), "
                f"named_struct('l', s.l, 'r', (s.r + pmod(xxhash64(s.l, k, {seed}), {w})) % {w}))")
        return (f"aggregate(sequence(1, {ROUNDS}), named_struct('l', {number} div {w}, 'r', {number} % {w}), "
                f"(s, k) -> {turn}, s -> s.l * {w} + s.r)")

    def _walk(self, number: str, steps: int) -> str:
        """``number`` permuted until it is below ``rows``, ``steps`` times at most."""
        return f"aggregate(sequence(1, {steps}), {number}, (p, _) -> if(p < {self.rows}L, p, {self.once('p')}))"

    def _longest_walk(self, spark: SparkSession) -> int:
        """How often a number has to be permuted at most, found by following
        the spare cells.  There are about as many as the square root of
        ``rows`` at most, and a number visits none of them twice."""
        steps, cells = 2, self.height * self.width
        spare = spark.range(self.rows, cells)
        while steps <= cells - self.rows and not spare.where(F.expr(f"{self._walk('id', steps)} >= {self.rows}L")).isEmpty():
            steps *= 2
        return steps

    def of(self, number: str) -> str:
        """The place of ``number`` in the shuffle."""
        return self._walk(f"({self.once(number)})", self.walks)


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (its place there,
    from 0 without gaps).  Shards differ by one row at most.

    All columns together are a row's identity, so pass a key and what is
    needed of the content rather than long texts; columns must be comparable
    (no maps).  Equal rows are counted first and spread like any others.  NULLs
    are values like any other; existing columns shard and slot are replaced; an
    empty table gives no rows.
    """
    rows = rows.drop("shard", "slot")
    spark, names = rows.sparkSession, rows.columns
    counted = stored(rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
                     .withColumn("_order", F.xxhash64(*names, F.lit(seed))), "numbered-rows")
    bucket = F.pmod("_order", F.lit(BUCKETS)).alias("_bucket")
    sizes = counted.groupBy(bucket).agg(F.sum("_copies").alias("_size"))
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))  # BUCKETS rows
    within = Window.partitionBy("_bucket").orderBy("_order", *names).rowsBetween(Window.unboundedPreceding, -1)
    numbered = (counted.withColumn("_bucket", bucket).withColumn("_before", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
                .join(F.broadcast(offsets), "_bucket")
                .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)))
                .withColumn("_number", F.col("_offset") + F.col("_before") + F.col("_copy")))
    place = numbered.withColumn("_place", F.expr(Permutation(spark, total, seed).of("_number")))
    return place.select(*names, (F.col("_place") % shards).cast("int").alias("shard"), F.expr(f"_place div {shards}").alias("slot"))
