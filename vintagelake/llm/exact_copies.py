"""Exact copies among documents, found by sorting their content.

Spark samples splitters, deals the documents to ranges of their content and
sorts each range, spilling to disk as needed.  Equal texts are then neighbours,
and each text is compared in full with the one before it.  The first row of a
run of equal texts is the one that stays.

The order is the beginning of the text, a hash of all of it and then the id, so
the sampled splitters are short, and a text that very many documents share
spreads over several ranges.  Where a range ends, its last text is compared
with the first of the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.llm.tables import map_batches, stored

START_CHARS = 32  # of a text, in the order by content
_RUNS = "doc_id long, text_sha256 string, part int, run long, keep_id long, size long, first boolean, first_text string, last_text string"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours in a sorted range.

    Ids and digests of a run are held until it ends, its text only as long as
    the next one needs it.  The first and the last row of the range also carry
    their text."""
    part = TaskContext.get().partitionId()
    held, count, before, opening = [], 0, None, None

    def finished(rows: pa.Table, number: int, opening: str | None, closing: str | None) -> list[pa.RecordBatch]:
        starts = np.flatnonzero(rows.column("starts").to_numpy())
        size = np.diff(np.append(starts, rows.num_rows))
        run = np.repeat(np.arange(len(starts)), size)
        texts = [pa.array([opening] + [None] * (rows.num_rows - 1), pa.string()), pa.array([None] * (rows.num_rows - 1) + [closing], pa.string())]
        keep = rows.column("doc_id").take(pa.array(starts[run]))
        return pa.table([rows.column("doc_id"), rows.column("text_sha256"), pa.array(np.full(len(run), part, np.int32)), pa.array((part << 40) + number + run), keep,
                         pa.array(size[run]), rows.column("starts"), *texts],
                        names=["doc_id", "text_sha256", "part", "run", "keep_id", "size", "first", "first_text", "last_text"]).combine_chunks().to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("text")
        same = np.zeros(batch.num_rows, bool)
        same[0] = before is not None and before == text[0]
        same[1:] = pc.equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        before, opening = text[-1], text[0].as_py() if before is None else opening
        held.append(pa.table([batch.column("doc_id"), batch.column("text_sha256"), pa.array(~same)], names=["doc_id", "text_sha256", "starts"]))
        last = np.flatnonzero(~same)[-1:]  # where the run begins that may go on in the next batch
        if len(last) and (len(held) > 1 or last[0]):
            whole = pa.concat_tables([*held[:-1], held[-1][:last[0]]])
            yield from finished(whole, count, opening, None)
            count += pc.sum(whole.column("starts")).as_py()
            held, opening = [held[-1][last[0]:]], None
    if held:
        yield from finished(pa.concat_tables(held), count, opening, before.as_py())


def _joined_runs(rows: DataFrame) -> DataFrame:
    """Runs that touch the end of a range, with the id that stays and the size
    of the whole group: run, group, keep_id and size.

    There are at most two for each range.  Their texts are compared where the
    ranges meet; only numbers of runs come to the driver."""
    ends = rows.where("first_text is not null or last_text is not null")
    order = Window.orderBy("part")  # one row for each range
    first = ends.where("first_text is not null").select("part", "run", F.col("first_text").alias("text"))
    last = ends.where("last_text is not null").select(F.col("part").alias("previous"), F.col("run").alias("earlier"), F.col("last_text").alias("text"))
    follows = first.select("part").withColumn("previous", F.lag("part").over(order))
    meet = first.join(follows, "part").join(last, ["previous", "text"]).select("run", "earlier").collect()
    group: dict[int, int] = {}
    for run, earlier in sorted(map(tuple, meet)):
        group[earlier] = group.get(earlier, earlier)
        group[run] = group[earlier]
    groups = rows.sparkSession.createDataFrame([*group.items()], "run long, group long")
    sizes = rows.where("first").select("run", "keep_id", "size").join(F.broadcast(groups), "run")
    whole = sizes.groupBy("group").agg(F.min_by("keep_id", "run").alias("_keep"), F.sum("size").alias("_size"))
    return groups.join(whole, "group")


def exact_copies(docs: DataFrame, normalised: Column | None = None, keep_largest: bool = False) -> DataFrame:
    """Find the group of equal texts that each row of ``docs`` belongs to.

    ``normalised`` is the text to compare (the column ``text`` as it is, if not
    given).  Of equal texts the row with the smallest doc_id stays, or the
    largest with ``keep_largest``.  Returns one row per row of ``docs``: doc_id,
    keep_id (the id that stays), group_size, kept and text_sha256.  NULL counts
    as an empty text.  Repeated rows are copies of each other, and one is kept;
    a row without doc_id stays only where no other has one.  Other columns are
    not read.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text") if normalised is None else normalised, F.lit(""))
    by_id = F.col("doc_id").desc_nulls_last() if keep_largest else F.col("doc_id").asc_nulls_last()
    content = [F.substring("text", 1, START_CHARS), F.xxhash64("text"), by_id]
    ordered = docs.select("doc_id", text.alias("text")).repartitionByRange(*content).sortWithinPartitions(*content)
    rows = stored(map_batches(ordered.select("doc_id", "text", F.sha2("text", 256).alias("text_sha256")), _runs, _RUNS), "runs")
    joined = _joined_runs(rows).select("run", "group", "_keep", "_size")
    found = rows.select("doc_id", "text_sha256", "run", "keep_id", "size", "first").join(F.broadcast(joined), "run", "left")
    continues = F.coalesce(F.col("group") != F.col("run"), F.lit(False))
    return found.select("doc_id", F.when(F.col("group").isNull(), F.col("keep_id")).otherwise(F.col("_keep")).alias("keep_id"),
                        F.coalesce("_size", "size").alias("group_size"), (F.col("first") & ~continues).alias("kept"), "text_sha256")
