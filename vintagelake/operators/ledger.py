"""The run ledger: regime-change alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.rows import with_previous


def regime_changes(runs: DataFrame) -> DataFrame:
    """Successful runs whose regime differs from that of the previous
    successful run with a regime (ordered by finish time, then run id).

    Runs are numbered in that order by range partitioning and each is joined
    to the one numbered just before it, so the ledger is never ordered in a
    single task.
    """
    candidates = runs.filter((F.col("status") == F.lit("success")) & F.col("macro_regime").isNotNull()
                             & F.col("finished_at").isNotNull())
    ordered = with_previous(candidates.select("run_id", "finished_at", "macro_regime"),
                            [F.col("finished_at").asc(), F.col("run_id").asc()], ["macro_regime"])
    return (ordered.filter(F.col("previous_macro_regime").isNotNull()
                           & (F.col("previous_macro_regime") != F.col("macro_regime")))
            .select("run_id", "finished_at", F.col("previous_macro_regime").alias("from_regime"),
                    F.col("macro_regime").alias("to_regime")))
