"""Parameters a job derives from the tables when the caller gives none.

Each is one small aggregate whose single-row result is read on the driver:
a date, a timestamp or a run id, never table data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How far back the default comparison point of the vintage reports lies.
VINTAGE_LOOKBACK_DAYS = 30


def reference_day(facts: DataFrame) -> dt.date | None:
    """The day of the warehouse's last write: the date of the newest
    ``loaded_at``.  Checks and staleness are judged as of this day."""
    return facts.agg(F.to_date(F.max("loaded_at")).alias("d")).first()["d"]


def run_starts(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Every landed run with its start (the ledger's, else its first landing)
    and ledger status (NULL without a ledger row)."""
    landed = responses.groupBy("run_id").agg(F.min("fetched_at").alias("_first_landed"))
    ledger = runs.select("run_id", F.col("started_at").alias("_ledger_start"), "status")
    return (landed.join(ledger, "run_id", "left")
            .select("run_id", F.coalesce("_ledger_start", "_first_landed").alias("started_at"), "status"))


def pending_runs(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed runs not yet loaded successfully, with their start and status."""
    starts = run_starts(responses, runs)
    return starts.filter(F.col("status").isNull() | (F.col("status") != F.lit("success")))


def next_new_run(responses: DataFrame, runs: DataFrame) -> tuple[str, dt.datetime] | None:
    """The earliest landed run that has no ledger row yet (ties by run id)."""
    row = (pending_runs(responses, runs).filter(F.col("status").isNull())
           .orderBy("started_at", "run_id").first())
    return None if row is None else (row["run_id"], row["started_at"])


def next_crashed_run(responses: DataFrame, runs: DataFrame) -> tuple[str, dt.datetime] | None:
    """The earliest landed run whose ledger row says running or failed."""
    row = (pending_runs(responses, runs).filter(F.col("status").isin("running", "failed"))
           .orderBy("started_at", "run_id").first())
    return None if row is None else (row["run_id"], row["started_at"])


def latest_raw_run(raw: DataFrame) -> tuple[str, dt.datetime] | None:
    """The run of the newest vintage in the raw layer."""
    row = raw.agg(F.max(F.struct("vintage_date", "run_id")).alias("v")).first()["v"]
    return None if row is None else (row["run_id"], row["vintage_date"])


def newest_vintage_day(raw: DataFrame) -> dt.date | None:
    """The day of the newest vintage in the raw layer."""
    return raw.agg(F.to_date(F.max("vintage_date")).alias("d")).first()["d"]


def vintage_window(raw: DataFrame, lookback_days: int = VINTAGE_LOOKBACK_DAYS) -> tuple[dt.datetime, dt.datetime] | None:
    """``(before, after)``: the newest vintage and the moment ``lookback_days``
    earlier."""
    newest = raw.agg(F.max("vintage_date").alias("v")).first()["v"]
    if newest is None:
        return None
    return newest - dt.timedelta(days=lookback_days), newest
