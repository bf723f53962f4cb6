"""The incremental load of one landed run, and the plans built on it.

A load chooses the run's series, picks each series' valid response, slices
its observations at the series' watermark, appends the raw rows, merges the
cleaned batch into the facts and the metadata into the dimension, records
the run in the ledger, runs the quality checks and reports a regime change.
Data never passes through the driver: it only reads scalars (a start time,
row counts, the regime label, four check rows) and the list of pending run
ids when catching up.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.operators import composite, ingest, merge, quality
from vintagelake.plans import defaults
from vintagelake.plans.warehouse import REJECTS, Warehouse
from vintagelake.sources import payloads
from vintagelake.sources.catalog import select_series

log = logging.getLogger(__name__)

@dataclass
class LoadResult:
    """What a load did: its ledger row, checks, regime change and rejects."""

    run_id: str
    status: str
    started_at: dt.datetime | None
    finished_at: dt.datetime | None = None
    series_count: int = 0
    rows_loaded: int = 0
    macro_regime: str | None = None
    checks: list = field(default_factory=list)
    regime_change: tuple[str, str] | None = None
    error: str | None = None
    responses_seen: int | None = None


@dataclass
class RunInput:
    """The decoded input of one run, before anything is written."""

    run_id: str
    started_at: dt.datetime | None
    series: DataFrame          # chosen series with catalog category
    chosen: DataFrame          # chosen response per (series, kind), with reason
    sliced: DataFrame          # observations at or after the watermarks


def prepare_run(wh: Warehouse, run_id: str, started_at=None, override: Sequence[str] | None = None,
                backfill: bool = False, facts: DataFrame | None = None, persist: bool = False) -> RunInput:
    """Decode and slice one run's landed responses (lazy; nothing is
    written)."""
    responses = wh.responses().filter(F.col("run_id") == F.lit(run_id))
    if started_at is None:
        started_at = responses.agg(F.min("fetched_at")).first()[0]
    series = select_series(wh.catalog(), override)
    chosen = payloads.choose_responses(responses).join(series.select("series_id"), "series_id", "left_semi")
    if persist:
        # One run's responses: a load reads them for counts, rejects, raw rows
        # and metadata, so they are decoded once and kept (recomputed from the
        # landed table if an executor is lost).
        chosen = chosen.persist(StorageLevel.MEMORY_AND_DISK)
    facts = wh.facts() if facts is None else facts
    sliced = ingest.incremental_slice(payloads.chosen_observations(chosen), ingest.series_watermarks(facts),
                                      backfill)
    return RunInput(run_id, started_at, series, chosen, sliced)


def dry_run(wh: Warehouse, run_id: str, override: Sequence[str] | None = None, backfill: bool = False) -> DataFrame:
    """The clean batch a load of the run would merge; nothing is written."""
    run = prepare_run(wh, run_id, None, override, backfill)
    return ingest.clean_batch(ingest.clean_observations(run.sliced))


def _previous_regime(wh: Warehouse, run_id: str | None) -> str | None:
    runs = wh.runs()
    if run_id is not None:
        runs = runs.filter(F.col("run_id") != F.lit(run_id))
    row = (runs.filter((F.col("status") == F.lit("success")) & F.col("macro_regime").isNotNull()
                       & F.col("finished_at").isNotNull())
           .orderBy(F.col("finished_at").desc(), F.col("run_id").desc()).select("macro_regime").first())
    return None if row is None else row[0]


def load_run(wh: Warehouse, run_id: str, started_at=None, loaded_at=None, override: Sequence[str] | None = None,
             backfill: bool = False, finished_at=None, skip_checks: bool = False) -> LoadResult:
    """Load one landed run into the warehouse.

    ``started_at`` defaults to the run's first landing and is the vintage of
    its raw rows; ``loaded_at`` defaults to ``started_at``.  With
    ``backfill`` no row is dropped for being older than the watermark, so old
    revisions are merged; nothing is ever deleted from the facts.  With
    ``skip_checks`` the quality checks, which scan all facts, do not run.

    The ledger says running from the start, so a load that dies stays visible
    and can be redone.  On an exception the run is recorded as failed, the
    facts and dimension stay as they were, and the exception is raised again.
    """
    facts = wh.facts()
    run = prepare_run(wh, run_id, started_at, override, backfill, facts, persist=True)
    started_at = run.started_at
    loaded_at = started_at if loaded_at is None else loaded_at
    attempt, seq = wh.new_attempt()
    result = LoadResult(run_id, "running", started_at)
    wh.record(attempt, seq, [_ledger_values(result)])
    try:
        # Independent steps run as concurrent Spark jobs.  Counting first fills
        # the persisted responses; the writes then read them.
        accepted = (F.col("kind") == F.lit(payloads.OBSERVATIONS)) & F.col("reason").isNull()
        result.series_count = int(run.chosen.agg(F.count_if(accepted)).first()[0])
        metadata = ingest.enrich_category(payloads.chosen_metadata(run.chosen), run.series)
        described = wh.dim().join(metadata.select("series_id"), "series_id", "left_semi")
        rejects = run.chosen.filter(F.col("reason").isNotNull()).select(*REJECTS.fieldNames())
        raw, _, _, result.responses_seen = _together(
            lambda: wh.append("raw_observations", attempt, ingest.stamp_raw(run.sliced, run_id, started_at)),
            lambda: wh.append("rejects", attempt, rejects),
            lambda: wh.append("dim_series", attempt, merge.upsert_series(described, metadata)),
            lambda: wh.responses().filter(F.col("run_id") == F.lit(run_id)).count())
        batch = ingest.clean_batch(ingest.clean_observations(raw))
        merged, result.rows_loaded = _together(
            lambda: wh.append("fact_observations", attempt, merge.merged_batch(facts, batch, loaded_at)), raw.count)

        after = merge.replace_rows(facts, merged, merge.FACT_KEY)
        as_of = started_at.date() if started_at is not None else dt.date.today()
        regime, result.checks, previous = _together(
            lambda: composite.macro_composite(after).select("macro_regime").first(),
            lambda: [] if skip_checks else quality.run_checks(after, quality.default_checks(as_of)).collect(),
            lambda: _previous_regime(wh, run_id))
        result.macro_regime = None if regime is None else regime[0]
        result.finished_at = finished_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        result.status = "success"
        wh.record(attempt, seq + 1, [_ledger_values(result)])
    except Exception as exc:
        result.status = "failed"
        result.error = f"{type(exc).__name__}: {exc}"
        result.finished_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        wh.record(attempt, seq + 1, [_ledger_values(result)])
        raise
    finally:
        run.chosen.unpersist()
    for check in result.checks:
        if not check["passed"]:
            log.warning("quality check %s failed for run %s: observed %s", check["check"], run_id,
                        check["observed"])
    if previous is not None and result.macro_regime is not None and previous != result.macro_regime:
        result.regime_change = (previous, result.macro_regime)
        wh.record_alert(run_id, result.finished_at, previous, result.macro_regime)
        log.warning("macro regime changed from %s to %s in run %s", previous, result.macro_regime, run_id)
    return result


# At most this many independent steps are submitted as Spark jobs at once.
CONCURRENT_STEPS = 8


def _together(*steps):
    """Run independent steps as concurrent Spark jobs (at most
    ``CONCURRENT_STEPS`` at a time) and return their results in order; the
    first failure is raised."""
    with ThreadPoolExecutor(max_workers=max(1, min(len(steps), CONCURRENT_STEPS))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _ledger_values(result: LoadResult) -> dict:
    return {"run_id": result.run_id, "started_at": result.started_at, "finished_at": result.finished_at,
            "series_count": result.series_count, "rows_loaded": result.rows_loaded, "status": result.status,
            "error_msg": result.error, "macro_regime": result.macro_regime,
            "responses_seen": result.responses_seen}


def ledger_entry(wh: Warehouse, run_id: str, started_at=None, finished_at=None,
                 override: Sequence[str] | None = None, backfill: bool = False) -> DataFrame:
    """The ledger row a load of the run would write, computed without
    writing: accepted observations responses, raw rows it appends, status
    and the regime of the facts after the merge.

    Both counts come from one pass over the responses.  The regime reads only
    the factor series, so only they are merged."""
    facts = wh.facts()
    run = prepare_run(wh, run_id, started_at, override, backfill, facts)
    accepted = run.chosen.filter((F.col("kind") == F.lit(payloads.OBSERVATIONS)) & F.col("reason").isNull())
    dates = payloads.observation_dates(F.col("payload"))
    if not backfill:
        accepted = accepted.join(ingest.series_watermarks(facts), "series_id", "left")
        dates = F.filter(dates, lambda d: F.col("watermark").isNull() | (d >= F.col("watermark")))
    counts = accepted.agg(F.count(F.lit(1)).alias("series_count"), F.coalesce(F.sum(F.size(dates)), F.lit(0)).cast("bigint").alias("rows_loaded"))

    is_factor = F.col("series_id").isin(*[r.series for r in composite.FACTOR_RULES])
    batch = ingest.clean_batch(ingest.clean_observations(run.sliced.filter(is_factor)))
    regime = composite.macro_composite(merge.upsert_facts(facts.filter(is_factor), batch, run.started_at)).agg(F.max("macro_regime").alias("macro_regime"))
    ends = finished_at if finished_at is not None else run.started_at
    # Both are a single row, put together by column.
    both = (counts.select("series_count", "rows_loaded", F.lit(None).cast("string").alias("macro_regime"))
            .unionByName(regime, allowMissingColumns=True)
            .agg(*[F.max(c).alias(c) for c in ("series_count", "rows_loaded", "macro_regime")]))
    return both.select(
        F.lit(run_id).alias("run_id"), F.lit(run.started_at).cast("timestamp_ntz").alias("started_at"),
        F.lit(ends).cast("timestamp_ntz").alias("finished_at"), "series_count", "rows_loaded", F.lit("success").alias("status"),
        F.lit(None).cast("string").alias("error_msg"), "macro_regime")


def rerun_crashed_run(wh: Warehouse, run_id: str, **kwargs) -> LoadResult:
    """Redo a run whose ledger row says running or failed, from its ledger
    start.  The new attempt's raw rows replace the partial ones and its event
    closes the ledger row."""
    row = wh.runs().filter(F.col("run_id") == F.lit(run_id)).select("started_at", "status").first()
    if row is None or row["status"] not in ("running", "failed"):
        raise ValueError(f"run {run_id} is not recorded as running or failed")
    return load_run(wh, run_id, started_at=row["started_at"], **kwargs)


def catch_up_pending_runs(wh: Warehouse, **kwargs) -> list[LoadResult]:
    """Load every landed run not yet loaded successfully, in start order
    (ties by run id), each against the state the previous one left, with
    ``loaded_at`` equal to the run's start.

    Each run has its own checks, ledger row and regime alert.  One that fails
    is recorded and stays pending, and the others still load.  Runs already
    loaded are skipped, so starting again after a stop resumes without
    applying a run twice.
    """
    pending = (defaults.pending_runs(wh.responses(), wh.runs())
               .orderBy("started_at", "run_id").select("run_id", "started_at").collect())
    results = []
    for run_id, started in pending:
        try:
            results.append(load_run(wh, run_id, started_at=started, loaded_at=started, **kwargs))
        except Exception as exc:
            log.exception("run %s failed", run_id)
            results.append(LoadResult(run_id, "failed", started, error=f"{type(exc).__name__}: {exc}"))
    return results
