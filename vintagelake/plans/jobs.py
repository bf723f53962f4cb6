"""One job per query: ``job(spark, folder) -> DataFrame``.

``folder`` holds the warehouse tables as Parquet (``api_responses``,
``raw_observations``, ``fact_observations``, ``dim_series``,
``series_catalog``, ``pipeline_runs``).  Each job reads them, derives any
parameter the caller does not give from the data (see
:mod:`vintagelake.plans.defaults`), and returns the result lazily, except the
jobs that load runs: those write a new warehouse under the cluster's shared
folder (``spark.checkpoint.dir``) and return its fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake import session
from vintagelake.operators import (analytics, audit, composite, history, ingest, ledger, merge, monthly, outlook, quality,
                                   reports, signals)
from vintagelake.plans import dashboard, defaults, load
from vintagelake.plans.warehouse import Warehouse
from vintagelake.sources import payloads
from vintagelake.sources.catalog import select_series as choose_series
from vintagelake.sources.tables import Tables
from vintagelake.streaming import landed


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# Analytics ------------------------------------------------------------------

def latest_values(spark, folder):
    t = _tables(spark, folder)
    return analytics.latest_values(t.facts, t.dim)


def rolling_avg(spark, folder):
    t = _tables(spark, folder)
    return analytics.rolling_avg(t.facts, t.dim)


def yoy_change(spark, folder):
    t = _tables(spark, folder)
    return analytics.yoy_change(t.facts, t.dim)


def latest_yoy_by_series(spark, folder):
    t = _tables(spark, folder)
    return analytics.latest_yoy_by_series(t.facts, t.dim)


def yield_curve(spark, folder):
    return analytics.yield_curve(_tables(spark, folder).facts)


def threshold_signal(spark, folder):
    return signals.threshold_signal(_tables(spark, folder).facts)


def momentum_signal(spark, folder):
    return signals.momentum_signal(_tables(spark, folder).facts)


def surge_signal(spark, folder):
    return signals.surge_signal(_tables(spark, folder).facts)


def recession_signals(spark, folder):
    return signals.recession_signals(_tables(spark, folder).facts)


def risk_level_transitions(spark, folder):
    return signals.risk_level_transitions(recession_signals(spark, folder))


def inversion_episodes(spark, folder):
    return signals.inversion_episodes(yield_curve(spark, folder))


def factor_scores(spark, folder):
    return composite.factor_scores(_tables(spark, folder).facts)


def macro_composite(spark, folder):
    return composite.macro_composite(_tables(spark, folder).facts)


def composite_history(spark, folder):
    return composite.composite_history(_tables(spark, folder).facts)


def regime_summary(spark, folder):
    return composite.regime_summary(macro_composite(spark, folder))


# Series on a common monthly calendar ----------------------------------------

def monthly_panel(spark, folder):
    facts = _tables(spark, folder).facts
    return monthly.monthly_panel(facts, defaults.reference_day(facts))


def leading_indicators(spark, folder):
    return monthly.leading_indicators(monthly_panel(spark, folder))


def seasonally_adjusted(spark, folder):
    t = _tables(spark, folder)
    return monthly.seasonally_adjusted(t.facts, t.dim, defaults.reference_day(t.facts))


def real_values(spark, folder):
    return monthly.real_values(monthly_panel(spark, folder), _tables(spark, folder).dim)


def diffusion_index(spark, folder):
    return monthly.diffusion_index(monthly_panel(spark, folder), _tables(spark, folder).dim)


def forecast_series(spark, folder):
    return outlook.forecast_series(monthly_panel(spark, folder))


def release_calendar(spark, folder):
    t = _tables(spark, folder)
    return outlook.release_calendar(t.raw, t.dim, defaults.newest_vintage_day(t.raw))


def signal_track_record(spark, folder):
    return outlook.signal_track_record(_tables(spark, folder).facts, monthly_panel(spark, folder))


def recession_probability(spark, folder):
    return outlook.recession_probability(monthly_panel(spark, folder))


# Reports --------------------------------------------------------------------

def publish_dashboard(spark, folder):
    """Publish the dashboard's panels under the cluster's shared folder."""
    return dashboard.publish(_tables(spark, folder), session.new_work_folder(spark, "dashboard"))


def recent_risk(spark, folder):
    return reports.recent_risk(recession_signals(spark, folder))


def yoy_trend(spark, folder):
    return reports.yoy_trend(yoy_change(spark, folder))


def revision_counts(spark, folder):
    return reports.revision_counts(_tables(spark, folder).facts)


def latest_by_category(spark, folder):
    return reports.latest_by_category(latest_values(spark, folder))


def spread_history(spark, folder):
    return reports.spread_history(yield_curve(spark, folder))


def regime_history(spark, folder):
    return reports.regime_history(_tables(spark, folder).runs)


def run_history(spark, folder):
    return reports.run_history(_tables(spark, folder).runs)


def orphan_fact_series(spark, folder):
    t = _tables(spark, folder)
    return reports.orphan_fact_series(t.facts, t.dim)


def catalog_series_without_facts(spark, folder):
    t = _tables(spark, folder)
    return reports.catalog_series_without_facts(t.catalog, t.facts)


def approx_series_by_category(spark, folder):
    t = _tables(spark, folder)
    return reports.approx_series_by_category(t.facts, t.dim)


def response_status_summary(spark, folder):
    return reports.response_status_summary(_tables(spark, folder).responses)


def regime_changes(spark, folder):
    return ledger.regime_changes(_tables(spark, folder).runs)


# Quality --------------------------------------------------------------------

def _checks(spark, folder, names=None):
    facts = _tables(spark, folder).facts
    as_of = defaults.reference_day(facts)
    checks = quality.default_checks(as_of)
    if names is not None:
        checks = [c for c in checks if c.name in names]
    return quality.run_checks(facts, checks)


def check_null_keys(spark, folder):
    return _checks(spark, folder, {"null_series_id"})


def check_future_dates(spark, folder):
    return _checks(spark, folder, {"future_dates"})


def check_freshness(spark, folder):
    return _checks(spark, folder, {"freshness"})


def check_series_coverage(spark, folder):
    return _checks(spark, folder, {"series_coverage"})


def run_checks(spark, folder):
    return _checks(spark, folder)


def freshness_by_series(spark, folder):
    t = _tables(spark, folder)
    return quality.freshness_by_series(t.facts, t.dim, defaults.reference_day(t.facts))


def suspicious_values(spark, folder):
    return quality.suspicious_values(_tables(spark, folder).facts)


def series_gaps(spark, folder):
    t = _tables(spark, folder)
    frequency = quality.series_frequency(t.dim, t.catalog)
    return quality.series_gaps(t.facts, frequency, defaults.reference_day(t.facts))


def table_violations(spark, folder):
    t = _tables(spark, folder)
    return quality.table_violations({"fact_observations": t.facts, "dim_series": t.dim,
                                     "pipeline_runs": t.runs, "raw_observations": t.raw})


# Raw audit layer ------------------------------------------------------------

def duplicate_raw_rows(spark, folder):
    return audit.duplicate_raw_rows(_tables(spark, folder).raw)


def raw_missing_value_rates(spark, folder):
    return audit.raw_missing_value_rates(_tables(spark, folder).raw)


def reconcile_runs_with_raw(spark, folder):
    t = _tables(spark, folder)
    return audit.reconcile_runs_with_raw(t.runs, t.raw)


def unfinished_run_rows(spark, folder):
    t = _tables(spark, folder)
    return audit.unfinished_run_rows(t.runs, t.raw)


def clean_observations(spark, folder):
    return ingest.clean_observations(_tables(spark, folder).raw)


def revision_history(spark, folder):
    return audit.revision_history(_tables(spark, folder).raw)


def stale_watermark_series(spark, folder):
    t = _tables(spark, folder)
    return audit.stale_watermark_series(t.raw, t.runs)


def vintage_revision_summary(spark, folder):
    return audit.vintage_revision_summary(_tables(spark, folder).raw)


def first_release_revisions(spark, folder):
    return audit.first_release_revisions(revision_history(spark, folder))


def rebuild_facts_from_raw(spark, folder):
    t = _tables(spark, folder)
    return audit.rebuild_facts_from_raw(t.raw, t.runs)


def observation_versions(spark, folder):
    t = _tables(spark, folder)
    return history.observation_versions(t.raw, t.runs)


def point_in_time_panel(spark, folder):
    t = _tables(spark, folder)
    return history.point_in_time_panel(t.raw, t.runs, defaults.newest_vintage_day(t.raw))


def audit_facts_against_raw(spark, folder):
    t = _tables(spark, folder)
    return history.audit_facts_against_raw(t.facts, t.raw, t.runs)


def _vintage_window(t: Tables):
    window = defaults.vintage_window(t.raw)
    if window is None:
        return None, None
    return window


def facts_as_of_vintage(spark, folder):
    t = _tables(spark, folder)
    before, _ = _vintage_window(t)
    return audit.facts_as_of_vintage(t.raw, t.runs, before)


def regime_as_of_vintage(spark, folder):
    return composite.macro_composite(facts_as_of_vintage(spark, folder))


def vintage_diff(spark, folder):
    t = _tables(spark, folder)
    before, after = _vintage_window(t)
    return audit.vintage_diff(t.raw, t.runs, before, after)


# Decoding and the steps of a load -------------------------------------------

def parse_observations(spark, folder):
    return payloads.parse_observations(_tables(spark, folder).responses)


def parse_series_metadata(spark, folder):
    return payloads.parse_series_metadata(_tables(spark, folder).responses)


def payload_rejects(spark, folder):
    return payloads.payload_rejects(_tables(spark, folder).responses)


def select_series(spark, folder):
    return choose_series(_tables(spark, folder).catalog)


def series_watermarks(spark, folder):
    return ingest.series_watermarks(_tables(spark, folder).facts)


def incremental_slice(spark, folder):
    """Every landed run's chosen observations, sliced at the current
    watermarks."""
    t = _tables(spark, folder)
    chosen = payloads.choose_responses(t.responses.filter(F.col("kind") == F.lit(payloads.OBSERVATIONS)))
    return ingest.incremental_slice(payloads.chosen_observations(chosen), ingest.series_watermarks(t.facts))


def enrich_category(spark, folder):
    t = _tables(spark, folder)
    return ingest.enrich_category(payloads.parse_series_metadata(t.responses), choose_series(t.catalog))


def batch_key_conflicts(spark, folder):
    return ingest.batch_key_conflicts(_tables(spark, folder).responses)


def _next_run(t: Tables) -> str:
    run = defaults.next_new_run(t.responses, t.runs)
    if run is None:
        raise ValueError("no landed run is waiting to be loaded")
    return run[0]


def _run_metadata(t: Tables, run_id: str) -> DataFrame:
    responses = t.responses.filter(F.col("run_id") == F.lit(run_id))
    return ingest.enrich_category(payloads.parse_series_metadata(responses), choose_series(t.catalog))


def upsert_series(spark, folder):
    """The dimension after merging the metadata of the next run to load."""
    t = _tables(spark, folder)
    return merge.upsert_series(t.dim, _run_metadata(t, _next_run(t)))


def metadata_changes(spark, folder):
    """What the next run to load would change in the dimension."""
    t = _tables(spark, folder)
    return merge.metadata_changes(t.dim, _run_metadata(t, _next_run(t)))


def upsert_facts(spark, folder):
    """The facts after merging the raw rows of the newest vintage, stamped
    with that vintage."""
    t = _tables(spark, folder)
    run = defaults.latest_raw_run(t.raw)
    if run is None:
        return t.facts
    run_id, vintage = run
    rows = t.raw.filter(F.col("run_id") == F.lit(run_id))
    batch = ingest.clean_batch(ingest.clean_observations(rows))
    return merge.upsert_facts(t.facts, batch, vintage)


def _warehouse(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    return Warehouse(spark, session.new_work_folder(spark, purpose), folder)


def load_dry_run(spark, folder):
    t = _tables(spark, folder)
    return load.dry_run(Warehouse.read_only(spark, folder), _next_run(t))


def run_ledger_entry(spark, folder):
    t = _tables(spark, folder)
    run_id = _next_run(t)
    finished = t.responses.filter(F.col("run_id") == F.lit(run_id)).agg(F.max("fetched_at")).first()[0]
    return load.ledger_entry(Warehouse.read_only(spark, folder), run_id, finished_at=finished)


def append_raw(spark, folder):
    """The raw rows the next run appends, written to a new warehouse's raw
    layer and read back."""
    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "append-raw")
    run = load.prepare_run(wh, _next_run(t))
    attempt, _ = wh.new_attempt()
    return wh.append("raw_observations", attempt, ingest.stamp_raw(run.sliced, run.run_id, run.started_at))


def load_run(spark, folder):
    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "load")
    load.load_run(wh, _next_run(t))
    return wh.facts()


def backfill_run(spark, folder):
    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "backfill")
    load.load_run(wh, _next_run(t), backfill=True)
    return wh.facts()


def rerun_crashed_run(spark, folder):
    t = _tables(spark, folder)
    crashed = defaults.next_crashed_run(t.responses, t.runs)
    if crashed is None:
        raise ValueError("no landed run is recorded as running or failed")
    wh = _warehouse(spark, folder, "rerun")
    load.rerun_crashed_run(wh, crashed[0])
    return wh.facts()


def catch_up_pending_runs(spark, folder):
    wh = _warehouse(spark, folder, "catch-up")
    load.catch_up_pending_runs(wh)
    return wh.facts()


def stream_landed_responses(spark, folder):
    root = session.new_work_folder(spark, "stream")
    return landed.stream_landed_responses(spark, folder, root).facts()
