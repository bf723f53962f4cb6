"""Dashboard and status reports: sorts, top-k lists and coverage tables.

Top-k reports use ``orderBy(...).limit(n)``, which Spark runs as a per-task
top-k followed by a merge of at most ``n`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.rows import global_positions
from vintagelake.sources.catalog import select_series


def recent_risk(signals: DataFrame, n: int = 24) -> DataFrame:
    """The newest ``n`` rows of the recession signals; ``n = 1`` is the
    current risk level."""
    return signals.orderBy(F.col("observation_date").desc()).limit(n)


def yoy_trend(yoy: DataFrame, series: str = "CPIAUCSL", n: int = 12) -> DataFrame:
    """The newest ``n`` year-over-year rows of one series."""
    return (yoy.filter(F.col("series_id") == F.lit(series))
            .orderBy(F.col("observation_date").desc()).limit(n)
            .select("observation_date", "value", "yoy_pct_change"))


def revision_counts(facts: DataFrame) -> DataFrame:
    """Revised observations per series, most revised first (rows, not
    revision events)."""
    return (facts.filter(F.col("is_revised"))
            .groupBy("series_id").agg(F.count(F.lit(1)).alias("revision_count"))
            .orderBy(F.col("revision_count").desc(), "series_id"))


def latest_by_category(latest: DataFrame) -> DataFrame:
    """Latest values positioned by category, then title (code-point order,
    NULL last), then series id.  Positions come from a range-partitioned
    numbering, so no task orders more than its slice of the series."""
    order = [F.col("category").asc_nulls_last(), F.col("title").asc_nulls_last(), F.col("series_id").asc()]
    return global_positions(latest, order).select(
        "position", "series_id", "title", "units", "frequency", "category", "observation_date", "value")


def spread_history(curve: DataFrame, n: int = 500) -> DataFrame:
    """The newest ``n`` rows of the yield curve's spread and inversion flag,
    shown oldest first."""
    newest = curve.orderBy(F.col("observation_date").desc()).limit(n)
    return newest.select("observation_date", "spread", "inverted").orderBy("observation_date")


def regime_history(runs: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` runs that recorded a regime, whatever their status."""
    return (runs.filter(F.col("macro_regime").isNotNull())
            .orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(n)
            .select("run_id", "started_at", "macro_regime", "rows_loaded", "status"))


def run_history(runs: DataFrame, n: int = 10) -> DataFrame:
    """The status report: the newest ``n`` runs by start time, as stored."""
    return (runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(n)
            .select("run_id", "started_at", "finished_at", "series_count", "rows_loaded", "status",
                    "error_msg", "macro_regime"))


def orphan_fact_series(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Series with facts but no dimension row, with their row count and
    newest date.  Facts are reduced per series before the anti-join."""
    per_series = facts.groupBy("series_id").agg(F.count(F.lit(1)).alias("fact_rows"),
                                                F.max("observation_date").alias("newest_date"))
    return per_series.join(dim.select("series_id"), "series_id", "left_anti")


def catalog_series_without_facts(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Catalog series never loaded into the facts.  The facts are reduced to
    their distinct series ids (combined on the map side) before the
    anti-join, so a large series adds nothing to the shuffle."""
    loaded = facts.select("series_id").distinct()
    return select_series(catalog).join(loaded, "series_id", "left_anti")


def approx_series_by_category(facts: DataFrame, dim: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct series per dimension category (NULL for series
    without a dimension row or category).  A HyperLogLog++ sketch with 1%
    relative standard deviation keeps the estimate well within 5%."""
    loaded = facts.select("series_id").distinct()
    with_cat = loaded.join(dim.select("series_id", "category"), "series_id", "left")
    return (with_cat.groupBy("category")
            .agg(F.approx_count_distinct("series_id", rsd).cast("double").alias("approx_series")))


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Per run, kind and HTTP status: responses landed and distinct series."""
    return (responses.groupBy("run_id", "kind", "http_status")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_distinct("series_id").alias("series")))
