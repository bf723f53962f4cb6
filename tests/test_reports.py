"""Reports and audits against rows worked out by hand, with NULL, NaN and ties."""

import datetime as dt

from helpers import D, TS, facts, rows
from vintagelake import schemas
from vintagelake.operators import  reports

NAN = float("nan")


def raw(spark, items):
    """items: (series_id, date, value, run_id)"""
    return spark.createDataFrame([(s, d, v, TS, r) for s, d, v, r in items], schemas.RAW_OBSERVATIONS)


def runs(spark, items):
    """items: (run_id, started_at, rows_loaded, status, regime)"""
    return spark.createDataFrame([(r, t, None, None, n, s, None, g) for r, t, n, s, g in items], schemas.PIPELINE_RUNS)


def dim(spark, items):
    """items: (series_id, title, category)"""
    return spark.createDataFrame([(s, t, None, None, None, c, None, None) for s, t, c in items],
                                 "series_id string, title string, units string, frequency string, "
                                 "seasonal_adjustment string, category string, notes string, last_updated timestamp_ntz")


def test_revision_counts_ignore_null_flags_and_break_ties_by_series(spark):
    f = facts(spark, [("B", D(2024, 1, 1), 1.0, True), ("A", D(2024, 1, 1), NAN, True), ("A", D(2024, 2, 1), 1.0, None),
                      ("C", D(2024, 1, 1), 1.0, True), ("C", D(2024, 2, 1), None, True), ("D", D(2024, 1, 1), 1.0, False)])
    assert [tuple(r) for r in reports.revision_counts(f).collect()] == [("C", 2), ("A", 1), ("B", 1)]


def test_latest_by_category_orders_by_code_point_with_nulls_last(spark):
    latest = spark.createDataFrame(
        [("s1", "alpha", "Labor"), ("s2", "Zeta", "Labor"), ("s3", None, "Labor"), ("s4", "a", None), ("s6", "b", "Growth"),
         ("s5", "b", "Growth")], "series_id string, title string, category string").selectExpr(
        "*", "'u' units", "'f' frequency", "date'2024-01-01' observation_date", "1.0D value")
    found = sorted((r["position"], r["series_id"]) for r in reports.latest_by_category(latest).collect())
    assert found == [(1, "s5"), (2, "s6"), (3, "s2"), (4, "s1"), (5, "s3"), (6, "s4")]


def test_spread_history_shows_the_newest_rows_oldest_first(spark):
    curve = spark.createDataFrame([(D(2024, 1, k), float(k), k == 3) for k in (4, 1, 3, 2)],
                                  "observation_date date, spread double, inverted boolean")
    assert [tuple(r) for r in reports.spread_history(curve, 2).collect()] == [(D(2024, 1, 3), 3.0, True), (D(2024, 1, 4), 4.0, False)]


def test_run_reports_order_equal_starts_by_run(spark):
    day = dt.datetime(2024, 1, 1)
    ledger = runs(spark, [("r1", day, 5, "success", "calm"), ("r2", day, 6, "failed", "hot"),
                          ("r3", day + dt.timedelta(days=1), None, "running", None)])
    assert [r["run_id"] for r in reports.run_history(ledger, 2).collect()] == ["r3", "r2"]
    assert [tuple(r) for r in reports.regime_history(ledger, 5).collect()] == [
        ("r2", day, "hot", 6, "failed"), ("r1", day, "calm", 5, "success")]


def test_series_without_a_counterpart(spark):
    f = facts(spark, [("A", D(2024, 1, 1), 1.0), ("X", D(2024, 1, 1), None), ("X", D(2024, 2, 1), NAN)])
    catalog = spark.createDataFrame([("A", "t", "Labor", "Monthly"), ("N", "t", None, "Daily"), ("N", "t", "Rates", "Daily")],
                                    schemas.SERIES_CATALOG)
    assert rows(reports.orphan_fact_series(f, dim(spark, [("A", "t", "Labor")]))) == [("X", 2, D(2024, 2, 1))]
    assert rows(reports.catalog_series_without_facts(catalog, f), "series_id") == [("N",)]
