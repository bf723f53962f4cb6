"""Analytics, signals, composite scoring and checks on small built series."""

import datetime as dt

from helpers import D, TS, facts, rows, series
from vintagelake import schemas
from vintagelake.operators import analytics, ledger, signals


def test_latest_value_skips_newest_null_and_keeps_series_without_metadata(spark):
    f = facts(spark, [("A", D(2024, 1, 1), 1.0), ("A", D(2024, 2, 1), 2.0), ("A", D(2024, 3, 1), None)])
    dim = spark.createDataFrame([], schemas.DIM_SERIES)
    assert rows(analytics.latest_values(f, dim), "series_id", "title", "observation_date", "value") == [
        ("A", None, D(2024, 2, 1), 2.0)]


def test_rolling_means_count_rows_after_dropping_nulls(spark):
    f = series(spark, "A", [1.0, 2.0, None, 3.0, 4.0])
    out = analytics.rolling_avg(f, None).orderBy("observation_date").collect()
    assert [r["rolling_3p"] for r in out] == [1.0, 1.5, 2.0, 3.0]


def test_yoy_leap_day_and_sign_rules(spark):
    f = facts(spark, [("A", D(2023, 2, 28), 100.0), ("A", D(2024, 2, 28), 110.0), ("A", D(2024, 2, 29), 120.0),
                      ("B", D(2023, 1, 1), -2.0), ("B", D(2024, 1, 1), -1.0),
                      ("C", D(2023, 1, 1), 0.0), ("C", D(2024, 1, 1), 5.0)])
    got = {(r["series_id"], r["observation_date"]): r["yoy_pct_change"]
           for r in analytics.yoy_change(f, None).collect()}
    assert got == {("A", D(2024, 2, 28)): 10.0, ("A", D(2024, 2, 29)): 20.0, ("B", D(2024, 1, 1)): 50.0,
                   ("C", D(2024, 1, 1)): None}


def test_yoy_rounds_half_away_from_zero(spark):
    # 1.005 percent change: q * 100 = 100.49999... in binary, so 1.0; 0.125 percent exactly: 0.13
    f = facts(spark, [("A", D(2023, 1, 1), 800.0), ("A", D(2024, 1, 1), 801.0),
                      ("B", D(2023, 1, 1), -800.0), ("B", D(2024, 1, 1), -801.0)])
    got = {r["series_id"]: r["yoy_pct_change"] for r in analytics.yoy_change(f, None).collect()}
    assert got == {"A": 0.13, "B": -0.13}


def test_weekly_series_on_fixed_weekday_has_no_yoy(spark):
    f = series(spark, "W", [float(i) for i in range(160)], start=D(2021, 1, 2), step_days=7)
    assert analytics.yoy_change(f, None).count() == 0


def test_yield_curve_needs_all_three_rows(spark):
    f = facts(spark, [("DGS10", D(2024, 1, 2), 4.0), ("DGS2", D(2024, 1, 2), 4.0), ("T10Y2Y", D(2024, 1, 2), 0.0),
                      ("DGS10", D(2024, 1, 3), 4.0), ("T10Y2Y", D(2024, 1, 3), -0.5),
                      ("DGS10", D(2024, 1, 4), None), ("DGS2", D(2024, 1, 4), 1.0), ("T10Y2Y", D(2024, 1, 4), None)])
    assert rows(analytics.yield_curve(f), "observation_date", "spread", "inverted") == [
        (D(2024, 1, 2), 0.0, False), (D(2024, 1, 4), None, None)]


def test_momentum_and_surge_flags(spark):
    m = signals.momentum_signal(series(spark, "UNRATE", [4.0, 5.0, 6.0, 4.0, 6.0]))
    assert [r["flag"] for r in m.orderBy("observation_date").collect()] == [0, 0, 0, 0, 1]
    s = signals.surge_signal(series(spark, "ICSA", [100.0, 100.0, 130.0], step_days=7))
    assert [r["flag"] for r in s.orderBy("observation_date").collect()] == [0, 0, 1]
    # NaN against 1.0 and 5.0 against NULL give 0; the last 5.0 is compared with the 1.0 three rows back.
    n = signals.momentum_signal(series(spark, "UNRATE", [1.0, None, 1.0, float("nan"), 5.0, 5.0]))
    assert [r["flag"] for r in n.orderBy("observation_date").collect()] == [0, 0, 0, 0, 0, 1]


def test_threshold_signal_is_strict_and_ignores_nan(spark):
    t = signals.threshold_signal(series(spark, "T10Y2Y", [-0.1, 0.0, None, float("nan")], step_days=1))
    assert [r["flag"] for r in t.orderBy("observation_date").collect()] == [1, 0, 0, 0]


def test_recession_flags_align_on_exact_spread_dates(spark):
    f = facts(spark, [("T10Y2Y", D(2024, 1, 5), -1.0), ("T10Y2Y", D(2024, 1, 8), 1.0),
                      ("ICSA", D(2024, 1, 6), 1.0), ("ICSA", D(2024, 1, 13), 100.0),
                      ("UNRATE", D(2023, 10, 1), 1.0), ("UNRATE", D(2023, 11, 1), 1.0), ("UNRATE", D(2023, 12, 1), 1.0),
                      ("UNRATE", D(2024, 1, 8), 2.0)])
    got = rows(signals.recession_signals(f), "observation_date", "yield_curve_inverted", "unemployment_rising",
               "claims_elevated", "signal_score", "risk_level")
    assert got == [(D(2024, 1, 5), 1, 0, 0, 1, "WATCH"), (D(2024, 1, 8), 0, 1, 0, 1, "WATCH")]


def composite_facts(spark, spread, unrate, cpi_yoy, leading, prob):
    base = [("T10Y2Y", D(2024, 1, 2), spread), ("UNRATE", D(2024, 1, 1), unrate),
            ("USSLIND", D(2024, 1, 1), leading), ("RECPROUSM156N", D(2024, 1, 1), prob)]
    if cpi_yoy is not None:
        base += [("CPIAUCSL", D(2023, 1, 1), 100.0), ("CPIAUCSL", D(2024, 1, 1), 100.0 + cpi_yoy)]
    return facts(spark, base)


def test_regime_change_example(spark):
    runs = spark.createDataFrame([
        ("a", TS, dt.datetime(2024, 1, 1), 1, 1, "success", None, "NEUTRAL"),
        ("b", TS, dt.datetime(2024, 1, 2), 1, 1, "failed", "x", "CONTRACTION"),
        ("c", TS, dt.datetime(2024, 1, 3), 1, 1, "success", None, None),
        ("d", TS, dt.datetime(2024, 1, 5), 1, 1, "success", None, "EXPANSION"),
        ("e", TS, dt.datetime(2024, 1, 5), 1, 1, "success", None, "EXPANSION"),
    ], schemas.PIPELINE_RUNS)
    assert rows(ledger.regime_changes(runs), "run_id", "from_regime", "to_regime") == [("d", "NEUTRAL", "EXPANSION")]


def _brute_force_gaps(fact_rows, frequencies, as_of):
    """Whole expected calendar of each series minus the dates present."""
    dates = {}
    for s, d, *_ in fact_rows:
        if s is not None and d is not None and d <= as_of:
            dates.setdefault(s, set()).add(d)
    out = []
    for s, present in dates.items():
        text = (frequencies.get(s) or "").strip().lower()
        first, last = min(present), max(present)
        expected = []
        if text.startswith(("daily", "weekly")):
            d = first
            while d <= last:
                weekly_ok = (d - first).days % 7 == 0
                daily_ok = "7-day" in text or d.weekday() < 5
                if (weekly_ok if text.startswith("weekly") else daily_ok):
                    expected.append(d)
                d += dt.timedelta(days=1)
        for name, step in (("monthly", 1), ("quarterly", 3), ("annual", 12)):
            if text.startswith(name):
                k = 0
                while True:
                    m = first.month - 1 + k * step
                    d = D(first.year + m // 12, m % 12 + 1, first.day)
                    if d > last:
                        break
                    expected.append(d)
                    k += 1
        out += [(s, frequencies[s], d) for d in expected if d not in present]
    return sorted(out, key=repr)
