"""Forecasts, the release calendar, the signals' record and the recession
probability, against plain Python."""

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest

from helpers import D, facts
from vintagelake import schemas
from vintagelake.operators import monthly, outlook


def month(k):
    return D(2000 + k // 12, k % 12 + 1, 1)


def monthly_facts(spark, values):
    return facts(spark, [(s, month(k), float(v)) for s, vs in values.items() for k, v in enumerate(vs) if v is not None])


def panel_of(rows):
    return monthly.monthly_panel(rows, D(2090, 1, 1))


def test_forecasts_use_the_method_that_was_best(spark):
    draw = random.Random(1)
    year = [draw.random() * 50 for _ in range(12)]
    values = {"YEARLY": [v + draw.random() for v in year * 4], "LINE": [3 * k + draw.random() for k in range(30)],
              "FLAT": [7.0] * 24, "WALK": [draw.random() for _ in range(41)], "SHORT": [1.0] * 23}
    found = {}
    for r in outlook.forecast_series(panel_of(monthly_facts(spark, values))).collect():
        found.setdefault(r.series_id, {})[r.month] = (r.method, r.forecast, r.mean_abs_error)
    assert found.keys() == values.keys() - {"SHORT"}
    for s in found:
        v = [round(x, 9) for x in values[s]]
        methods = {"last": lambda o, h: v[o], "drift": lambda o, h: v[o] + h * (v[o] - v[0]) / o, "seasonal": lambda o, h: v[o + h - 12]}
        errors = {name: round(statistics.fmean(abs(v[o + h] - f(o, h)) for o in range(11, len(v)) for h in range(1, 13) if o + h < len(v)), 9)
                  for name, f in methods.items()}
        best = min(errors, key=errors.get)
        assert found[s].keys() == {month(len(v) - 1 + h) for h in range(1, 13)}
        for h in range(1, 13):
            method, forecast, error = found[s][month(len(v) - 1 + h)]
            assert method == best and math.isclose(error, errors[best], abs_tol=2e-9)
            assert math.isclose(forecast, methods[best](len(v) - 1, h), abs_tol=2e-9)
    assert {s: found[s][min(found[s])][0] for s in ("YEARLY", "LINE", "FLAT")} == {"YEARLY": "seasonal", "LINE": "drift", "FLAT": "last"}


def test_release_dates_follow_past_delays(spark):
    sent = lambda *days: [(D(2024, *d), dt.datetime(2024, *v, 9)) for d, v in days]
    # The first vintage gives no releases; an old date sent late and a repeat are none either.
    monthly_dates = sent(((1, 31), (2, 10)), ((2, 29), (3, 10)), ((2, 29), (4, 11)), ((3, 31), (4, 11)), ((1, 15), (4, 11)), ((4, 30), (5, 30)), ((5, 31), (6, 4)))
    daily = sent(((5, 1), (5, 1)), ((5, 2), (5, 3)), ((5, 3), (5, 3)), ((5, 10), (5, 12)))
    few = sent(((5, 1), (5, 1)), ((5, 2), (5, 3)), ((5, 3), (5, 3)))
    rows = [(s, d, "1.5", v, "r") for s, dates in {"M": monthly_dates, "D": daily, "FEW": few, "OTHER": daily, "UNKNOWN": daily}.items() for d, v in dates]
    rows += [("D", D(2024, 5, 11), ".", dt.datetime(2024, 5, 12), "r"), ("D", D(2024, 6, 9), "1", dt.datetime(2024, 5, 12), "r")]
    dim = spark.createDataFrame([(s, s, None, f, None, None, None, None) for s, f in {"M": "Monthly, End of Month", "D": "Daily, Close", "FEW": "Daily", "OTHER": "Annual"}.items()],
                                schemas.DIM_SERIES)
    raw = spark.createDataFrame(rows + rows[:4], schemas.RAW_OBSERVATIONS)
    found = {r[0]: tuple(r)[1:] for r in outlook.release_calendar(raw, dim, D(2024, 6, 4)).collect()}
    assert found == {"M": (D(2024, 5, 31), 10.5, D(2024, 6, 30), D(2024, 7, 11), False), "D": (D(2024, 5, 10), 1.0, D(2024, 5, 13), D(2024, 5, 14), True),
                     "OTHER": (D(2024, 5, 10), 1.0, None, None, None), "UNKNOWN": (D(2024, 5, 10), 1.0, None, None, None)}


def economy(months=90, seed=3):
    """Made-up series for the recession models; recessions follow low spreads."""
    draw = random.Random(seed)
    spread = [math.sin(k / 7) + draw.gauss(0, 0.4) for k in range(months)]
    return {"T10Y2Y": spread, "UNRATE": [5 + draw.random() for _ in range(months)], "ICSA": [200 + 80 * draw.random() for _ in range(months)],
            "RECPROUSM156N": [None if k < 5 else 60 if spread[k - 12] < -0.5 else 5 for k in range(months)]}


def test_signals_are_judged_by_the_year_after(spark):
    v = economy()
    rows = monthly_facts(spark, v)
    found = {r.signal: tuple(r)[1:] for r in outlook.signal_track_record(rows, panel_of(rows)).collect()}
    judged = range(4, 90 - 12)
    followed = {k for k in judged if any(v["RECPROUSM156N"][k + h] >= 30 for h in range(1, 13))}
    on = {"yield_curve_inverted": {k for k in judged if v["T10Y2Y"][k] < 0}, "unemployment_rising": {k for k in judged if v["UNRATE"][k] > v["UNRATE"][k - 3]},
          "claims_elevated": {k for k in judged if v["ICSA"][k] > 1.15 * statistics.fmean(v["ICSA"][max(0, k - 51):k + 1])}}
    on["elevated"] = {k for k in judged if sum(k in months for months in on.values()) >= 2}
    assert found == {s: (len(judged), len(m), len(m & followed), len(m & followed) / len(m), len(followed) / len(judged)) for s, m in on.items()}


def test_without_months_to_judge_there_are_four_rows(spark):
    none = facts(spark, [("T10Y2Y", D(2024, 1, 1), -1.0)])
    found = outlook.signal_track_record(none, panel_of(none)).collect()
    assert len(found) == 4 and all(tuple(r)[1:] == (0, 0, 0, None, None) for r in found)


@pytest.mark.parametrize("flat", [False, True])
def test_recession_probability_minimises_the_penalised_loss(spark, flat):
    v = economy() | ({"UNRATE": [4.0] * 90} if flat else {})
    found = {r.month: (r.probability, r.recession) for r in outlook.recession_probability(panel_of(monthly_facts(spark, v))).collect()}
    months = range(3, 90)
    outcome = {k: v["RECPROUSM156N"][k + 12] >= 30 if k + 12 < 90 else None for k in months}
    x = np.array([[v["T10Y2Y"][k], v["UNRATE"][k] - v["UNRATE"][k - 3], v["ICSA"][k] / statistics.fmean(v["ICSA"][max(0, k - 11):k + 1])] for k in months])
    known = np.array([outcome[k] is not None for k in months])
    spread = x[known].std(axis=0)
    x = np.c_[np.ones(len(x)), (x - x[known].mean(axis=0)) / np.where(spread > 0, spread, 1)]
    y, penalty, b = np.array([outcome[k] for k in months if outcome[k] is not None], float), np.diag([0, 0.02, 0.02, 0.02]), np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[known] @ b))
        b -= np.linalg.solve((x[known].T * (p * (1 - p))) @ x[known] / len(y) + penalty, x[known].T @ (p - y) / len(y) + penalty @ b)
    assert found.keys() == {month(k) for k in months}
    assert all(found[month(k)][1] == outcome[k] for k in months)
    assert np.allclose([found[month(k)][0] for k in months], 1 / (1 + np.exp(-x @ b)), atol=1e-6)


def test_no_probability_without_both_outcomes(spark):
    calm = economy() | {"RECPROUSM156N": [1.0] * 90}
    assert outlook.recession_probability(panel_of(monthly_facts(spark, calm))).collect() == []
