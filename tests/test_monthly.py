"""The monthly panel and what is computed from it, and values out of range,
against plain Python."""

import math
import random
import statistics

import pytest

from helpers import D, facts, series
from vintagelake import schemas
from vintagelake.operators import monthly

AS_OF = D(2030, 1, 1)


def month(k):
    return D(2020 + k // 12, k % 12 + 1, 1)


def panel(spark, **values):
    rows = [(s, month(k), float(v)) for s, vs in values.items() for k, v in enumerate(vs) if v is not None]
    return monthly.monthly_panel(facts(spark, rows), AS_OF)


def test_months_are_averaged_and_holes_filled(spark):
    rows = [("D", D(2024, 1, 30), 1.0), ("D", D(2024, 1, 31), 2.0), ("D", D(2024, 4, 2), 5.0), ("D", D(2024, 3, 1), float("nan")),
            ("D", D(2024, 2, 1), None), ("D", D(2024, 6, 1), float("inf")), ("D", D(2030, 1, 2), 9.0),
            ("Q", D(2023, 10, 1), 3.0), ("Q", D(2024, 1, 1), 4.0), ("NONE", D(2024, 1, 1), None)]
    found = sorted(tuple(r) for r in monthly.monthly_panel(facts(spark, rows), AS_OF).collect())
    assert found == [("D", D(2024, 1, 1), 1.5, 2), ("D", D(2024, 2, 1), 1.5, 0), ("D", D(2024, 3, 1), 1.5, 0), ("D", D(2024, 4, 1), 5.0, 1),
                     ("Q", D(2023, 10, 1), 3.0, 1), ("Q", D(2023, 11, 1), 3.0, 0), ("Q", D(2023, 12, 1), 3.0, 0), ("Q", D(2024, 1, 1), 4.0, 1)]


def leads(panel, target="T"):
    return {r.series_id: (r.lead_months, r.correlation, r.months) for r in monthly.leading_indicators(panel, target).collect()}


def test_leads_are_those_of_the_best_correlation(spark):
    draw = random.Random(4)
    target = [draw.random() for _ in range(60)]
    values = {"T": target, "AHEAD": [*target[5:], *[draw.random() for _ in range(5)]], "NOISE": [draw.random() for _ in range(60)],
              "SHORT": [*[None] * 40, *target[40:52]], "FLAT": [0.1 * k for k in range(60)], "LATE": [None] * 30 + [draw.random() for _ in range(30)]}
    found = leads(panel(spark, **values))
    expected = {}
    for s in values.keys() - {"T"}:
        change = {k: round(b - a, 9) for k, (a, b) in enumerate(zip(values[s], values[s][1:])) if None not in (a, b)}
        best = []
        for lead in range(13):
            pairs = [(x, round(target[k + lead + 1] - target[k + lead], 9)) for k, x in change.items() if k + lead + 1 < 60]
            if len(pairs) >= 12 and len({x for x, _ in pairs}) > 1:
                best.append((lead, round(statistics.correlation(*zip(*pairs)), 6), len(pairs)))
        if best:
            expected[s] = max(best, key=lambda b: (abs(b[1]), -b[0]))
    assert found == expected
    assert found["AHEAD"] == (5, 1.0, 54) and not {"FLAT", "SHORT"} & found.keys()


def test_constants_and_signs_do_not_change_a_lead(spark):
    draw = random.Random(5)
    values = {"T": [draw.randrange(99) for _ in range(40)], "A": [draw.randrange(99) for _ in range(40)]}
    lead, correlation, months = leads(panel(spark, **values))["A"]
    moved = leads(panel(spark, **values | {"MORE": [v + 1000 for v in values["A"]], "LESS": [-v for v in values["A"]]}))
    assert moved["MORE"] == (lead, correlation, months) and moved["LESS"] == (lead, -correlation, months)
    assert leads(panel(spark, **values), "ABSENT") == {}


def test_a_repeating_year_becomes_constant(spark):
    year = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0, 8.0]
    draw = random.Random(6)
    wild = [k + draw.random() for k in range(31)]
    rows = [(s, month(k), v) for s, vs in {"YEARLY": year * 3, "WILD": wild, "SHORT": year + year[:11], "DAILY": year * 3, "ADJUSTED": year * 3}.items() for k, v in enumerate(vs)]
    described = {"YEARLY": ("Monthly, End of Month", "Not Seasonally Adjusted"), "WILD": ("Monthly", "Not Seasonally Adjusted"), "SHORT": ("Monthly", "Not Seasonally Adjusted"),
                 "DAILY": ("Daily", "Not Seasonally Adjusted"), "ADJUSTED": ("Monthly", "Seasonally Adjusted")}
    dim = spark.createDataFrame([(s, s, None, f, a, None, None, None) for s, (f, a) in described.items()], schemas.DIM_SERIES)
    found = {}
    for r in monthly.seasonally_adjusted(facts(spark, rows), dim, AS_OF).collect():
        found.setdefault(r.series_id, {})[r.month] = r.adjusted
    assert found.keys() == {"YEARLY", "WILD"}
    assert all(math.isclose(v, sum(year) / 12) for v in found["YEARLY"].values())
    trend = {k: (wild[k - 6] / 2 + sum(wild[k - 5:k + 6]) + wild[k + 6] / 2) / 12 for k in range(6, 25)}
    raw = [statistics.mean(wild[k] - trend[k] for k in trend if k % 12 == m) for m in range(12)]
    assert all(math.isclose(found["WILD"][month(k)], v - raw[k % 12] + statistics.mean(raw)) for k, v in enumerate(wild))


def described(spark, **columns):
    return spark.createDataFrame([(s, s, units, None, None, category, None, None) for s, (units, category) in columns.items()], schemas.DIM_SERIES)


def test_money_is_shown_in_prices_of_the_newest_month(spark):
    values = {"CPIAUCSL": [100.0, 0.0, 125.0, 200.0], "PAY": [10.0, 10.0, 10.0, 10.0, 10.0], "REAL": [1.0, 1.0], "RATE": [1.0, 1.0]}
    dim = described(spark, PAY=("Billions of DOLLARS", None), REAL=("Chained 2017 Dollars", None), RATE=(None, None))
    found = {(r.series_id, r.month): r.real_value for r in monthly.real_values(panel(spark, **values), dim).collect()}
    assert found == {("PAY", month(0)): 20.0, ("PAY", month(2)): 16.0, ("PAY", month(3)): 10.0}


def test_diffusion_counts_rising_series(spark):
    values = {"A": [1, 2, 3, 4, 1], "B": [5, 5, 5, 5, 4], "C": [3, 0, 0, 2, 1], "D": [1, 2, 3], "E": [0, 0, 0, 7]}
    dim = described(spark, A=("", "Labor"), B=("", "Labor"), C=("", "labor"), E=("", None))
    indexed = lambda sign: {(r.month, r.category): (r.series, r.rising, r.falling, r.diffusion) for r in
                            monthly.diffusion_index(panel(spark, **{s: [sign * v for v in vs] for s, vs in values.items()}), dim).collect()}
    found = indexed(1)
    assert found == {(month(3), "Labor"): (2, 1, 0, 75.0), (month(4), "Labor"): (2, 0, 2, 0.0), (month(3), "labor"): (1, 0, 1, 0.0), (month(4), "labor"): (1, 1, 0, 100.0), (month(3), None): (1, 1, 0, 100.0)}
    assert indexed(-1) == {k: (n, down, up, 100 - share) for k, (n, up, down, share) in found.items()}
