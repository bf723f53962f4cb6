"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import json

from vintagelake import schemas

D = dt.date
TS = dt.datetime(2024, 6, 1, 12, 0, 0)


def obs_body(points) -> str:
    return json.dumps({"count": len(points), "observations": [{"date": d, "value": v} for d, v in points]})


def meta_body(series_id, title="Unemployment Rate", units="Percent", frequency="Monthly",
              seasonal_adjustment="Seasonally Adjusted", notes=None, drop=()) -> str:
    item = {"id": series_id, "title": title, "units": units, "frequency": frequency,
            "seasonal_adjustment": seasonal_adjustment, "notes": notes}
    for k in drop:
        item.pop(k)
    return json.dumps({"seriess": [item]})


def responses(spark, rows):
    """rows: (run_id, series_id, kind, http_status, fetched_at, body)"""
    return spark.createDataFrame([(r, s, k, st, f, None, b) for r, s, k, st, f, b in rows], schemas.API_RESPONSES)


def facts(spark, rows):
    """rows: (series_id, date, value[, is_revised[, loaded_at]])"""
    full = []
    for r in rows:
        r = tuple(r) + (False, TS)[len(r) - 3:] if len(r) < 5 else tuple(r)
        full.append(r)
    return spark.createDataFrame(full, schemas.FACT_OBSERVATIONS)


def series(spark, series_id, values, start=D(2024, 1, 1), step_days=None):
    """Facts of one series: monthly (or every step_days) dates from start."""
    out = []
    d = start
    for v in values:
        out.append((series_id, d, v))
        if step_days:
            d = d + dt.timedelta(days=step_days)
        else:
            d = D(d.year + (d.month // 12), d.month % 12 + 1, 1)
    return facts(spark, out)


def rows(df, *cols):
    cols = cols or df.columns
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=repr)
