"""Raw-layer replays checked against brute force, and the distinct-count
estimate against its error bound."""

import datetime as dt
import math
from collections import defaultdict

from helpers import D
from vintagelake.operators import reports

V1, V2, V3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def raw_rows():
    return [
        ("A", D(2023, 12, 1), "1.0", V1, "r1"), ("A", D(2023, 12, 1), "1.0", V1, "r1"),   # retried append
        ("A", D(2023, 12, 1), "2", V2, "r2"), ("A", D(2023, 12, 1), ".", V3, "r3"),        # '.' never retracts
        ("A", D(2024, 1, 1), "3.7", V1, "r1"), ("A", D(2024, 1, 1), "3.70", V2, "r2"),     # same value
        ("B", D(2024, 1, 1), "5", V1, "r1"), ("B", D(2024, 1, 1), "6", V2, "r2"), ("B", D(2024, 1, 1), "5", V3, "r3"),
        ("B", D(2024, 2, 1), "1", V2, "r2"), ("B", D(2024, 2, 1), "9", V2, "r2"),          # two values in one vintage
        ("C", D(2024, 1, 1), "NaN", V1, "r1"), ("C", D(2024, 1, 1), "nan", V2, "r2"),
        ("D", D(2024, 1, 1), "7", V3, "crashed"), ("E", D(2024, 1, 1), "n/a", V1, "r1"),
    ]


def brute_force_history(rows):
    import re
    pattern = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    per = defaultdict(dict)
    for s, d, v, vd, run in rows:
        if v is not None and pattern.match(v):
            x = float(v)
        elif v is not None and v.lower() in ("nan", "+nan", "-nan"):
            x = math.nan
        else:
            continue
        key, vintage = (s, d), (vd, run)
        old = per[key].get(vintage)
        per[key][vintage] = x if old is None else (x if (math.isnan(x) or x > old) else old)
    out = {}
    for key, vint in per.items():
        seq = [vint[k] for k in sorted(vint)]
        same = lambda a, b: (math.isnan(a) and math.isnan(b)) or a == b
        distinct = []
        for x in seq:
            if not any(same(x, y) for y in distinct):
                distinct.append(x)
        revisions = sum(1 for a, b in zip(seq, seq[1:]) if not same(a, b))
        out[key] = (len(seq), len(distinct), revisions, seq[0], seq[-1], max(vint)[0])
    return out


def test_approximate_series_count_is_within_five_percent(spark):
    n_series = 4000
    f = spark.range(n_series * 3).selectExpr(
        "concat('S', cast(id % 4000 as string)) as series_id", "date'2024-01-01' + cast(id div 4000 as int) as observation_date",
        "cast(id as double) as value", "false as is_revised", "timestamp_ntz'2024-06-01 00:00:00' as loaded_at")
    dim = spark.range(n_series).selectExpr(
        "concat('S', cast(id as string)) as series_id", "'t' as title", "null as units", "null as frequency",
        "null as seasonal_adjustment", "case when id % 10 < 7 then 'Labor' when id % 10 < 9 then 'Rates' end as category",
        "null as notes", "null as last_updated")
    exact = {"Labor": 2800, "Rates": 800, None: 400}
    got = {r["category"]: r["approx_series"] for r in reports.approx_series_by_category(f, dim).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def _brute_force_stale(raw, runs, n):
    import re
    pattern = re.compile(r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$")
    ok = {r for r, status in runs if status == "success"}
    per = defaultdict(dict)
    for s, d, v, vd, run in raw:
        if s is None or d is None or run not in ok:
            continue
        newest = per[s].get((vd, run))
        if v is not None and pattern.match(v):
            newest = d if newest is None else max(newest, d)
        per[s][(vd, run)] = newest
    out = []
    for s, by_run in per.items():
        watermark, advances, last_vintage = None, [], None
        for pos, key in enumerate(sorted(by_run), start=1):
            if by_run[key] is not None and (watermark is None or by_run[key] > watermark):
                watermark, last_vintage = by_run[key], key[0]
                advances.append(pos)
        stretches = [b - a - 1 for a, b in zip(advances, advances[1:])]
        since = len(by_run) - (advances[-1] if advances else 0)
        longest = max(stretches, default=0)
        if since >= n and since > longest:
            out.append((s, watermark, last_vintage, since, longest, len(by_run)))
    return sorted(out, key=repr)
