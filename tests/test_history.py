"""Versions of the facts, data as known at month ends, and the audit of the
facts, against plain replays of small raw tables."""

import datetime as dt
import random

from helpers import D, facts
from vintagelake import schemas
from vintagelake.operators import history

V = [dt.datetime(2024, m, d, 9) for m, d in ((1, 5), (1, 31), (2, 29), (4, 2), (5, 20))]


def tables(spark, rows, running=()):
    raw = spark.createDataFrame([(s, d, v, at, run) for s, d, v, at, run in rows], schemas.RAW_OBSERVATIONS)
    runs = spark.createDataFrame([(r, V[0], None, None, None, "running", None, None) for r in running], schemas.PIPELINE_RUNS)
    return raw, runs


def random_rows(seed, n=400):
    draw = random.Random(seed)
    made = []
    for _ in range(n):
        k = draw.randrange(len(V))
        made.append((draw.choice("AB"), D(2024, draw.randrange(1, 8), draw.choice([1, 28])), draw.choice(["1", "1.0", "2", "NaN", ".", "-0", "0"]), V[k], f"r{k}{draw.choice('xy')}"))
    return made


def test_a_value_that_returns_is_a_new_version(spark):
    day = D(2024, 1, 1)
    raw, runs = tables(spark, [("A", day, v, at, f"r{k}") for k, (v, at) in enumerate(zip(["3.7", "3.70", "4", ".", "3.7"], V))]
                       + [("A", day, "9", V[2], "crashed")], ["crashed"])
    found = sorted(tuple(r) for r in history.observation_versions(raw, runs).collect())
    assert found == [("A", day, 1, 3.7, V[0], V[2]), ("A", day, 2, 4.0, V[2], V[4]), ("A", day, 3, 3.7, V[4], None)]


def test_audit_names_the_first_problem(spark):
    day = [D(2024, k, 1) for k in range(1, 8)]
    raw, runs = tables(spark, [("A", d, "1", V[0], "r0") for d in day] + [("A", day[3], "2", V[1], "r1"), ("A", day[4], "2", V[1], "r1"), ("A", day[5], "nan", V[1], "r1")])
    stored = facts(spark, [("A", day[1], None), ("A", day[2], 1.0), ("A", day[3], 1.0), ("A", day[4], 2.0, None), ("A", day[5], float("nan"), True),
                           ("A", day[6], 1.0, True), ("ONLY FACTS", day[0], 1.0)])
    found = sorted(tuple(r) for r in history.audit_facts_against_raw(stored, raw, runs).collect())
    assert found == [("A", day[0], "missing", None, 1.0), ("A", day[1], "value", None, 1.0), ("A", day[3], "value", 1.0, 2.0), ("A", day[4], "flag", 2.0, 2.0)]
