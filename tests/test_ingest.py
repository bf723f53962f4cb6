"""Cleaning, batches, watermarks and incremental slices."""

import datetime as dt
import math

from helpers import D, facts, rows
from vintagelake import schemas
from vintagelake.operators import ingest


def parsed(spark, items):
    return spark.createDataFrame([("r1", s, d, v) for s, d, v in items], schemas.PARSED_OBSERVATIONS)


def test_cleaning_keeps_repeats_and_order_of_columns(spark):
    rows_sent = [("B", D(2024, 3, 31), "7"), ("A", D(2024, 1, 1), "."), ("B", D(2024, 3, 31), "7"), (None, D(2024, 1, 1), "1"), ("A", None, "2")]
    out = ingest.clean_observations(parsed(spark, rows_sent))
    assert rows(out) == sorted([("B", D(2024, 3, 31), 7.0), ("B", D(2024, 3, 31), 7.0), (None, D(2024, 1, 1), 1.0), ("A", None, 2.0)], key=repr)
    assert out.schema == schemas.CLEAN_OBSERVATIONS and ingest.clean_observations(parsed(spark, [])).schema == schemas.CLEAN_OBSERVATIONS


def test_only_well_formed_numbers_parse(spark):
    texts = ["", "n/a", "1,000", "1d", "1e3", " 3.5", "0x1p3", "−1", "-", "1.", ".5", "+2", "-3.5E-1",
             "NaN", "-nan", "inf", "-Infinity", "+INF", None]
    out = ingest.clean_observations(parsed(spark, [("X", D(2024, 1, i + 1), t) for i, t in enumerate(texts)]))
    got = {r["observation_date"].day - 1: r["value"] for r in out.collect()}
    values = {texts[i]: v for i, v in got.items()}
    assert set(values) == {"1e3", "1.", ".5", "+2", "-3.5E-1", "NaN", "-nan", "inf", "-Infinity", "+INF"}
    assert values["1e3"] == 1000.0 and values["-3.5E-1"] == -0.35
    assert math.isnan(values["-nan"]) and values["+INF"] == math.inf and values["-Infinity"] == -math.inf


def test_equal_prints_give_equal_values_and_batch_collapses(spark):
    clean = ingest.clean_observations(parsed(spark, [("X", D(2024, 1, 1), "3.7"), ("X", D(2024, 1, 1), "3.70"),
                                                      ("X", D(2024, 1, 2), "0"), ("X", D(2024, 1, 2), "-0"),
                                                      ("X", D(2024, 1, 3), "NaN"), ("X", D(2024, 1, 3), "nan"),
                                                      ("X", D(2024, 1, 4), "1"), ("X", D(2024, 1, 4), "2")]))
    batch = {r["observation_date"].day: r["value"] for r in ingest.clean_batch(clean).collect()}
    assert batch[1] == 3.7 and batch[2] == 0.0 and math.copysign(1, batch[2]) == 1 and math.isnan(batch[3])
    assert 4 not in batch  # conflicting values within one batch are left out


def test_watermarks_count_every_row(spark):
    f = facts(spark, [("A", D(2024, 1, 1), 1.0), ("A", D(2030, 1, 1), None), ("B", D(2024, 5, 1), float("nan"))])
    assert rows(ingest.series_watermarks(f)) == [("A", D(2030, 1, 1)), ("B", D(2024, 5, 1))]


def test_slice_is_inclusive_and_unseen_series_keep_history(spark):
    wm = spark.createDataFrame([("A", D(2024, 2, 1))], "series_id string, watermark date")
    obs = parsed(spark, [("A", D(2024, 1, 1), "1"), ("A", D(2024, 2, 1), "."), ("A", D(2024, 3, 1), "x"),
                         ("B", D(2020, 1, 1), "1")])
    kept = rows(ingest.incremental_slice(obs, wm), "series_id", "observation_date")
    assert kept == [("A", D(2024, 2, 1)), ("A", D(2024, 3, 1)), ("B", D(2020, 1, 1))]
    assert ingest.incremental_slice(obs, wm, backfill=True).count() == 4
