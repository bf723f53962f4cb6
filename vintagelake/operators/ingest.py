"""Incremental extraction and cleaning of decoded observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.values import normalized, parses, to_double
from vintagelake.sources import payloads


def series_watermarks(facts: DataFrame) -> DataFrame:
    """Newest stored observation date per series, whatever its value: the
    date the next incremental fetch starts from.  A grouped ``max`` combines
    partial maxima before the shuffle, so a large series costs no more than
    a small one."""
    return facts.groupBy("series_id").agg(F.max("observation_date").alias("watermark"))


def incremental_slice(observations: DataFrame, watermarks: DataFrame, backfill: bool = False) -> DataFrame:
    """Keep the decoded observations at or after their series' watermark.

    The boundary is inclusive, so a revised last point is caught; a series
    with no watermark, or a backfill, keeps its full history.  Values are not
    looked at, so ``"."`` rows stay.
    """
    if backfill:
        return observations.select("run_id", "series_id", "observation_date", "value")
    return (observations.join(watermarks, "series_id", "left")
            .filter(F.col("watermark").isNull() | (F.col("observation_date") >= F.col("watermark")))
            .select("run_id", "series_id", "observation_date", "value"))


def clean_observations(rows: DataFrame) -> DataFrame:
    """Turn value text into doubles and drop every row that does not parse
    (the ``"."`` marker, blanks, thousands separators, ``"n/a"``...).  NaN and
    the infinities stay; repeats are kept."""
    return (rows.filter(parses(F.col("value")))
            .select("series_id", "observation_date", to_double(F.col("value")).alias("value")))


def clean_batch(clean: DataFrame) -> DataFrame:
    """The batch a run merges: one row per key.  Identical rows collapse;
    a key given two different values in one batch is left out (see
    :func:`batch_key_conflicts`).  0 and -0 are one value, as are NaNs."""
    v = normalized(F.col("value"))
    return (clean.groupBy("series_id", "observation_date")
            .agg(F.min(v).alias("_low"), F.max(v).alias("value"))
            .filter(F.col("_low").eqNullSafe(F.col("value")))
            .drop("_low"))


def batch_key_conflicts(responses: DataFrame) -> DataFrame:
    """Keys that one run's chosen observations give more than one distinct
    parsed value, with the number of values and their range (NaN largest)."""
    chosen = payloads.choose_responses(responses.filter(F.col("kind") == F.lit(payloads.OBSERVATIONS)))
    rows = payloads.chosen_observations(chosen)
    parsed = (rows.filter(parses(F.col("value")))
              .select("run_id", "series_id", "observation_date", normalized(to_double(F.col("value"))).alias("value")))
    return (parsed.groupBy("run_id", "series_id", "observation_date")
            .agg(F.count_distinct("value").alias("n_values"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"))
            .filter(F.col("n_values") > 1))


def enrich_category(metadata: DataFrame, series: DataFrame) -> DataFrame:
    """Attach the catalog category to decoded metadata; NULL when the series
    is not in the catalog.  ``series`` is the output of
    :func:`vintagelake.sources.catalog.select_series`."""
    cats = series.select("series_id", F.col("category").alias("_category"))
    return (metadata.join(cats, "series_id", "left")
            .withColumn("category", F.col("_category"))
            .select("run_id", "series_id", "title", "units", "frequency", "seasonal_adjustment",
                    "category", "notes", "last_updated"))


def stamp_raw(sliced: DataFrame, run_id: str, vintage) -> DataFrame:
    """The raw audit rows a run appends: every sliced observation, value text
    as sent, stamped with the run id and the run's start as vintage."""
    return sliced.select("series_id", "observation_date", "value",
                         F.lit(vintage).cast("timestamp_ntz").alias("vintage_date"),
                         F.lit(run_id).alias("run_id"))
