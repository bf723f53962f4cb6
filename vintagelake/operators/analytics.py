"""Time-series analytics over the fact table.

Every window is partitioned by series, so a series' history is the largest
unit one task sees; the fact table holds one row per series and date, so
that unit is bounded by the calendar however many series there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.functions.values import percent_change

def by_series() -> Window:
    """Rows of each series in date order."""
    return Window.partitionBy("series_id").orderBy("observation_date")


def _with_metadata(df: DataFrame, dim: DataFrame | None, columns: Sequence[str]) -> DataFrame:
    """Left-join dimension attributes by series id; NULL without a row."""
    if dim is None:
        for c in columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
        return df
    return df.join(dim.select("series_id", *columns), "series_id", "left")


def latest_values(facts: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Newest non-NULL observation of every series, with its metadata.

    NULL values are ignored, so a newest NULL gives the previous value; NaN
    counts as a value.  ``max_by`` is an ordinary aggregate, so partial
    results combine on the map side before the shuffle.
    """
    newest = (facts.filter(F.col("value").isNotNull())
              .groupBy("series_id")
              .agg(F.max("observation_date").alias("observation_date"),
                   F.max_by("value", "observation_date").alias("value")))
    out = _with_metadata(newest, dim, ["title", "units", "frequency", "category"])
    return out.select("series_id", "title", "units", "frequency", "category", "observation_date", "value")


def rolling_avg(facts: DataFrame, dim: DataFrame | None = None, periods: Sequence[int] = (3, 6, 12)) -> DataFrame:
    """Trailing means over the last n observations of every series (rows,
    not months).  NULL values are removed first; early rows average what
    exists.  All frames share one ordering, so Spark sorts once."""
    rows = facts.filter(F.col("value").isNotNull()).select("series_id", "observation_date", "value")
    for n in periods:
        rows = rows.withColumn(f"rolling_{n}p", F.avg("value").over(by_series().rowsBetween(1 - n, 0)))
    out = _with_metadata(rows, dim, ["title", "frequency"])
    return out.select("series_id", "title", "frequency", "observation_date", "value",
                      *[f"rolling_{n}p" for n in periods])


def yoy_change(facts: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Percent change of every observation against the same calendar date a
    year earlier, where both values exist.

    The current date is moved back a year (29 February looks back to 28
    February, so two rows can share one prior) and matched exactly, so a
    weekly series on a fixed weekday has no pairs.  The join key includes the
    date, so a long series spreads over many tasks.
    """
    values = facts.filter(F.col("value").isNotNull())
    current = values.select("series_id", "observation_date", "value",
                            F.add_months("observation_date", -12).alias("_prior_date"))
    prior = values.select("series_id", F.col("observation_date").alias("_prior_date"),
                          F.col("value").alias("value_prior_year"))
    pairs = current.join(prior, ["series_id", "_prior_date"], "inner")
    pairs = pairs.withColumn("yoy_pct_change", percent_change(F.col("value"), F.col("value_prior_year")))
    out = _with_metadata(pairs, dim, ["title", "units", "frequency"])
    return out.select("series_id", "title", "units", "frequency", "observation_date", "value",
                      "value_prior_year", "yoy_pct_change")


def latest_yoy_by_series(facts: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Each series' newest row of :func:`yoy_change`, whatever its change."""
    yoy = yoy_change(facts, None)
    cols = ["observation_date", "value", "value_prior_year", "yoy_pct_change"]
    newest = (yoy.groupBy("series_id")
              .agg(F.max(F.struct(*cols)).alias("_n"))
              .select("series_id", *[F.col(f"_n.{c}").alias(c) for c in cols]))
    out = _with_metadata(newest, dim, ["title", "units", "frequency"])
    return out.select("series_id", "title", "units", "frequency", *cols)


def yield_curve(facts: DataFrame, long: str = "DGS10", short: str = "DGS2", spread: str = "T10Y2Y") -> DataFrame:
    """Long rate, short rate and the published spread on dates all three
    series have a row (values may be NULL), with an inversion flag.

    One filtered scan and one grouping by date replace two self-joins; the
    spread is the spread series' own value, never recomputed.
    """
    sid = F.col("series_id")

    def present(s):
        return F.max(F.when(sid == F.lit(s), F.lit(1))).isNotNull()

    def value_of(s):
        return F.max(F.when(sid == F.lit(s), F.col("value")))

    by_date = (facts.filter(sid.isin(long, short, spread))
               .groupBy("observation_date")
               .agg((present(long) & present(short) & present(spread)).alias("_all"),
                    value_of(long).alias("rate_10y"), value_of(short).alias("rate_2y"),
                    value_of(spread).alias("spread")))
    inverted = F.when(F.col("spread").isNull(), F.lit(None).cast("boolean")).otherwise(
        ~F.isnan("spread") & (F.col("spread") < F.lit(0.0)))
    return (by_date.filter("_all")
            .select("observation_date", "rate_10y", "rate_2y", "spread", inverted.alias("inverted")))
