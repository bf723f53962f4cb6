"""Recession signals: per-series flags, their alignment on the spread's
dates, and the episodes and transitions derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.rows import global_positions, with_previous
from vintagelake.functions.values import flag, greater, less
from vintagelake.operators.analytics import by_series

RISK_LEVELS = ((2, "ELEVATED"), (1, "WATCH"), (0, "NORMAL"))


def _series_rows(facts: DataFrame, series: str | None) -> DataFrame:
    rows = facts.select("series_id", "observation_date", "value")
    return rows if series is None else rows.filter(F.col("series_id") == F.lit(series))


def threshold_signal(facts: DataFrame, series: str | None = "T10Y2Y", below: float = 0.0) -> DataFrame:
    """1 where the value is strictly below ``below``, else 0 (NULL and NaN
    give 0).  On the 10-year minus 2-year spread this is the inverted-curve
    signal."""
    rows = _series_rows(facts, series)
    return rows.select("series_id", "observation_date",
                       flag(less(F.col("value"), F.lit(float(below)))).alias("flag"))


def momentum_signal(facts: DataFrame, series: str | None = "UNRATE", lag: int = 3) -> DataFrame:
    """1 where the value exceeds the value ``lag`` rows earlier in the
    series, else 0.  NULL rows take up a position; the first ``lag`` rows and
    comparisons with NULL or NaN give 0.  On the unemployment rate this is the
    rising-unemployment signal."""
    rows = _series_rows(facts, series)
    earlier = F.lag("value", lag).over(by_series())
    return rows.select("series_id", "observation_date",
                       flag(greater(F.col("value"), earlier)).alias("flag"))


def surge_signal(facts: DataFrame, series: str | None = "ICSA", window: int = 52, ratio: float = 1.15) -> DataFrame:
    """1 where the value exceeds ``ratio`` times the mean of the non-NULL
    values among the current row and the ``window - 1`` rows before it, else
    0.  On initial jobless claims this is the claims-elevated signal."""
    rows = _series_rows(facts, series)
    trailing = F.avg("value").over(by_series().rowsBetween(1 - window, 0))
    return rows.select("series_id", "observation_date",
                       flag(greater(F.col("value"), F.lit(float(ratio)) * trailing)).alias("flag"))


def risk_level(score):
    out = None
    for threshold, label in RISK_LEVELS:
        cond = score >= F.lit(threshold)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def recession_signals(facts: DataFrame, spread: str = "T10Y2Y", unemployment: str = "UNRATE",
                      claims: str = "ICSA") -> DataFrame:
    """Three recession flags on the dates of the spread series, their sum
    and a risk level.

    Each flag is computed over its own series' whole history first; the
    other two are then taken only from a row on exactly the same date (0
    otherwise), with nothing carried forward.  The three flag sets are
    aligned by one grouping on the date instead of two joins.
    """
    parts = (threshold_signal(facts, spread).withColumn("_role", F.lit(0))
             .unionByName(momentum_signal(facts, unemployment).withColumn("_role", F.lit(1)))
             .unionByName(surge_signal(facts, claims).withColumn("_role", F.lit(2))))

    def role_flag(r):
        return F.coalesce(F.max(F.when(F.col("_role") == F.lit(r), F.col("flag"))), F.lit(0)).cast("int")

    by_date = (parts.groupBy("observation_date")
               .agg(F.max(F.when(F.col("_role") == F.lit(0), F.lit(1))).alias("_has_spread"),
                    role_flag(0).alias("yield_curve_inverted"),
                    role_flag(1).alias("unemployment_rising"),
                    role_flag(2).alias("claims_elevated"))
               .filter(F.col("_has_spread").isNotNull()))
    score = (F.col("yield_curve_inverted") + F.col("unemployment_rising") + F.col("claims_elevated")).cast("int")
    return by_date.select("observation_date", "yield_curve_inverted", "unemployment_rising",
                          "claims_elevated", score.alias("signal_score"), risk_level(score).alias("risk_level"))


def risk_level_transitions(signals: DataFrame) -> DataFrame:
    """Dates on which the risk level differs from the previous row's (the
    first row never counts).  Each row is joined to the one before it in date
    order (see :func:`vintagelake.functions.rows.with_previous`)."""
    paired = with_previous(signals.select("observation_date", "risk_level", "signal_score"),
                           [F.col("observation_date").asc()], ["risk_level"])
    return (paired.filter(F.col("previous_risk_level").isNotNull()
                          & (F.col("previous_risk_level") != F.col("risk_level")))
            .select("observation_date", F.col("previous_risk_level").alias("from_level"),
                    F.col("risk_level").alias("to_level"), "signal_score"))


def inversion_episodes(curve: DataFrame) -> DataFrame:
    """Spells of consecutive inverted rows of the yield curve (consecutive
    in date order, whatever the calendar gap), with their length and deepest
    spread.

    Gaps and islands: a row's position among all rows minus its position
    among inverted rows is constant within a spell.  Both positions come from
    range-partitioned numberings, never from one task ordering every date.
    """
    by_date = [F.col("observation_date").asc()]
    inverted = F.coalesce(F.col("inverted"), F.lit(False))
    ranked = global_positions(curve.select("observation_date", "spread", inverted.alias("_inv")), by_date, "_pos")
    spells = global_positions(ranked.filter("_inv"), by_date, "_inv_pos").withColumn(
        "_island", F.col("_pos") - F.col("_inv_pos"))
    return (spells.groupBy("_island")
            .agg(F.min("observation_date").alias("start_date"), F.max("observation_date").alias("end_date"),
                 F.count(F.lit(1)).alias("days"), F.min("spread").alias("min_spread"))
            .select("start_date", "end_date", "days", "min_spread"))
