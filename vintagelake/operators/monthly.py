"""Series of any frequency on a common monthly calendar, and what can be
compared once they share it.

The monthly panel has one row per series and month without holes, so the row
before is the month before.  Windows run over the months of one series, which
the calendar bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.functions.values import is_finite

MOST_MONTHS_AHEAD = 12
FEWEST_PAIRS = 12
SEASONAL_FROM_MONTHS = 24


def by_month() -> Window:
    """The months of each series in order."""
    return Window.partitionBy("series_id").orderBy("month")


def monthly_panel(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """One value per series and month: the mean of the month's finite
    observations up to ``as_of``, or in a month without any the value of the
    month before, with ``observations`` 0.

    Observations are averaged before the shuffle.  Each month then repeats
    itself up to the next one that has observations, so holes are filled
    without a join to a calendar, and nothing is filled at either end.
    """
    counted = facts.filter((F.col("observation_date") <= F.lit(as_of)) & is_finite(F.col("value")))
    months = (counted.groupBy("series_id", F.trunc("observation_date", "month").alias("_first"))
              .agg(F.round(F.avg("value"), 9).alias("value"), F.count(F.lit(1)).alias("_observations")))
    following = F.lead("_first").over(Window.partitionBy("series_id").orderBy("_first"))
    ranged = months.withColumn("_last", F.coalesce(F.add_months(following, -1), F.col("_first")))
    filled = ranged.withColumn("month", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))))
    observations = F.when(F.col("month") == F.col("_first"), F.col("_observations")).otherwise(F.lit(0))
    return filled.select("series_id", "month", "value", observations.cast("bigint").alias("observations"))


def monthly_changes(panel: DataFrame) -> DataFrame:
    """Each series' change against the month before, from its second month."""
    change = F.round(F.col("value") - F.lag("value").over(by_month()), 9)
    return panel.select("series_id", "month", change.alias("change")).filter(F.col("change").isNotNull())


def leading_indicators(panel: DataFrame, target: str = "UNRATE") -> DataFrame:
    """How many months ahead of ``target`` each other series moves: the lead,
    from 0 to 12 months, at which their monthly changes correlate most.

    The target's changes form a small table, one row per month with a column
    for each lead, so that one pass over the other series correlates them at
    all leads at once.  A lead with fewer than 12 pairs, or where one side
    never varies, is left out; the shortest of equally good leads counts.
    """
    leads = range(MOST_MONTHS_AHEAD + 1)
    is_target = F.col("series_id") == F.lit(target)
    later = (monthly_changes(panel.filter(is_target))
             .select("month", "change", F.explode(F.array(*map(F.lit, leads))).alias("_lead"))
             .groupBy(F.expr("add_months(month, -_lead)").alias("month"))
             .agg(*[F.max(F.when(F.col("_lead") == k, F.col("change"))).alias(f"_t{k}") for k in leads]))
    # One row per calendar month of a single series.
    paired = monthly_changes(panel.filter(~is_target)).join(F.broadcast(later), "month")

    def measures(k: int) -> list[Column]:
        own, other = F.when(F.col(f"_t{k}").isNotNull(), F.col("change")), F.col(f"_t{k}")
        spread = F.nullif(F.stddev_pop(own) * F.stddev_pop(other), F.lit(0.0))
        return [F.round(F.covar_pop(own, other) / spread, 6).alias(f"_c{k}"), F.count(own).alias(f"_n{k}")]

    correlated = paired.groupBy("series_id").agg(*[m for k in leads for m in measures(k)])
    found = F.array_max(F.array(*[
        F.when((F.col(f"_n{k}") >= FEWEST_PAIRS) & F.col(f"_c{k}").isNotNull(),
               F.struct(F.abs(f"_c{k}").alias("size"), F.lit(-k).alias("back"), F.col(f"_c{k}").alias("correlation"),
                        F.col(f"_n{k}").alias("months"))) for k in leads]))
    return (correlated.select("series_id", found.alias("_best")).filter(F.col("_best").isNotNull())
            .select("series_id", (-F.col("_best.back")).alias("lead_months"), "_best.correlation", "_best.months"))


def seasonally_adjusted(facts: DataFrame, dim: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly series that are delivered unadjusted, without their yearly
    pattern.

    The trend is a centred mean over a year whose two end months count half.
    What the values deviate from it on average in each calendar month, less
    the mean of all twelve deviations, is the pattern to remove.  Series of
    less than 24 months are left out.  All steps share one window per series.
    """
    unadjusted = dim.filter(F.col("frequency").startswith("Monthly") & (F.col("seasonal_adjustment") == "Not Seasonally Adjusted"))
    panel = monthly_panel(facts.join(unadjusted.select("series_id"), "series_id", "left_semi"), as_of)
    whole = Window.partitionBy("series_id")
    before, after = F.lag("value", 6).over(by_month()), F.lead("value", 6).over(by_month())
    year = before / 2 + F.sum("value").over(by_month().rowsBetween(-5, 5)) + after / 2
    deviating = panel.select("series_id", "month", "value", (F.col("value") - year / 12).alias("_deviation"),
                             F.count(F.lit(1)).over(whole).alias("_months")).filter(F.col("_months") >= SEASONAL_FROM_MONTHS)
    calendar_month = F.month("month")
    pattern = F.array(*[F.avg(F.when(calendar_month == k, F.col("_deviation"))).over(whole) for k in range(1, 13)])
    mean = F.aggregate("_pattern", F.lit(0.0), lambda total, part: total + part) / 12
    return (deviating.withColumn("_pattern", pattern)
            .select("series_id", "month", "value", (F.col("value") - (F.get("_pattern", calendar_month - 1) - mean)).alias("adjusted")))


def real_values(panel: DataFrame, dim: DataFrame, prices: str = "CPIAUCSL") -> DataFrame:
    """Series measured in money at the prices of the newest month of
    ``prices``, so that growth can be told from inflation.

    These are the series whose units name dollars, but not chained ones, which
    are constant prices already.  Months without a positive price level are
    left out.
    """
    units = F.lower("units")
    money = dim.filter(units.contains("dollars") & ~units.contains("chained")).select("series_id")
    base = F.max_by("value", "month").over(Window.partitionBy("series_id"))
    # One row per calendar month of a single series.
    levels = (panel.filter(F.col("series_id") == F.lit(prices)).select("month", F.col("value").alias("_level"), base.alias("_base"))
              .filter(F.col("_level") > 0))
    return (panel.join(money, "series_id", "left_semi").join(F.broadcast(levels), "month")
            .select("series_id", "month", "value", (F.col("value") * F.col("_base") / F.col("_level")).alias("real_value")))


def diffusion_index(panel: DataFrame, dim: DataFrame, months: int = 3) -> DataFrame:
    """How broad an upswing is: for each month and category, the share of series
    above their value ``months`` earlier, unchanged ones counting half.

    Series without a category form one of their own.  Only counts of series
    are shuffled by month."""
    before = F.lag("value", months).over(by_month())
    moved = panel.select("series_id", "month", F.signum(F.col("value") - before).alias("_move")).filter(F.col("_move").isNotNull())
    counted = moved.join(dim.select("series_id", "category"), "series_id", "left").groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("series"), F.count_if(F.col("_move") > 0).alias("rising"), F.count_if(F.col("_move") < 0).alias("falling"))
    unchanged = F.col("series") - F.col("rising") - F.col("falling")
    return counted.withColumn("diffusion", 100 * (F.col("rising") + unchanged / 2) / F.col("series"))
