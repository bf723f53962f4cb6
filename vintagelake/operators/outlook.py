"""What comes next: forecasts of every series, when new observations are due,
and how well recessions can be told in advance.

Windows run over the months or observation dates of one series, which the
calendar bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.functions.values import parses
from vintagelake.operators.monthly import by_month
from vintagelake.operators.signals import momentum_signal, surge_signal, threshold_signal

FORECAST_FROM_MONTHS = 24
FORECAST_METHODS = ("last", "drift", "seasonal")
FEWEST_RELEASES = 3
SPREAD, JOBLESS, CLAIMS, RECESSION = "T10Y2Y", "UNRATE", "ICSA", "RECPROUSM156N"
RECESSION_FROM = 30.0
# Weight of the sum of squared coefficients beside the mean log loss.
SHRINKAGE = 0.01


def forecast_series(panel: DataFrame) -> DataFrame:
    """The next twelve months of every series of at least 24 months, by the
    simple method that has predicted it best so far.

    ``last`` repeats the newest value, ``drift`` goes on with the mean monthly
    change since the first month, and ``seasonal`` repeats the past year.
    Each month from the twelfth on predicts up to twelve later ones; the method
    with the smallest mean absolute error wins, the simplest one on a tie.
    Series stay on one partitioning by ``series_id`` throughout.
    """
    position = F.row_number().over(by_month())
    drift = (F.col("value") - F.first("value").over(by_month())) / F.nullif(position - 1, F.lit(0))
    steps = range(1, 13)
    origins = panel.select("series_id", "month", "value", position.alias("_position"), drift.alias("_drift"),
                           *[F.lag("value", 12 - k).over(by_month()).alias(f"_year{k}") for k in steps],
                           *[F.lead("value", k).over(by_month()).alias(f"_ahead{k}") for k in steps]).filter(F.col("_position") >= 12)

    def predicted(ahead, year_before):
        """Each method's value ``ahead`` months (from 1) after the origin."""
        return F.col("value"), F.col("value") + ahead * F.col("_drift"), year_before

    def total(columns):
        """The sum of what is not NULL, 0.0 without any."""
        return sum((F.coalesce(c, F.lit(0.0)) for c in columns), F.lit(0.0))

    # The newest month has nothing ahead; it stays as the origin of the forecast.
    missed = zip(*[[F.abs(F.col(f"_ahead{k}") - p) for p in predicted(F.lit(k), F.col(f"_year{k}"))] for k in steps])
    tests = F.sum(total(F.col(f"_ahead{k}").isNotNull().cast("double") for k in steps))
    errors = [F.round(F.sum(total(m)) / F.nullif(tests, F.lit(0.0)), 9) for m in missed]
    newest = F.max_by(F.struct("month", "value", "_drift", F.array(*[f"_year{k}" for k in steps]).alias("_year")), "month")
    best = F.array_min(F.array(*[F.struct(F.col(f"_e{k}").alias("error"), F.lit(k).alias("k")) for k in range(len(errors))]))
    judged = (origins.groupBy("series_id").agg(F.max("_position").alias("_months"), newest.alias("_newest"),
                                               *[e.alias(f"_e{k}") for k, e in enumerate(errors)])
              .filter(F.col("_months") >= FORECAST_FROM_MONTHS).select("series_id", "_newest.*", best.alias("_best")))
    forecast = F.get(F.array(*predicted(F.col("_step"), F.get("_year", F.col("_step") - 1))), F.col("_best.k"))
    return (judged.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(12))))
            .select("series_id", F.add_months("month", F.col("_step")).alias("month"),
                    F.get(F.array(*map(F.lit, FORECAST_METHODS)), F.col("_best.k")).alias("method"),
                    F.round(forecast, 9).alias("forecast"), F.col("_best.error").alias("mean_abs_error")))


def release_calendar(raw: DataFrame, dim: DataFrame, today: dt.date) -> DataFrame:
    """When the next observation of every series is due, and whether it is
    overdue ``today``.

    A release is an observation date newer than all that earlier vintages of
    its series sent; its delay is the time from that date to the vintage that
    brought it.  The date after the newest release follows from the series'
    frequency, and the median delay is added to it.  Series with fewer than
    three releases are left out, and those of another frequency have no due
    date.  Raw rows shrink to one per observation before windows run.
    """
    known = raw.filter(parses(F.col("value")) & (F.col("observation_date") <= F.to_date("vintage_date")))
    first_sent = known.groupBy("series_id", "observation_date").agg(F.min("vintage_date").alias("_sent"))
    numbered = first_sent.withColumn("_vintage", F.dense_rank().over(Window.partitionBy("series_id").orderBy("_sent")))
    earlier = Window.partitionBy("series_id").orderBy("_vintage").rangeBetween(Window.unboundedPreceding, -1)
    releases = (numbered.withColumn("_newest", F.max("observation_date").over(earlier))
                .filter(F.col("observation_date") > F.col("_newest")))
    delays = (releases.groupBy("series_id")
              .agg(F.count(F.lit(1)).alias("_releases"), F.max("observation_date").alias("latest_date"),
                   F.median(F.date_diff(F.to_date("_sent"), "observation_date")).alias("delay_days"))
              .filter(F.col("_releases") >= FEWEST_RELEASES))
    latest, frequency = F.col("latest_date"), F.col("frequency")
    to_weekday = F.when(F.weekday(latest) == 4, 3).when(F.weekday(latest) == 5, 2).otherwise(1)
    following = (F.when(frequency.startswith("Daily"), F.date_add(latest, to_weekday))
                 .when(frequency.startswith("Weekly"), F.date_add(latest, 7))
                 .when(frequency.startswith("Monthly"), F.add_months(latest, 1))
                 .when(frequency.startswith("Quarterly"), F.add_months(latest, 3)))
    return (delays.join(dim.select("series_id", "frequency"), "series_id", "left")
            .select("series_id", "latest_date", "delay_days", following.alias("next_date"))
            .withColumn("due_on", F.date_add("next_date", F.ceil("delay_days").cast("int")))
            .withColumn("overdue", F.col("due_on") < F.lit(today)))


def signal_track_record(facts: DataFrame, panel: DataFrame) -> DataFrame:
    """How often a recession followed within a year of each recession signal,
    beside how often one followed any month.

    Judged are the months for which all three signals have data and the next
    twelve months are known.  ``elevated`` means at least two signals in one
    month.  There are always four rows; a rate over no months is NULL.
    """
    signals = {"yield_curve_inverted": threshold_signal(facts, SPREAD), "unemployment_rising": momentum_signal(facts, JOBLESS),
               "claims_elevated": surge_signal(facts, CLAIMS)}
    on = None
    for name, rows in signals.items():
        rows = rows.filter(F.col("flag") == 1).select(F.trunc("observation_date", "month").alias("month"), F.lit(name).alias("_signal"))
        on = rows if on is None else on.unionByName(rows)
    on = on.groupBy("month").agg(F.collect_set("_signal").alias("_on"))
    covered = (panel.filter(F.col("series_id").isin(SPREAD, JOBLESS, CLAIMS)).groupBy("month")
               .agg(F.count(F.lit(1)).alias("_series")).filter(F.col("_series") == len(signals)))
    year = by_month().rowsBetween(0, 11)
    followed = (panel.filter(F.col("series_id") == RECESSION)
                .select(F.add_months("month", -1).alias("month"), F.max(F.col("value") >= RECESSION_FROM).over(year).alias("_followed"),
                        F.count(F.lit(1)).over(year).alias("_known")).filter(F.col("_known") == 12))
    judged = covered.join(followed, "month").join(on, "month", "left").withColumn("_on", F.coalesce("_on", F.array().cast("array<string>")))
    shown = {name: F.array_contains("_on", name) for name in signals} | {"elevated": F.size("_on") >= 2}
    counts = judged.agg(F.count(F.lit(1)).alias("months"), F.count_if("_followed").alias("_recessions"),
                        F.array(*[F.struct(F.lit(name).alias("signal"), F.count_if(is_on).alias("on_months"),
                                           F.count_if(is_on & F.col("_followed")).alias("hits")) for name, is_on in shown.items()]).alias("_signals"))
    return (counts.select("months", "_recessions", F.inline("_signals"))
            .select("signal", "months", "on_months", "hits", (F.col("hits") / F.nullif("on_months", F.lit(0))).alias("hit_rate"),
                    (F.col("_recessions") / F.nullif("months", F.lit(0))).alias("base_rate")))


def recession_probability(panel: DataFrame) -> DataFrame:
    """For every month, how likely a recession is one year later, by a logistic
    regression on the yield spread, the three-month change of the jobless rate
    and jobless claims against their mean over a year.

    ``recession`` is what came true, NULL while unknown.  Without both outcomes
    there is nothing to learn from and the result is empty.  The model sees one
    row per calendar month.
    """
    series, value = F.col("series_id"), F.col("value")
    inputs = {SPREAD: value, JOBLESS: value - F.lag("value", 3).over(by_month()),
              CLAIMS: value / F.nullif(F.avg("value").over(by_month().rowsBetween(-11, 0)), F.lit(0.0))}
    measured = F.coalesce(*[F.when(series == name, x) for name, x in inputs.items()])
    rows = (panel.filter(series.isin(*inputs, RECESSION))
            .select("series_id", F.when(series == RECESSION, F.add_months("month", -12)).otherwise(F.col("month")).alias("month"),
                    value.alias("_value"), measured.alias("_input")))
    names = [f"_x{k}" for k in range(len(inputs))]
    months = (rows.groupBy("month")
              .agg(*[F.max(F.when(series == name, F.col("_input"))).alias(x) for name, x in zip(inputs, names)],
                   F.max(F.when(series == RECESSION, F.col("_value") >= RECESSION_FROM)).alias("recession"))
              .dropna(subset=names))
    known = months.filter(F.col("recession").isNotNull())
    scale = known.agg(F.count_distinct("recession").alias("outcomes"),
                      *[F.avg(x).alias(f"{x}_mean") for x in names],
                      *[F.when(F.min(x) < F.max(x), F.stddev_pop(x)).alias(f"{x}_spread") for x in names]).first()
    if scale["outcomes"] < 2:
        return months.select("month", F.lit(0.0).alias("probability"), "recession").filter(F.lit(False))
    scaled = months.select("month", "recession", F.col("recession").cast("double").alias("_label"), *[
        ((F.col(x) - scale[f"{x}_mean"]) / scale[f"{x}_spread"] if scale[f"{x}_spread"] else F.lit(0.0)).alias(x) for x in names])
    vectors = VectorAssembler(inputCols=names, outputCol="_inputs").transform(scaled)
    # The library halves the weight of the squared coefficients.
    model = LogisticRegression(featuresCol="_inputs", labelCol="_label", regParam=2 * SHRINKAGE,
                               standardization=False, tol=1e-12, maxIter=500).fit(vectors.filter(F.col("_label").isNotNull()))
    weights = [float(w) for w in model.coefficients]
    exponent = sum((F.col(x) * w for x, w in zip(names, weights)), F.lit(float(model.intercept)))
    return scaled.select("month", (1 / (1 + F.exp(-exponent))).alias("probability"), "recession")
