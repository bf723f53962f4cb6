"""The history of the facts, from the raw audit layer: versions with their
validity, the data as known at past month ends, and an audit of the facts.

A replay groups raw rows by observation key, so a series that holds a large
share of them spreads over its dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.functions.values import normalized, same_value
from vintagelake.operators.audit import KEY, parsed_vintages, rebuild_facts_from_raw, vintage_steps, without_running_runs


def observation_versions(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Every value each observation has had, with the time it was valid.

    A version starts at a key's first vintage and at each later one whose
    value differs from the vintage before, and ends (``valid_to``, NULL for
    the current one) where the next begins.  So the facts as of any moment
    are the rows with ``valid_from <= moment`` and ``valid_to`` NULL or later.
    The windows run over one key's vintages, on the partitioning that
    collapses them.
    """
    steps = vintage_steps(raw, runs)
    previous = F.col("previous_value")
    starts = steps.filter(previous.isNull() | ~same_value(previous, F.col("value")))
    in_order = Window.partitionBy(*KEY).orderBy("vintage_date", "run_id")
    return starts.select(*KEY, F.row_number().over(in_order).cast("bigint").alias("version"), "value",
                         F.col("vintage_date").alias("valid_from"),
                         F.lead("vintage_date").over(in_order).alias("valid_to"))


def newest_known_dates(raw: DataFrame, runs: DataFrame, until: dt.date) -> DataFrame:
    """For every series and month end before ``until``, the newest date not
    after that month end of which a value was known by then.

    A value sent on some day counts from the month end that follows both that
    day and its own date.  Raw rows therefore shrink to one per series and
    month before they are shuffled, and a running maximum over those months
    fills in the rest.
    """
    parsed = parsed_vintages(without_running_runs(raw, runs))
    counts_from = F.last_day(F.greatest(F.to_date("vintage_date"), F.col("observation_date")))
    arrivals = (parsed.groupBy("series_id", counts_from.alias("_from")).agg(F.max("observation_date").alias("_newest"))
                .filter(F.col("_from") < F.lit(until)))
    by_month = Window.partitionBy("series_id").orderBy("_from")
    following = F.coalesce(F.lead("_from").over(by_month), F.last_day(F.lit(until)))
    spans = arrivals.select("series_id", "_from", following.alias("_next"),
                            F.max("_newest").over(by_month).alias("observation_date"))
    months = F.sequence(F.trunc("_from", "month"), F.add_months(F.trunc("_next", "month"), -1), F.expr("interval 1 month"))
    return (spans.select("series_id", "observation_date", F.explode(months).alias("_month"))
            .select(F.last_day("_month").alias("as_of_date"), "series_id", "observation_date"))


def point_in_time_panel(raw: DataFrame, runs: DataFrame, until: dt.date) -> DataFrame:
    """For every month end before ``until``, the newest value of each series
    as it was known at the end of that day, for tests without hindsight.

    Vintages fetched later and dates still to come do not count; a series
    that sends nothing new keeps its last known row.  The dates are found
    first (see :func:`newest_known_dates`), and each meets the versions of its
    own observation only.
    """
    end_of_day = F.date_add("as_of_date", 1).cast("timestamp_ntz")
    valid = (F.col("valid_from") < end_of_day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= end_of_day))
    return (newest_known_dates(raw, runs, until).join(observation_versions(raw, runs), KEY)
            .filter(valid).select("as_of_date", "series_id", "observation_date", "value"))


def audit_facts_against_raw(facts: DataFrame, raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored facts that contradict the raw layer, with the first problem that
    applies: ``missing``, another ``value``, or a revision ``flag`` not set.

    The two are written without a shared transaction, so they can drift
    apart.  Raw rows expire: keys known only to the facts, and revisions that
    the raw layer no longer shows, are no contradictions.
    """
    stored = facts.select(*KEY, F.col("value").alias("fact_value"), F.col("is_revised").alias("_flag"), F.lit(True).alias("_stored"))
    rebuilt = rebuild_facts_from_raw(raw, runs).select(*KEY, F.col("value").alias("raw_value"), "is_revised")
    problem = (F.when(F.col("_stored").isNull(), F.lit("missing"))
               .when(~same_value(normalized(F.col("fact_value")), F.col("raw_value")), F.lit("value"))
               .when(F.col("is_revised") & ~F.coalesce("_flag", F.lit(False)), F.lit("flag")))
    return (rebuilt.join(stored, KEY, "left").select(*KEY, problem.alias("problem"), "fact_value", "raw_value")
            .filter(F.col("problem").isNotNull()))
