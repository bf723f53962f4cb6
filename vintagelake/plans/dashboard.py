"""Publish the dashboard: its panels as small tables, refreshed together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.operators import analytics, composite, reports, signals
from vintagelake.sources.tables import Tables


def panels(t: Tables) -> dict[str, DataFrame]:
    """The dashboard's panels by name.  Each table of ``t`` lists its files
    once, so all panels read the same state, whatever is loaded meanwhile."""
    curve = analytics.yield_curve(t.facts)
    return {
        "regime": composite.regime_summary(composite.macro_composite(t.facts)),
        "risk": reports.recent_risk(signals.recession_signals(t.facts)),
        "latest_values": reports.latest_by_category(analytics.latest_values(t.facts, t.dim)),
        "yield_curve": reports.spread_history(curve),
        "regime_history": reports.regime_history(t.runs),
        "runs": reports.run_history(t.runs),
    }


def publish(t: Tables, folder: str, prefix: str = "dashboard_") -> DataFrame:
    """Write every panel below ``folder`` (a new folder for each publication)
    and point the table ``<prefix><panel>`` of the session's catalog there.

    All panels are written before the first table moves, and moving one is a
    single change in the catalog, so readers see whole panels, and a failed
    publication leaves the earlier one in place.  Files of earlier
    publications stay until their folder is removed.  Returns each panel's
    name and the number of rows in its table.
    """
    spark = t.spark
    found = panels(t)
    for name, panel in found.items():
        panel.write.parquet(f"{folder}/{name}")
    for name, panel in found.items():
        table = prefix + name
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE `{table}` SET LOCATION '{folder}/{name}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=f"{folder}/{name}", source="parquet", schema=panel.schema)
    counted = [spark.table(prefix + name).agg(F.lit(name).alias("panel"), F.count(F.lit(1)).alias("row_count")) for name in found]
    return reduce(DataFrame.unionByName, counted)
