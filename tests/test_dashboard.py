"""Publishing the dashboard: six tables, replaced as a whole."""

from vintagelake.plans import dashboard
from vintagelake.plans.jobs import publish_dashboard
from vintagelake.sources.tables import Tables

PANELS = {"regime", "risk", "latest_values", "yield_curve", "regime_history", "runs"}


def published(spark):
    return {p: sorted(map(repr, spark.table(f"dashboard_{p}").collect())) for p in PANELS}


def test_publishing_twice_leaves_the_same_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = {r.panel: r.row_count for r in publish_dashboard(spark, folder).collect()}
    tables = published(spark)
    assert first == {p: len(rows) for p, rows in tables.items()} and first.keys() == PANELS
    assert first["risk"] == 24 and first["runs"] == 10 and 0 < first["yield_curve"] <= 500
    assert {r.panel: r.row_count for r in publish_dashboard(spark, folder).collect()} == first
    assert published(spark) == tables


def test_empty_panels_replace_full_ones(spark, data_dir, scratch):
    publish_dashboard(spark, f"{data_dir}/sf0.001")
    t = Tables(spark, f"{data_dir}/sf0.001")
    empty = Tables(spark, "")
    empty.facts, empty.dim, empty.runs = t.facts.limit(0), t.dim.limit(0), t.runs.limit(0)
    columns = {p: spark.table(f"dashboard_{p}").columns for p in PANELS}
    found = {r.panel: r.row_count for r in dashboard.publish(empty, f"{scratch}/empty").collect()}
    assert found == {p: int(p == "regime") for p in PANELS}
    assert spark.table("dashboard_regime").first().macro_regime == "N/A"
    assert {p: spark.table(f"dashboard_{p}").columns for p in PANELS} == columns
