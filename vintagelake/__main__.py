"""Command line: ``python -m vintagelake <command> ...``.

Commands
    load       load one landed run (``--run-id``; ``--backfill`` ignores watermarks)
    dry-run    show the clean batch a run would merge, writing nothing
    catch-up   apply every landed run not yet loaded, in start order
    status     show the newest runs of the ledger
    query      run one query by name over a folder of tables and show it

``--tables`` is the folder holding the tables as they stood; ``--warehouse``
is where loads write their snapshots, raw rows and ledger events.
"""

from __future__ import annotations

import argparse
import sys

from vintagelake.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="vintagelake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["load", "dry-run", "catch-up", "status", "query"])
    parser.add_argument("--tables", required=True, help="folder holding the warehouse tables")
    parser.add_argument("--warehouse", help="folder the loads write to")
    parser.add_argument("--run-id")
    parser.add_argument("--series", nargs="*", help="override: load only these series ids")
    parser.add_argument("--backfill", action="store_true")
    parser.add_argument("--skip-checks", action="store_true", help="load without the quality checks")
    parser.add_argument("--name", help="query name, for the query command")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    from vintagelake.operators import reports
    from vintagelake.plans import jobs, load
    from vintagelake.plans.warehouse import Warehouse

    if args.command == "query":
        if not args.name or args.name.startswith("_") or not hasattr(jobs, args.name):
            parser.error("--name must be a query of vintagelake.plans.jobs")
        getattr(jobs, args.name)(spark, args.tables).show(args.rows, truncate=False)
        return 0
    if args.command == "dry-run":
        if not args.run_id:
            parser.error("--run-id is required")
        load.dry_run(Warehouse.read_only(spark, args.tables), args.run_id, args.series,
                     args.backfill).show(args.rows, truncate=False)
        return 0
    if args.command == "status":
        wh = Warehouse(spark, args.warehouse, args.tables) if args.warehouse else Warehouse.read_only(spark, args.tables)
        reports.run_history(wh.runs(), args.rows).show(args.rows, truncate=False)
        return 0
    if not args.warehouse:
        parser.error("--warehouse is required for loads")
    wh = Warehouse(spark, args.warehouse, args.tables)
    if args.command == "load":
        if not args.run_id:
            parser.error("--run-id is required")
        results = [load.load_run(wh, args.run_id, override=args.series, backfill=args.backfill, skip_checks=args.skip_checks)]
    else:
        results = load.catch_up_pending_runs(wh, override=args.series, backfill=args.backfill, skip_checks=args.skip_checks)
    for r in results:
        print(f"{r.run_id} {r.status} series={r.series_count} rows={r.rows_loaded} regime={r.macro_regime}"
              + (f" regime change {r.regime_change[0]} -> {r.regime_change[1]}" if r.regime_change else ""))
        for check in r.checks:
            print(f"  check {check['check']}: observed {check['observed']} {'ok' if check['passed'] else 'FAILED'}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
