"""Reference SQL for the queries whose result SQL can state.

Each ``<query>.sql`` file beside the code of its query computes the same
result over the warehouse tables registered as views under their names
(written for DuckDB).  Tests run both and compare.  Shared common table
expressions live in ``<name>.sql.inc`` files and are spliced in where a file
says ``-- include: <name>``.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text."""
    includes = {p.name[: -len(".sql.inc")]: p.read_text() for p in PACKAGE.rglob("*.sql.inc")}
    out = {}
    for path in sorted(PACKAGE.rglob("*.sql")):
        text = path.read_text()
        for name, body in includes.items():
            text = text.replace(f"-- include: {name}", body.strip())
        out[path.stem] = text
    return out
