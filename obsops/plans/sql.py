"""Reference SQL for the jobs, as plain DuckDB-compatible SQL text.

Each ``<name>.sql`` file beside this module states what one job returns,
written as a direct relational query over the archive tables (registered as
views under their table names).  The test suite runs them in DuckDB and
compares them with the Spark jobs.  A file may start with ``-- uses: a, b``
to build on other files; they are prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    body = (_HERE / f"{name}.sql").read_text()
    uses: list[str] = []
    lines = []
    for line in body.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        elif not (line.startswith("--") and not lines):
            lines.append(line)
    body = "\n".join(lines).strip().rstrip(";")
    if not uses:
        return body
    ctes = ",\n".join(f"{u} AS (\n{sql_text(u)}\n)" for u in uses)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
