"""Reference implementations of the jobs in plain DuckDB SQL over the same tables.

The queries live in the ``sql`` folder next to each job's code. They are not optimized for scale,
and serve as a readable specification and an independent check on small datasets.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_VIEW_SQL_PATHS = {
    path.stem: path for path in sorted(_PACKAGE_DIR.glob("operators/sql/*.sql"))
}
_JOB_SQL_PATHS = {
    path.stem: path
    for subpackage in ("plans", "streaming")
    for path in sorted(_PACKAGE_DIR.glob(f"{subpackage}/sql/*.sql"))
}


def list_sql_jobs() -> list[str]:
    """List the jobs whose full result has a reference SQL query."""
    return list(_JOB_SQL_PATHS)


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the shared views that a query depends on, directly or transitively, in dependency order."""
    views: dict[str, str] = {}
    for name, path in _VIEW_SQL_PATHS.items():
        if re.search(rf"\b(FROM|JOIN)\s+{name}\b", sql):
            body = path.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(body) | {name: body}
    return views


def build_job_sql(job: str) -> str:
    """Build a job's SQL with its shared views as CTEs. Result timestamps are timezone-naive UTC."""
    sql = _JOB_SQL_PATHS[job].read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
