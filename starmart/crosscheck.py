"""Reference SQL queries for validating job results against an independent engine.

A job's query is stored in ``sql/<job name>.sql`` next to its module. It targets DuckDB, expects the
extract's tables to be registered by name, and may use the views in ``shared_views.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).parent / "plans" / "sql" / "shared_views.sql"


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions to a query to form one self-contained statement."""
    return (
        f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
    )


def crosscheck_sql(job: Callable) -> str | None:
    """Return a job's reference query, or ``None`` if its result cannot be expressed in SQL."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )
