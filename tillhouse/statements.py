"""Reference SQL queries that define the expected job results.

When a job's result can be expressed in SQL, the query is stored as `sql/<job>.sql` next to the
job's code. Queries use the DuckDB dialect and are not tuned for performance. The tests compare each
job's output with its reference query. Shared relations, such as `sale_lines`, are defined once in
this package's own `sql/` directory.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_RELATIONS = Path(__file__).parent / "sql"


def build_sql_statement(job: Callable) -> str | None:
    """Return the self-contained reference query for `job` over the input tables, if it has one."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return (
        include_shared_relations(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def include_shared_relations(query: str) -> str:
    """Prepend a CTE for each shared relation that `query` references."""
    ctes = [
        f"{path.stem} AS (\n{include_shared_relations(path.read_text(encoding='utf-8'))})"
        for path in sorted(_SHARED_RELATIONS.glob("*.sql"))
        if re.search(rf"\b{path.stem}\b", query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n" if ctes else query
