"""Reference SQL implementations of the analyses.

Most analyses have a ``<name>.sql`` file next to their module that defines the expected result as simply
as possible, without regard for scale. The queries use the DuckDB dialect and read the raw tables by name.
The tests validate each analysis against its reference query.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).parent / "domain" / "shared_views.sql"


def plain_sql(analysis: Callable) -> str | None:
    """Return a self-contained reference query for an analysis, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(analysis)).with_name(f"{analysis.__name__}.sql")
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def with_shared_views(query: str) -> str:
    """Prepend the shared views that the query depends on as CTEs."""
    views = re.findall(
        r"^CREATE VIEW (\w+) AS\n(.*?);$",
        _SHARED_VIEWS_PATH.read_text(encoding="utf-8"),
        re.M | re.S,
    )
    ctes: list[str] = []
    for name, body in reversed(views):
        if re.search(rf"\b{name}\b", "\n".join([query, *ctes])):
            ctes.insert(0, f"{name} AS (\n{body}\n)")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
