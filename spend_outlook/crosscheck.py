"""Load reference SQL for cross-checking query results against a second engine, DuckDB.

A query's reference SQL is in ``sql/NAME.sql``, relative to its module. It reads the input tables as views, uses the
query's default arguments, and may include another file with ``{{name}}``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DIRS = [
    Path(__file__).parent / package / "sql" for package in ("analysis", "jobs")
]


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        (include_path,) = filter(
            Path.exists, (sql_dir / f"{match[1]}.sql" for sql_dir in _SQL_DIRS)
        )
        return f"(\n{_expand_includes(include_path)})"

    return re.sub(
        r"\{\{([\w/]+)\}\}", resolve_include, path.read_text(encoding="utf-8")
    )


def sql_for(query: Callable) -> str | None:
    """Return a query's reference SQL, or ``None`` if it has none, as with ML or approximate queries."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(path) if path.exists() else None
