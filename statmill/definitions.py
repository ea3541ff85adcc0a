"""Reference implementations of the jobs in DuckDB SQL.

Each job's reference query is `sql/<job>.sql` in the job's package. It reads input tables by name
and may use the shared views in `plans/sql/views`. Tests compare each job's output against it.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGE = files(__package__)


def sql_definitions() -> dict[str, str]:
    """Return a self-contained SELECT statement for each job that can be expressed in SQL."""
    queries = _read(_PACKAGE / "plans" / "sql") | _read(_PACKAGE / "streaming" / "sql")
    return {name: prepend_shared_views(query) for name, query in queries.items()}


def prepend_shared_views(query: str) -> str:
    """Prepend the shared views referenced by a query as CTEs, in dependency order."""
    views = _read(_PACKAGE / "plans" / "sql" / "views")
    ctes: dict[str, str] = {}

    def add_referenced_views(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in views and name not in ctes:
                add_referenced_views(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    add_referenced_views(query)
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"


def _read(directory: Traversable) -> dict[str, str]:
    scripts = sorted(
        (entry.name, entry) for entry in directory.iterdir() if entry.is_file()
    )
    return {
        name.removesuffix(".sql"): entry.read_text("utf-8") for name, entry in scripts
    }
