"""Loads the reference ``.sql`` files stored alongside the jobs.

Each defines a job's result in plain DuckDB SQL over the input tables, with no regard for scale. They share
no code with the jobs, and the tests compare the two. A ``-- uses: a, b`` line declares dependencies on
other files whose results the statement reads.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^ *-- uses: (.+)\n", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all SQL files in the package, without the extension."""
    return {path.stem for path in _PACKAGE_DIR.rglob("*.sql")}


def text(name: str) -> str:
    """Read the raw contents of the named SQL file."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")


def _find_dependencies(sql: str) -> list[str]:
    """Return the transitive dependencies of a query in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_find_dependencies(text(name)), name]
        )
    )


def resolve_dependencies(sql: str) -> str:
    """Build a single statement from a query by inlining its dependencies as CTEs."""
    queries = {**{name: text(name) for name in _find_dependencies(sql)}, "result": sql}
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_USES_PATTERN.sub('', query)})"
        for name, query in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"


def load_statement(name: str) -> str:
    """Load the named SQL file as an executable statement, with its dependencies resolved."""
    return resolve_dependencies(text(name))
