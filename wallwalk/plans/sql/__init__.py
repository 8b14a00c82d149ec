"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale. Tests compare each job to them.

``NAME.sql`` defines either the job of that name or a step shared by several jobs. Its ``-- uses:`` line lists the
statements it reads as tables. ``x AS y`` substitutes ``x`` for ``y`` in every dependency listed after it.
"""

import re
from importlib import resources


def names() -> set[str]:
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the fleet tables, with its dependencies inlined as CTEs."""
    statement = _read_sql_file(name)
    for alias, dependency in reversed(_resolve_dependencies(name).items()):
        statement = f"WITH {alias} AS MATERIALIZED (\n{_read_sql_file(dependency)})\nSELECT * FROM (\n{statement})"
    return statement


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return a statement's transitive dependencies, keyed by table alias, in topological order."""
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", _read_sql_file(name), re.MULTILINE):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" AS ")
            dependencies |= _resolve_dependencies(dependency) | {
                alias or dependency: dependency
            }
    return dependencies
