"""DuckDB reference queries that define expected job results independently of the Spark code.

They are stored in the `sql` folder next to the jobs and run on the input tables registered as
views. A `-- uses: a, b` line makes the queries in `a.sql` and `b.sql` available as CTEs.
"""

import re
from importlib.resources import files

_PACKAGES = ("creditloom.plans", "creditloom.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    for package in _PACKAGES:
        if (file := files(package) / "sql" / f"{name}.sql").is_file():
            return file.read_text(encoding="utf-8")
    raise FileNotFoundError(f"no statement named {name}")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of `sql`, keyed by name, in topological order."""
    dependencies = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            dependencies |= _resolve_dependencies(_read_sql(name)) | {
                name: _read_sql(name)
            }
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Return `sql` with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nFROM (\n{sql})" if ctes else sql


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))
