"""Load the DuckDB statements in ``sql/``, which define the built-in queries' expected results.

They are written for clarity rather than for scale, and share no code with the Spark plans. A
``-- uses: a, b`` directive lets a statement reference other statements as CTEs.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str) -> str:
    """Return the statement in ``sql/<name>.sql`` with its dependencies included."""
    return with_dependencies(_read_statement(name))


def has_statement(name: str) -> bool:
    """Return whether ``sql/<name>.sql`` exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def with_dependencies(sql: str) -> str:
    """Prefix ``sql`` with a CTE for each of its direct and transitive dependencies."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_statement(name)})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_statement(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_read_statement(name)), name)
        )
    )
