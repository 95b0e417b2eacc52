"""DuckDB reference SQL for the named queries, used as an independent check on the Spark code.

Each file in `sql` is a SELECT over the tables. A `-- uses: a, b AS c` directive includes other
files as CTEs, available by name or alias to the query and to any dependencies listed after them.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def expected_sql(name: str) -> str:
    """Return self-contained reference SQL for the named query."""
    return with_dependencies((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Prepend the statement's `-- uses:` dependencies as CTEs."""
    dependencies = ", ".join(re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE))
    ctes = [
        f"{alias or name} AS (\n{expected_sql(name)})"
        for name, alias in re.findall(r"(\w+)(?: AS (\w+))?", dependencies)
    ]
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"
