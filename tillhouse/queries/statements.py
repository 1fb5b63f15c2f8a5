"""Load the DuckDB reference queries in `sql/`, which define the expected results independently of Spark.

They read the extract's tables as views of the same names. To avoid duplicating logic, `{{name}}` expands to the
named statement or fragment in `sql/parts/`, and `{{name x}}` also substitutes `x` for the fragment's `$1`.
"""

import re
from functools import cache
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SQL_PARTS_DIR = _SQL_DIR / "parts"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)((?: [\w.]+)*)\}\}")


@cache
def names() -> tuple[str, ...]:
    """Return the sorted names of the queries that have a SQL statement."""
    return tuple(
        sorted(
            entry.name.removesuffix(".sql")
            for entry in _SQL_DIR.iterdir()
            if entry.is_file()
        )
    )


def statement(name: str, *arguments: str) -> str:
    """Render a SQL statement or fragment, substituting arguments and expanding includes recursively."""
    directory = _SQL_DIR if name in names() else _SQL_PARTS_DIR
    sql = (directory / f"{name}.sql").read_text(encoding="utf-8")
    sql = re.sub(r"\$(\d)", lambda placeholder: arguments[int(placeholder[1]) - 1], sql)
    return _INCLUDE_PATTERN.sub(
        lambda include: f"(\n{statement(include[1], *include[2].split())})", sql
    )
