"""Reference implementations of the queries in DuckDB SQL.

The files are in each package's `sql` directory, favor readability over scalability, and expect a
view for each snapshot table. Tests compare the output of the Spark jobs against them.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+/\w+)\}\}")


def load_sql(name: str) -> str:
    """Load the SQL named `package/file`, expanding `{{package/file}}` includes as subqueries."""
    package, stem = name.split("/")
    template = (files(f"{__package__}.{package}") / "sql" / f"{stem}.sql").read_text(
        encoding="utf-8"
    )
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", template)
