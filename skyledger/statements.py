"""Reference DuckDB SQL statements for verifying query results on small datasets.

Each statement lives in the `sql` directory of its query's package. It declares dependencies with a
`-- uses: a, b` line and reads them as tables. With `a as c`, all references to `c` resolve to `a`.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build the SQL for `name` with its dependencies as CTEs, so it needs only dataset tables."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        source, _, alias = reference.partition(" as ")
        if (alias or source) in ctes:
            return
        (path,) = Path(__file__).parent.glob(f"*/sql/{source}.sql")
        sql = path.read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[alias or source] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
