"""Load the ``.sql`` files that define each query's expected result in plain DuckDB SQL."""

from __future__ import annotations

import re
from pathlib import Path


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Build the full query for ``<name>.sql``, which reads views named after the dataset's tables.

    A file declares its dependencies in a line such as ``-- uses: a, b AS c``. Each becomes a common
    table expression (CTE); ``AS`` aliases one so that it can serve as the input of a reusable query.
    """
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, alias: str | None = None) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(*dependency.split(" AS "))
        ctes.setdefault(cte_name, sql)
        if alias:
            ctes.setdefault(alias, f"SELECT * FROM {cte_name}\n")

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
