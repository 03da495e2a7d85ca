"""Reference implementations of the queries in DuckDB SQL. The tests compare each query against its SQL.

The statements are in the ``sql`` directory, one per file. A ``-- uses: a, b`` directive includes
other files as CTEs named after those files.
"""

import re
from collections.abc import Iterable, Mapping
from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")
# This file is not a standalone statement: it defines the 25 source table CTEs used by the other files.
_SOURCE_TABLES = "source_tables"


def load_equivalent_sql(
    query_names: Iterable[str], extra_folders: Iterable[Path] = ()
) -> dict[str, str]:
    """Return a complete SQL statement for each named query that has a SQL file."""
    sql_files = (
        path
        for folder in (_SQL_FOLDER, *extra_folders)
        for path in folder.glob("*.sql")
    )
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in sql_files}
    return {
        name: _build_statement(name, sql_by_name)
        for name in query_names
        if name in sql_by_name
    }


def _build_statement(query_name: str, sql_by_name: Mapping[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for directive in re.findall(
            r"^-- uses: (.+)", sql_by_name[cte_name], re.MULTILINE
        ):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes[cte_name] = (
            sql_by_name[cte_name]
            if cte_name == _SOURCE_TABLES
            else f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        )

    add_cte(query_name)
    return "WITH\n" + ",\n".join(ctes.values()) + f"\nSELECT * FROM {query_name}"
