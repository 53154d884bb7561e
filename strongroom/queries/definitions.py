"""Reference SQL for the jobs, used to cross-check their results on a second engine (DuckDB).

``sql/<name>.sql`` defines a relation over the input tables and other SQL-defined relations.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def sql_definition(name: str, *extra_folders: Path) -> str:
    """Build a single SQL statement that computes ``name``, with its dependencies as CTEs."""
    folders = (SQL_FOLDER, *extra_folders)
    sql_files = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ordered_ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = sql_files[relation].read_text(encoding="utf-8")
        for dependency in _RELATION.findall(sql):
            if dependency in sql_files and dependency not in ordered_ctes:
                add_cte(dependency)
        ordered_ctes[relation] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in ordered_ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
