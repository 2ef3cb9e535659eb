"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each file in ``sql`` contains a single ``SELECT``, written for clarity rather than performance. It may reference the
input tables and other SQL files by name, and apply the ``fold`` or ``slug`` macro to a column.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_SQL_MACROS = {
    r"\bfold\(([\w.]+)\)": r"lower(trim(\1, ' '))",
    r"\bslug\(([\w.]+)\)": (
        r"lower(trim(regexp_replace("
        r"replace(replace(\1, '++', '-plus-plus'), '#', '-sharp'), '[^a-zA-Z0-9]+', '-', 'g'), '-'))"
    ),
}


def render_sql(name: str, folder: Path = SQL_FOLDER) -> str:
    """Render a SQL file as a single statement, inlining the files it references as CTEs and expanding macros."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for relation in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            path = SQL_FOLDER / f"{relation}.sql"
            if relation not in ctes and path.exists():
                body = path.read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[relation] = f"{relation} AS (\n{body})"

    statement = (folder / f"{name}.sql").read_text(encoding="utf-8")
    collect_dependencies(statement)
    if ctes:
        statement = (
            "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
        )
    for pattern, replacement in _SQL_MACROS.items():
        statement = re.sub(pattern, replacement, statement)
    return statement
