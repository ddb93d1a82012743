"""Reference implementations of the queries, in plain single-node DuckDB SQL.

Each file in `sql/` is one `SELECT` over the data directory's tables and the dependencies listed in its `-- builds on:`
line. The statements are deliberately not tuned for scale; the tests compare Spark job output against their results.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def build_query_sql(name: str, *extra_dirs: Path) -> str:
    """Build a single query from the named statement and its transitive dependencies, each included as a CTE."""
    statements: dict[str, str] = {}

    def add_with_dependencies(statement_name: str) -> None:
        paths = (
            sql_dir / f"{statement_name}.sql" for sql_dir in (*extra_dirs, SQL_FOLDER)
        )
        sql = next(path for path in paths if path.exists()).read_text(encoding="utf-8")
        for line in re.findall(r"^-- builds on: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        statements.setdefault(statement_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
