"""Reference implementations of the queries in plain DuckDB SQL, as executable documentation.

Each file in ``sql/`` defines the result of one query without regard for scale, and the tests
compare the Spark jobs against them. A file declares its dependencies in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Return a single SQL statement that computes ``name`` from views named after the tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (files(__package__) / "sql" / f"{cte_name}.sql").read_text(
            encoding="utf-8"
        )
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
