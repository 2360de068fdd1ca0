"""Reference SQL implementations of the library's jobs, in the DuckDB dialect.

Each ``sql/<name>.sql`` next to the code defines the expected output of the function with that name,
favouring clarity over scalability. Running it on the same Parquet files cross-checks the Spark job
on a second engine. A ``-- uses: a, b`` directive lets a file read other reference queries as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_reference_sql(name: str) -> str:
    """Build a self-contained query over the base tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _load_sql_with_dependencies(dependency)
    return ctes | {name: sql}


def has_reference_sql(name: str) -> bool:
    return name in _SQL_FILES
