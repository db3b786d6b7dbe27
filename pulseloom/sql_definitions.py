"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each query is defined in a `.sql` file of the same name next to its code. The definitions put
clarity before performance and serve as both documentation and test oracles. The SQL files in
`operators` define shared CTEs, such as `valid_readings`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_CTE_DIR = _PACKAGE_DIR / "operators"


def sql_definitions() -> dict[str, str]:
    """Return a self-contained SQL statement for each query that has a definition, keyed by name."""
    return {
        path.stem: _prepend_ctes(_read_sql(path))
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path.parent != _CTE_DIR
    }


def _read_sql(path: Path) -> str:
    return path.read_text(encoding="utf-8").strip()


def _prepend_ctes(statement: str) -> str:
    """Prepend the shared CTEs that `statement` depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            path = _CTE_DIR / f"{name}.sql"
            if name not in ctes and path.exists():
                collect_ctes(_read_sql(path))
                ctes[name] = _read_sql(path)

    collect_ctes(statement)
    if not ctes:
        return statement
    clauses = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{statement}\n)"
