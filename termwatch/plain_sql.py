"""Plain SQL reference implementations that independently specify each query's result.

Each definition lives in a `sql` directory next to the query's code, targets DuckDB over the raw tables, and may
reference other definitions by file name. They detect NaN with `isfinite`, because DuckDB evaluates
`isnan` from Parquet statistics, which exclude NaN.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_SQL_PACKAGES = ("plans", "jobs", "streaming")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for package in _SQL_PACKAGES
        for file in (files("termwatch") / package / "sql").iterdir()
    }


def has_sql(name: str) -> bool:
    return name in _load_sql_definitions()


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies as CTEs in topological order."""
    definitions, ctes = _load_sql_definitions(), {}

    def add_cte(cte_name: str) -> None:
        if cte_name in definitions and cte_name not in ctes:
            for dependency in _TABLE_REFERENCE_PATTERN.findall(definitions[cte_name]):
                add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS (\n{definitions[cte_name]}\n)"

    add_cte(name)
    if not ctes:
        raise KeyError(f"There is no SQL for {name}")
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
