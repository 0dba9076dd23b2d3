"""Reference SQL that queries are tested against, written for readability rather than speed."""

from __future__ import annotations

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    """Return the SQL file paths in this package and ``extra_folders``, keyed by file stem."""
    folders = (Path(__file__).parent, *extra_folders)
    return {path.stem: path for folder in folders for path in folder.rglob("*.sql")}


def build_reference_sql(name: str, files: Mapping[str, Path] | None = None) -> str:
    """Build the query in ``<name>.sql``, inlining its transitive dependencies as CTEs."""
    files = find_sql_files() if files is None else files
    sql_by_name: dict[str, str] = {}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = files[current].read_text(encoding="utf-8")
        dependencies[current] = sorted(
            files.keys() & _TABLE_REFERENCE_PATTERN.findall(sql_by_name[current])
        )
        pending += [dep for dep in dependencies[current] if dep not in sql_by_name]
    ctes = (
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
