"""Helpers for building small test tables and comparing results against DuckDB queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from aerosift.model import ENTITIES, SCHEMAS, Entity
from aerosift.sources.tables import create_small_table

LOADED_AT = datetime(2025, 6, 1, 3, 0)


def raw_rows(
    entity: Entity,
    cells: Iterable[Mapping[str, object]],
    run_id: str = "r1",
    first_id: int = 1,
) -> list[tuple]:
    """Build raw rows in load order. Source columns omitted from a mapping default to null."""
    rows = []
    for offset, overrides in enumerate(cells):
        row = {
            entity.row_id: first_id + offset,
            "run_id": run_id,
            "batch_id": f"{run_id}-{entity.name}",
            "source_file": f"{run_id}.xlsx",
            "source_row_num": offset + 2,
            "ingestion_timestamp": LOADED_AT,
            **dict.fromkeys(entity.cells),
        }
        assert overrides.keys() <= row.keys()
        rows.append(tuple({**row, **overrides}.values()))
    return rows


def make_raw_tables(
    spark: SparkSession, **cells: Sequence[Mapping]
) -> dict[str, DataFrame]:
    """Build all four raw tables from rows keyed by entity name. Omitted entities are empty."""
    return {
        e.raw_table: create_small_table(
            spark, raw_rows(e, cells.get(e.name, [])), e.raw_schema
        )
        for e in ENTITIES
    }


def table(spark: SparkSession, name: str, *rows: Mapping[str, object]) -> DataFrame:
    """Build a DataFrame with the named table's schema. Omitted columns default to null."""
    columns = create_small_table(spark, [], SCHEMAS[name]).columns
    return create_small_table(
        spark, [tuple(map(row.get, columns)) for row in rows], SCHEMAS[name]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return _sort_rows(map(tuple, df.selectExpr(*(columns or "*")).collect()))


def as_dict(df: DataFrame, key: str, value: str) -> dict:
    pairs = collect_sorted_rows(df, key, value)
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_sizes(folder: Path | str) -> dict[Path, int]:
    """Return the size of every file under a folder, for asserting that nothing was written."""
    root = Path(str(folder).removeprefix("file:"))
    return {path: path.stat().st_size for path in root.rglob("*") if path.is_file()}


def count_tables_with_column(files: Iterable[Path], column: str) -> int:
    """Count the distinct tables among the given Parquet files that contain the column."""
    return len({path.parent for path in files if column in pq.read_schema(path).names})


def list_scratch_files(spark: SparkSession) -> set[Path]:
    """Return the Parquet files in the session's shared scratch directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))


def open_database(
    folder: Path | str, raw_filter: str = "true"
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view per table, applying `raw_filter` to the raw tables."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        condition = raw_filter if name.startswith("raw_") else "true"
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{files}' WHERE {condition}"
        )
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
