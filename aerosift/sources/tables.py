"""Mappings from table name to DataFrame, which decouple plans from storage."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerosift.errors import MissingTableError
from aerosift.model import SCHEMAS
from aerosift.sources.files import FileSystem, without_globs

Tables = Mapping[str, DataFrame]

_SUFFIX = ".parquet"


class TableFolder(Mapping[str, DataFrame]):
    """A folder with one ``<name>.parquet`` file or directory per table, loaded lazily.

    Tables listed in ``schemas`` are read with that schema; other schemas are inferred.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, str] = SCHEMAS
    ) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._schemas = schemas
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self._spark, self._folder)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            path = f"{self._folder}/{name}{_SUFFIX}"
            if not self._files.exists(path):
                raise MissingTableError(f"no table {name} in {self._folder}")
            reader = self._spark.read
            if name in self._schemas:
                reader = reader.schema(self._schemas[name])
            self._opened[name] = reader.parquet(without_globs(path))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        names = (entry.name for entry in self._files.entries(self._folder))
        return (name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX))

    def __len__(self) -> int:
        return sum(1 for _ in self)


class _Overlay(ChainMap):
    def __missing__(self, name: str) -> DataFrame:
        return self.maps[-1][name]


def overlay(tables: Tables, overrides: Tables) -> Tables:
    """Return a combined view of both mappings, with ``overrides`` taking precedence."""
    return _Overlay(overrides, tables)


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of known size from control data, such as a ledger entry or file list."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_active_reference_rows(
    spark: SparkSession, tables: Tables, name: str
) -> DataFrame:
    """Return the active rows of a reference table, or an empty DataFrame if it is missing."""
    if name not in tables:
        return create_small_table(spark, [], SCHEMAS[name])
    return tables[name].where("active")
