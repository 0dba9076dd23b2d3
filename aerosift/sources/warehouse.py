"""A file-based warehouse with atomic multi-table transactions.

Spark writes all data, always into new folders. A commit is a small JSON manifest that lists the
folders of each table, and readers use the latest commit. A job that stops before committing
therefore has no visible effect. Committed files are never modified or deleted, so a snapshot stays
readable after later commits.

Commits rely on a rename that fails if its target exists, as on HDFS. On storage without that
guarantee, such as S3 or a local disk, only one application may write to a warehouse at a time.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, raise_error
from pyspark.sql.types import StructField, StructType

from aerosift.concurrency import map_concurrently
from aerosift.errors import ConcurrentWriteError, MissingTableError, Refused
from aerosift.operators.joins import lookup, union_all
from aerosift.session import utc_now, writing
from aerosift.sources.files import COMPACT_OPTIONS, FileSystem, without_globs
from aerosift.sources.scratch import materialize_lookup, create_scratch_folder
from aerosift.sources.tables import Tables, create_small_table

# Number of parts at one level that are compacted into a single part at the next level.
PARTS_PER_LEVEL = 8

_COMMIT_LOCK = threading.Lock()
_PART_NAME = re.compile(r"\d{8}T\d{6}-[0-9a-f]{32}")


class Part(NamedTuple):
    """The output folder of one write, with its run ids (if known) and any since replaced.

    ``level`` is the number of times its rows have been compacted.
    """

    folder: str
    runs: Sequence[str] | None = None
    replaced_runs: Sequence[str] = ()
    level: int = 0

    @property
    def content_id(self) -> str:
        """An identifier that is stable while the part's visible rows are unchanged."""
        return f"{self.folder}#{len(self.replaced_runs)}"


class Table(NamedTuple):
    """A table's declared schema and the parts that store its rows.

    In a replica, ``mirrored`` holds the content ids of the source parts that the table is known to
    be in sync with. Any change to the table clears it.
    """

    schema: StructType
    parts: Sequence[Part] = ()
    mirrored: Sequence[str] = ()


class Warehouse:
    """A transactional store of Parquet tables under ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.files = FileSystem(spark, str(location))
        self.location = self.files.qualified(str(location))
        self._seen_version = 0

    @classmethod
    def temporary(cls, spark: SparkSession, tables: Tables | None = None) -> Warehouse:
        """Create a warehouse in shared scratch space, seeded with copies of ``tables``."""
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse"))
        with warehouse.transaction() as transaction:
            transaction.replace_all(tables or {})
        return warehouse

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. The commit log is listed only until a version is cached."""
        version = self._seen_version
        if not version:
            latest_path = self.files.last_match(
                f"{without_globs(self.location)}/_commits/*.json"
            )
            if latest_path is None:
                return Snapshot(self, 0, {}, {})
            version = int(latest_path.rpartition("/")[2].removesuffix(".json"))
        while self.files.exists(self._commit_path(version + 1)):
            version += 1
        self._seen_version = version
        commit = json.loads(self.files.read_bytes(self._commit_path(version)))
        tables = {
            name: _table_from_json(table) for name, table in commit["tables"].items()
        }
        return Snapshot(self, commit["version"], tables, commit["progress"])

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits on success and rolls back if the block raises."""
        transaction = Transaction(self.snapshot())
        try:
            yield transaction
        except Exception:
            transaction.roll_back()
            raise
        transaction.commit()

    def publish(self, tables: Tables) -> None:
        """Atomically create or replace the given tables, using each DataFrame's exact schema."""
        with self.transaction() as transaction:
            transaction.tables.update(
                {name: Table(tables[name].schema) for name in tables}
            )
            transaction.replace_all(tables)

    def unused_folders(self) -> list[str]:
        """List data folders that the latest commit does not reference, without deleting them.

        They may belong to earlier commits, aborted jobs or jobs that are still running.
        """
        snapshot = self.snapshot()
        referenced = {folder for name in snapshot for folder in snapshot.folders(name)}
        table_paths = (
            entry.path for entry in self.files.entries(self.location) if entry.is_folder
        )
        entries = (
            entry
            for table_path in table_paths
            for entry in self.files.entries(table_path)
        )
        return [
            e.path
            for e in entries
            if _PART_NAME.fullmatch(e.name) and e.path not in referenced
        ]

    def commit(self, base: Snapshot, updated: Snapshot) -> None:
        """Commit the diff between two snapshots. Raise if another writer changed those tables."""
        tables = _get_changed_entries(base.tables, updated.tables)
        progress = _get_changed_entries(base.progress, updated.progress)
        while tables or progress:
            with _COMMIT_LOCK:
                latest = self.snapshot()
                if conflicts := sorted(
                    tables.keys()
                    & _get_changed_entries(base.tables, latest.tables).keys()
                ):
                    raise ConcurrentWriteError(
                        f"another writer changed {', '.join(conflicts)}"
                    )
                merged = {**latest.tables, **tables}
                commit = {
                    "version": latest.version + 1,
                    "tables": {
                        name: _table_to_json(table) for name, table in merged.items()
                    },
                    "progress": {**latest.progress, **progress},
                }
                path = self._commit_path(commit["version"])
                if self.files.publish(path, json.dumps(commit, indent=1).encode()):
                    return

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/_commits/{version:012d}.json"


class Snapshot(Mapping[str, DataFrame]):
    """The tables as of one commit. ``progress`` holds each stream's last committed micro-batch."""

    def __init__(
        self,
        warehouse: Warehouse,
        version: int,
        tables: Mapping[str, Table],
        progress: Mapping[str, int],
    ) -> None:
        self.warehouse = warehouse
        self.version = version
        self.tables = dict(tables)
        self.progress = dict(progress)
        self._opened: dict[tuple[str, Sequence[Part]], DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise MissingTableError(f"no table {name} in {self.warehouse.location}")
        return self.read(self.tables[name].schema, self.tables[name].parts)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's data folders."""
        return [self._path(part) for part in self.tables[name].parts]

    def declared_schema(self, name: str) -> StructType:
        """Return the schema with its NOT NULL constraints, which Spark's file readers drop."""
        return self.tables[name].schema

    def mirrored(self, name: str) -> set[str]:
        """Return the content ids of the source parts that a replica table is in sync with."""
        return set(self.tables[name].mirrored)

    def read(self, schema: StructType, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts of a table, excluding rows from replaced runs."""
        cache_key = (schema.json(), tuple(parts))
        if cache_key not in self._opened:
            spark = self.warehouse.spark
            path_groups = defaultdict(list)
            for part in parts:
                path_groups[part.replaced_runs].append(without_globs(self._path(part)))
            scans = [
                self._scan(schema, paths, replaced_runs)
                for replaced_runs, paths in path_groups.items()
            ]
            self._opened[cache_key] = union_all(
                scans or [create_small_table(spark, [], schema.toNullable())]
            )
        return self._opened[cache_key]

    def _scan(
        self, schema: StructType, paths: list[str], replaced_runs: Sequence[str]
    ) -> DataFrame:
        df = self.warehouse.spark.read.schema(schema).parquet(*paths)
        if replaced_runs:
            return df.filter(isnull("run_id") | ~col("run_id").isin(*replaced_runs))
        return df

    def _path(self, part: Part) -> str:
        return f"{self.warehouse.location}/{part.folder}"


class Transaction(Snapshot):
    """A snapshot that reads its own writes. Threads may modify different tables concurrently."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base.warehouse, base.version, base.tables, base.progress)
        self._base = base
        self._written: dict[str, list[Part]] = defaultdict(list)

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist. NOT NULL is enforced on write."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.tables.setdefault(name, Table(struct))

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``. If the schema is new, all columns become nullable."""
        schema_matches = name in self and _get_column_types(
            self.tables[name].schema
        ) == _get_column_types(df.schema)
        schema = self.tables[name].schema if schema_matches else df.schema.toNullable()
        schema = StructType([schema[column] for column in df.columns])
        self.tables[name] = Table(schema, (self._write(name, schema, df),))

    def replace_all(self, tables: Tables, names: Iterable[str] | None = None) -> None:
        """Overwrite the named tables concurrently. Defaults to all of ``tables``."""
        names = tables if names is None else names
        map_concurrently(
            self.warehouse.spark, lambda name: self.replace(name, tables[name]), names
        )

    def append(
        self, name: str, df: DataFrame, run_ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Append rows and return them as stored. Pass ``run_ids`` to let readers prune the part."""
        self.create(name, df.schema.toNullable())
        schema, parts, _ = self.tables[name]
        if _get_column_types(df.schema) != _get_column_types(schema):
            raise Refused(
                f"{name} is {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        part = self._write(name, schema, df, run_ids)
        self.tables[name] = Table(schema, (*parts, part))
        return self.read(schema, [part])

    def replace_runs(
        self,
        name: str,
        df: DataFrame,
        run_ids: Sequence[str],
        *,
        with_others: bool = False,
    ) -> DataFrame:
        """Replace the rows of the given runs with ``df``, without rewriting other runs.

        The new rows must belong to ``run_ids`` unless ``with_others`` is set.
        """
        self.create(name, df.schema.toNullable())
        schema, parts, _ = self.tables[name]
        remaining_parts = (_exclude_runs(part, run_ids) for part in parts)
        self.tables[name] = Table(
            schema, tuple(part for part in remaining_parts if part)
        )
        return self.append(name, df, None if with_others else run_ids)

    def retract(self, name: str) -> None:
        """Revert the table's last append, even if it has been committed."""
        schema, parts, _ = self.tables[name]
        self.tables[name] = Table(schema, parts[:-1])

    def supersede(self, name: str, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Delete committed rows whose key is in ``updates_df``. Uncommitted appends are kept.

        Only parts that contain a matching key are rewritten.
        """
        schema, parts, _ = self.tables[name]
        committed_parts = [part for part in parts if part not in self._written[name]]
        if not committed_parts:
            return
        delete_keys_df = materialize_lookup(updates_df.select(*keys))
        committed_df = self._scan(
            schema, [without_globs(self._path(part)) for part in committed_parts], ()
        )
        folder_col = expr("element_at(split(_metadata.file_path, '/'), -2) AS _folder")
        matched_df = lookup(
            committed_df.select(*keys, folder_col),
            delete_keys_df,
            keys,
            "left_semi",
            match_nulls=True,
        )
        folders = {
            f"{name}/{folder}"
            for (folder,) in matched_df.select("_folder").distinct().collect()
        }
        if affected_parts := [
            part for part in committed_parts if part.folder in folders
        ]:
            retained_df = lookup(
                self.read(schema, affected_parts),
                delete_keys_df,
                keys,
                "left_anti",
                match_nulls=True,
            )
            rewritten_part = self._write(
                name, schema, retained_df, _get_active_run_ids(affected_parts)
            )
            self.tables[name] = Table(
                schema, (rewritten_part, *(p for p in parts if p not in affected_parts))
            )

    def compact(
        self, name: str, merge: Callable[[Sequence[Part]], DataFrame] | None = None
    ) -> None:
        """Run tiered compaction, recursively merging the latest parts whenever they fill a level.

        After n appends the table has O(log n) parts, and each row is rewritten O(log n) times.
        ``merge`` returns the compacted rows for the given parts; by default all rows are kept.
        """
        schema, parts, _ = self.tables[name]
        older_parts = parts[:-PARTS_PER_LEVEL]
        latest_parts = parts[-PARTS_PER_LEVEL:]
        if (
            len(latest_parts) == PARTS_PER_LEVEL
            and len({part.level for part in latest_parts}) == 1
        ):
            df = merge(latest_parts) if merge else self.read(schema, latest_parts)
            merged_part = self._write(
                name, schema, df, _get_active_run_ids(latest_parts)
            )
            self.tables[name] = Table(
                schema,
                (*older_parts, merged_part._replace(level=latest_parts[0].level + 1)),
            )
            self.compact(name, merge)

    def mark_mirrored(self, name: str, parts: Sequence[Part]) -> None:
        """Record that the table is in sync with the given source parts."""
        self.tables[name] = self.tables[name]._replace(
            mirrored=tuple(p.content_id for p in parts)
        )

    def add_columns(
        self, name: str, columns_ddl: str, defaults: Mapping[str, str]
    ) -> list[str]:
        """Add any columns in ``columns_ddl`` that the table is missing, and return their names.

        No files are rewritten: Spark's reader fills in the SQL default for files that lack the
        column, as it does after ``ALTER TABLE ... ADD COLUMN ... DEFAULT``.
        """
        schema, parts, _ = self.tables[name]
        missing_fields = [
            field
            for field in StructType.fromDDL(columns_ddl)
            if field.name not in schema.names
        ]
        added_fields = [
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": defaults.get(field.name, "NULL")},
            )
            for field in missing_fields
        ]
        self.tables[name] = Table(StructType([*schema, *added_fields]), parts)
        return [field.name for field in added_fields]

    def commit(self) -> None:
        """Commit pending changes. The transaction remains usable afterwards."""
        try:
            self.warehouse.commit(self._base, self)
        except ConcurrentWriteError:
            self.roll_back()
            raise
        finally:
            # After any other error the commit may have succeeded, so its folders must be kept.
            self._written.clear()
        self._base = Snapshot(self.warehouse, self.version, self.tables, self.progress)

    def roll_back(self, *names: str) -> None:
        """Undo uncommitted changes to these tables (default: all) and delete their new folders."""
        for name in names or {*self.tables, *self._written}:
            self.tables.pop(name, None)
            if name in self._base:
                self.tables[name] = self._base.tables[name]
            for part in self._written.pop(name, []):
                self.warehouse.files.remove(self._path(part))

    def _write(
        self,
        name: str,
        schema: StructType,
        df: DataFrame,
        run_ids: Sequence[str] | None = None,
    ) -> Part:
        folder = f"{name}/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        part = Part(folder, None if run_ids is None else tuple(run_ids))
        self._written[name].append(part)
        not_null_checks = {
            field.name: coalesce(
                field.name, raise_error(f"{name}.{field.name} is NOT NULL")
            )
            for field in schema
            if not field.nullable
        }
        validated_df = df.select(*schema.names).withColumns(not_null_checks)
        with writing(validated_df.sparkSession):
            validated_df.write.options(**COMPACT_OPTIONS).parquet(self._path(part))
        return part


def resolve_table_source(tables: Tables, name: str) -> Tables:
    """Unwrap any overlays and return the underlying mapping that provides the table."""
    while isinstance(tables, ChainMap):
        tables = next(
            (layer for layer in tables.maps if name in layer), tables.maps[-1]
        )
    return tables


def read_run_rows(tables: Tables, name: str, *run_ids: str) -> DataFrame:
    """Read a table's rows for the given runs. Warehouse parts are pruned before file listing."""
    if isinstance(tables, Snapshot):
        (schema, parts, _), requested_runs = tables.tables[name], set(run_ids)
        df = tables.read(
            schema, [p for p in parts if p.runs is None or requested_runs & set(p.runs)]
        )
    else:
        df = tables[name]
    return df.filter(col("run_id").isin(*run_ids))


def _exclude_runs(part: Part, run_ids: Sequence[str]) -> Part | None:
    """Return the part with these runs marked as replaced, or None if no active runs remain."""
    matching_runs = set(run_ids) if part.runs is None else set(run_ids) & set(part.runs)
    replaced_runs = matching_runs.union(part.replaced_runs)
    if part.runs is not None and replaced_runs.issuperset(part.runs):
        return None
    return part._replace(replaced_runs=tuple(sorted(replaced_runs)))


def _get_active_run_ids(parts: Sequence[Part]) -> list[str] | None:
    if any(part.runs is None for part in parts):
        return None
    return sorted(
        {run for part in parts for run in part.runs if run not in part.replaced_runs}
    )


def _get_changed_entries(
    before: Mapping[str, object], after: Mapping[str, object]
) -> dict:
    return {name: value for name, value in after.items() if before.get(name) != value}


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _table_to_json(table: Table) -> dict:
    parts = [part._asdict() for part in table.parts]
    return {"parts": parts, "schema": table.schema.json(), "mirrored": table.mirrored}


def _table_from_json(table: Mapping) -> Table:
    parts = tuple(
        Part(
            part["folder"],
            None if part["runs"] is None else tuple(part["runs"]),
            tuple(part["replaced_runs"]),
            part.get("level", 0),
        )
        for part in table["parts"]
    )
    schema = StructType.fromJson(json.loads(table["schema"]))
    return Table(schema, parts, tuple(table.get("mirrored", ())))
