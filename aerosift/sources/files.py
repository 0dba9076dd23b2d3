"""File system helpers for listings and small control files on any Hadoop-compatible storage."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from aerosift.errors import Refused

# Dictionary encoding does not help ids, hashes or payloads, and attempting it takes a third of the
# write time. These columns have low cardinality, so their dictionaries let readers skip row groups.
_DICTIONARY_ENCODED_COLUMNS = (
    "run_id",
    "source_file",
    "entity_name",
    "status",
    "airline",
    "payment_category",
)
PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    **{
        f"parquet.enable.dictionary#{column}": "true"
        for column in _DICTIONARY_ENCODED_COLUMNS
    },
}

# Snappy, Spark's default, cannot compress the hashes and digits that make up most of a record.
COMPACT_OPTIONS = {
    **PARQUET_OPTIONS,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class FileSystem:
    """Wrapper for the file system at ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        try:
            self._fs = self._path(location).getFileSystem(
                spark._jsc.hadoopConfiguration()
            )
        except Py4JJavaError as error:
            raise Refused(
                f"cannot open {location}: {error.java_exception.getMessage()}"
            ) from error

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so that equivalent paths compare equal."""
        return self._fs.makeQualified(self._path(path)).toString().rstrip("/")

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entries(self, path: str) -> list[FileEntry]:
        """List a folder's contents, or a single file, excluding hidden and Office lock files.

        Entries are in natural sort order, so ``part-2`` comes before ``part-10``.
        """
        if not self.exists(path):
            return []
        all_entries = [
            FileEntry(
                status.getPath().toString(), status.isDirectory(), status.getLen()
            )
            for status in self._fs.listStatus(self._path(path))
        ]
        visible = [
            entry
            for entry in all_entries
            if not entry.name.startswith((".", "_", "~$"))
        ]
        return sorted(visible, key=lambda entry: (_natural_key(entry.name), entry.name))

    def files_under(self, path: str) -> list[FileEntry]:
        """List files recursively, depth first in the order of ``entries``."""
        return [
            file
            for entry in self.entries(path)
            for file in (self.files_under(entry.path) if entry.is_folder else [entry])
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, if any."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def read_bytes(self, path: str) -> bytes:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    @contextmanager
    def open_text(self, path: str) -> Iterator[io.TextIOBase]:
        """Open a file as a text stream, decompressing it if its extension matches a codec."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._fs.getConf()).getCodec(self._path(path))
        raw_stream = self._fs.open(self._path(path))
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            yield io.TextIOWrapper(
                _JavaStreamReader(stream), "utf-8-sig", "replace", newline=""
            )

    def publish(self, path: str, content: bytes) -> bool:
        """Create a file atomically by renaming a temp file. Return False if the path exists."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        if not self.exists(path) and self._fs.rename(temp_path, self._path(path)):
            return True
        self._fs.delete(temp_path, False)
        if not self.exists(path):
            raise OSError(f"cannot write {path}")
        return False

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def remove(self, folder: str) -> None:
        """Delete a folder recursively. Only for uniquely named folders the caller just created."""
        self._fs.delete(self._path(folder), True)

    def new_temporary_folder(self, parent: str, label: str) -> str:
        """Create a unique folder under ``parent`` that is deleted when the application exits."""
        folder = self._path(f"{parent}/{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)
        return self.qualified(folder.toString())


class _JavaStreamReader(io.RawIOBase):
    def __init__(self, stream: JavaObject) -> None:
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray) -> int:
        chunk = self._stream.readNBytes(len(buffer))
        buffer[: len(chunk)] = chunk
        return len(chunk)


def without_globs(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def normalize_file_path(uri: str) -> str:
    """Return a SQL expression converting ``_metadata.file_path`` to the format used in listings."""
    return (
        f"regexp_replace(url_decode(replace({uri}, '+', '%2B')), '^([^/]+:)///', '$1/')"
    )


def _natural_key(name: str) -> list[str | int]:
    parts = re.split(r"([0-9]+)", name)
    return [int(part) if index % 2 else part for index, part in enumerate(parts)]
