"""Utilities for the NumPy and Arrow code that runs inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from aerosift.sources.files import FileSystem
from aerosift.sources.scratch import create_scratch_folder

# Limits on how much text a task processes at a time. An oversized text gets its own slice.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 2048

_applications_with_package: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on executors that may not have it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    FileSystem(spark, path).publish(path, buffer.getvalue())
    sc.addPyFile(path)
    _applications_with_package.add(sc.applicationId)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield size-bounded slices of a string or binary array, without splitting any value."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(values):
        byte_limit_stop = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + SLICE_BYTES, "right"
        )
        stop = int(np.clip(byte_limit_stop, start + 1, start + SLICE_ROWS))
        yield slice(start, stop)
        start = stop
    # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterator[pa.RecordBatch], column_name: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of the given column in each batch."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column_name])
    )


def with_scores(
    df: DataFrame,
    text: Column,
    score_fn: Callable[[pa.Array], np.ndarray],
    threshold: float,
) -> DataFrame:
    """Add ``score`` and ``predicted``. ``score_fn`` is broadcast, so its size must be bounded."""
    ship_package(df.sparkSession)
    scorer = df.sparkSession.sparkContext.broadcast(score_fn)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([[], *(scorer.value(texts[s]) for s in iter_slices(texts))])
        )

    # Mark the UDF nondeterministic so a filter on the score does not evaluate it a second time.
    scored_df = df.withColumn("score", score_texts.asNondeterministic()(text))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


class WordBatch(NamedTuple):
    """Dictionary-encoded words, so that each distinct word is processed once per batch.

    ``spellings`` is the dictionary of distinct words, ``codes`` holds the dictionary index of
    every word in text order, and ``counts`` holds the number of words in each text.
    """

    spellings: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        if empty_indices.size:
            text_indices = np.searchsorted(np.cumsum(counts), empty_indices, "right")
            counts -= np.bincount(text_indices, minlength=len(texts))
            codes = np.delete(codes, empty_indices)
        return cls(encoded.dictionary, codes, counts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the spans ``starts[i] : starts[i] + lengths[i]``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique integers. Sorting is faster than NumPy's hashing at these sizes."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=sorted_values[:1] - 1) != 0]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack values into an Arrow binary array with one element per span."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(packed: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary array into values and offsets. Inverse of ``to_binary``."""
    values = np.frombuffer(b"".join(packed.to_pylist()), dtype)
    return values, lengths_to_offsets(
        pc.binary_length(packed).to_numpy() // values.itemsize
    )
