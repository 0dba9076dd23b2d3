"""Read and write a tokenised corpus as Simple-8b encoded files, sorted by ascending document id.

Each folder contains two tables. Parquet is used only as a container format, because it provides
atomic task commits and works on any storage that Spark can write to.

``data`` has one row per document: ``doc_id``; ``part``, its partition id; ``start``, its token
offset within the partition; ``words``, its little-endian 64-bit words; and ``offsets``,
little-endian 32-bit indices into those words. Each block of ``IDS_PER_BLOCK`` ids has two offsets:
the end of its main stream and the end of its outlier stream.

``index`` has one row per partition, with ``base``, the total token count of all earlier
partitions. It is written last, so its presence marks the folder as complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)

from aerosift.llm import simple8b
from aerosift.llm.frames import column, text_or_empty
from aerosift.llm.tasks import (
    from_binary,
    lengths_to_offsets,
    ship_package,
    split_batches,
    span_indices,
    to_binary,
)
from aerosift.llm.tokenizing import DocumentTokenizer
from aerosift.sources.files import PARQUET_OPTIONS, without_globs

IDS_PER_BLOCK = 512

_DATA_SCHEMA = "doc_id long, start long, n_tokens long, words binary, offsets binary"
_FILE_OPTIONS = {
    **PARQUET_OPTIONS,
    "compression": "none",
    "parquet.block.size": str(32 << 20),
}


def write_token_files(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenise texts without truncation and write the ids. Fail if token files already exist.

    Edge cases: null or empty text is encoded as just the end id. Duplicate rows and document ids
    are all written, ordered by a hash of their text, and null ids sort last. Other columns are
    ignored. Empty input produces files with no documents.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches(batches, "text"):
            ids, token_offsets = tokenizer.encode(batch["text"])
            words, offsets = _encode_documents(ids, np.diff(token_offsets))
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    tokens_written + token_offsets[:-1],
                    np.diff(token_offsets),
                    words,
                    offsets,
                ],
                ["doc_id", "start", "n_tokens", "words", "offsets"],
            )
            tokens_written += len(ids)

    texts_df = documents.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    encoded_df = texts_df.orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    ).mapInArrow(encode_batches, _DATA_SCHEMA)
    data_df = encoded_df.withColumn("part", spark_partition_id())
    data_df.write.options(**_FILE_OPTIONS).parquet(f"{folder}/data")

    stored_df = _read_encoded_documents(documents.sparkSession, folder)
    partition_sizes = stored_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    base_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    partition_sizes.select("part", base_offset.alias("base")).write.parquet(
        f"{folder}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (corpus-wide offset), ``n_tokens`` and ``ids`` per document.

    ``ids`` holds the decoded token ids as little-endian unsigned 32-bit integers.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            ids, token_offsets = _decode_documents(batch["words"], batch["offsets"])
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["start"],
                    np.diff(token_offsets),
                    to_binary(ids, token_offsets),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    ship_package(spark)
    # The index has only one row per write task, so it is small enough to broadcast.
    index_df = broadcast(spark.read.parquet(without_globs(f"{folder}/index")))
    indexed_documents = _read_encoded_documents(spark, folder).join(index_df, "part")
    return indexed_documents.selectExpr(
        "doc_id", "base + start AS start", "words", "offsets"
    ).mapInArrow(decode_batches, "doc_id long, start long, n_tokens long, ids binary")


def read_block(words: bytes, offsets: bytes, block_index: int) -> np.ndarray:
    """Decode the token ids in one block of a stored document, without decoding earlier blocks."""
    bounds = np.append(0, np.frombuffer(offsets, "<u4"))[
        2 * block_index : 2 * block_index + 3
    ]
    return simple8b.decode(
        np.frombuffer(words, "<u8")[bounds[0] : bounds[2]], np.diff(bounds)
    )[0]


def _read_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_DATA_SCHEMA}, part int").parquet(
        without_globs(f"{folder}/data")
    )


def _encode_documents(
    ids: np.ndarray, lengths: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    block_counts = -(-lengths // IDS_PER_BLOCK)
    remaining = (
        np.repeat(lengths, block_counts)
        - span_indices(np.zeros_like(block_counts), block_counts) * IDS_PER_BLOCK
    )
    words, stream_sizes = simple8b.encode(ids, np.minimum(remaining, IDS_PER_BLOCK))
    doc_stream_offsets = lengths_to_offsets(2 * block_counts)
    word_offsets = lengths_to_offsets(stream_sizes)
    stream_ends = word_offsets[1:] - np.repeat(
        word_offsets[doc_stream_offsets[:-1]], 2 * block_counts
    )
    return to_binary(words, word_offsets[doc_stream_offsets]), to_binary(
        stream_ends.astype("<u4"), doc_stream_offsets
    )


def _decode_documents(
    packed_words: pa.Array, packed_offsets: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words, doc_word_offsets = from_binary(packed_words, "<u8")
    stream_ends, doc_stream_offsets = from_binary(packed_offsets, "<u4")
    stream_sizes = np.diff(
        stream_ends + np.repeat(doc_word_offsets[:-1], np.diff(doc_stream_offsets)),
        prepend=0,
    )
    ids, block_lengths = simple8b.decode(words, stream_sizes)
    return ids, lengths_to_offsets(block_lengths)[doc_stream_offsets // 2]
