"""From a raw corpus to packed training sequences, in five stages.

Each stage consumes the full output of the previous one and is materialized as Parquet before the
next starts, so losing an executor recomputes at most part of one stage. All stages but the last
preserve their input columns and keep ``n_chars`` accurate. Edge cases are handled as documented
by the operators in ``aerosift.llm``, and every stage accepts empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from aerosift.llm import queries
from aerosift.llm.frames import column, unpack_rows
from aerosift.llm.line_dedup import drop_repeated_lines, has_content
from aerosift.llm.mixing import mix_sources
from aerosift.llm.packing import sequences
from aerosift.llm.simhash_dedup import drop_near_duplicates
from aerosift.session import build_session
from aerosift.sources.files import PARQUET_OPTIONS, FileSystem, without_globs
from aerosift.sources.scratch import create_scratch_folder
from aerosift.sources.tables import TableFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    Scores depend only on the text, so duplicate rows are kept or dropped together.
    """
    nested_df = docs.select(struct("*").alias("row"), "text")
    scored_df = queries.fit_quality_classifier(spark, sf_dir).score(
        nested_df, queries.SCORE_THRESHOLD
    )
    return unpack_rows(scored_df.filter("predicted = 1"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents that lose all their words.

    Null and empty texts are unchanged. Rows with the same ID and text lose the same lines.
    """
    metadata_col = struct("*").dropFields("text").alias("row")
    deduped_df = drop_repeated_lines(docs.select(metadata_col, "doc_id", "text"))
    is_unchanged = size("removed_lines") == 0
    updated_cols = {"text": col("text")}
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            text_length
        )
    filtered_df = unpack_rows(
        deduped_df.filter(is_unchanged | has_content(col("text"))), **updated_cols
    )
    return filtered_df.select(*map(column, docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of SimHash near-duplicates.

    Null and empty texts form one cluster, identical rows are deduplicated, and null IDs sort last.
    """
    return drop_near_duplicates(docs, **queries.SIMHASH_OPTIONS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their ID.

    Texts without words are dropped. Null is treated as its own source, and duplicate rows are
    counted separately.
    """
    return mix_sources(docs, queries.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each document copy, with its token IDs and sequence position.

    A null or empty text yields one piece containing only the end-of-text token.
    """
    return queries.pack_training_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, which must also contain ``labels``."""
    docs = TableFolder(spark, sf_dir)["documents"]
    previous_path = None
    scratch_dir = create_scratch_folder(spark, "pipeline")
    for stage_name, transform in STAGES:
        output_path = f"{scratch_dir}/{stage_name}"
        transform(spark, docs, sf_dir).write.options(**PARQUET_OPTIONS).parquet(
            output_path
        )
        if previous_path:
            FileSystem(spark, scratch_dir).remove(previous_path)
        docs = spark.read.parquet(without_globs(output_path))
        previous_path = output_path
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    sequences(run(build_session(), arguments.tables)).write.parquet(arguments.output)
