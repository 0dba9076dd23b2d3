"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding). The tokenizer file is read from ``$TOKENIZER_DIR``.
If an operator's output is as large as the corpus, its query returns sizes and checksums instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length

from aerosift.llm.embedding_dedup import find_near_duplicate_vectors
from aerosift.llm.frames import text_or_empty
from aerosift.llm.mixing import Mixture, plan_mix
from aerosift.llm.multi_index import find_nearest_neighbours
from aerosift.llm.packing import pack_documents
from aerosift.llm.quality import QualityClassifier
from aerosift.llm.sharding import assign_shards
from aerosift.llm.simhash_dedup import find_near_duplicate_groups
from aerosift.llm.token_files import read_token_files, write_token_files
from aerosift.llm.tokenizing import DocumentTokenizer, ids_checksum
from aerosift.llm.toxicity import ToxicityClassifier
from aerosift.sources.scratch import create_scratch_folder
from aerosift.sources.tables import TableFolder

SCORE_THRESHOLD = 0.7
MIXTURE = Mixture(weights=(5, 2, 1), scale=1.0, max_repeats=3)
SIMHASH_OPTIONS = {"shingle_words": 3, "max_distance": 2}
SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality, holding out a quarter of the labels for evaluation."""
    scored = fit_quality_classifier(spark, folder).score(
        _read_documents(spark, folder), SCORE_THRESHOLD
    )
    return scored.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and source target under the production mixture."""
    plan = plan_mix(_read_documents(spark, folder), MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def toxicity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    tables = TableFolder(spark, folder)
    held_out = _in_fold(1, of=3)
    classifier = ToxicityClassifier.fit(
        tables["documents"], tables["labels"].filter(~held_out)
    )
    scored = classifier.score(tables["documents"], SCORE_THRESHOLD)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95 and its connected component."""
    return find_near_duplicate_vectors(
        TableFolder(spark, folder)["embeddings"], threshold=0.95
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document piece in the training sequences."""
    return pack_training_sequences(_read_documents(spark, folder)).drop("ids")


def multi_index_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = TableFolder(spark, folder)["embeddings"]
    return find_nearest_neighbours(embeddings, is_query=col("vec_id") % 20 == 0, k=20)


def stratified_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of equal row count, stratified by source."""
    return assign_shards(_read_documents(spark, folder), shards=8).select(
        "doc_id",
        (octet_length(text_or_empty("text")).cast("long") + 1).alias("size"),
        crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, folder).select("doc_id", "text"), **SIMHASH_OPTIONS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def simple8b_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read them back and summarise each document."""
    output_folder = create_scratch_folder(spark, "tokens")
    write_token_files(
        _read_documents(spark, folder), _tokenizer(spark, end_id=2), output_folder
    )
    stored = read_token_files(spark, output_folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def fit_quality_classifier(spark: SparkSession, folder: str) -> QualityClassifier:
    """Fit the quality classifier on the folder's labels, excluding the held-out fold."""
    tables = TableFolder(spark, folder)
    return QualityClassifier.fit(
        tables["documents"], tables["labels"].filter(~_in_fold(2, of=4))
    )


def pack_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents into training sequences, returning each piece with its ids and checksum."""
    tokenizer = _tokenizer(documents.sparkSession, end_id=0)
    checksum = ids_checksum("ids", tokenizer.dtype).alias("ids_crc32")
    return pack_documents(documents, tokenizer, SEQUENCE_LENGTH).pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder)["documents"]


def _tokenizer(spark: SparkSession, end_id: int) -> DocumentTokenizer:
    return DocumentTokenizer(
        spark, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}", end_id
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
