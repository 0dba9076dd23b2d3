from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, length, lit, when

import corpus_pipeline
from aerosift.llm import queries
from aerosift.llm.frames import stage
from aerosift.sources.tables import TableFolder
from tests.llm import corpus


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts(spark, sample_folder) -> dict[int, str]:
    return dict(
        TableFolder(spark, sample_folder)["documents"]
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_classifier, "quality"), (queries.toxicity_classifier, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, larger_folder, tmp_path, query, label
):
    tables = TableFolder(spark, larger_folder)
    scored_df = stage(query(spark, larger_folder))
    labeled_df = scored_df.join(tables["labels"], "doc_id")
    is_correct = (col("predicted") == col(label)).cast("int")
    recalls = (
        labeled_df.filter("held_out").groupBy(label).agg(avg(is_correct)).collect()
    )
    assert np.mean([recall for _, recall in recalls]) >= 0.85

    flipped_label = when(col("held_out"), 1 - col(label)).otherwise(col(label))
    labeled_df.select("doc_id", flipped_label.alias(label)).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    tables["documents"].repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_scores = dict(query(spark, str(tmp_path)).select("doc_id", "score").collect())
    assert rerun_scores == pytest.approx(
        dict(scored_df.select("doc_id", "score").collect())
    )


def test_token_file_checksums_match_reference_token_ids(spark, sample_folder, texts):
    start, expected = 0, []
    for doc_id, text in sorted(texts.items()):
        ids = corpus.tokenize_reference(text, 2)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert (
        sorted(queries.simple8b_token_files(spark, sample_folder).collect()) == expected
    )


def test_packed_chunk_checksums_match_reference_token_ids(spark, sample_folder, texts):
    for chunk in queries.best_fit_packing(spark, sample_folder).collect():
        ids = corpus.tokenize_reference(texts[chunk.doc_id], 0)[
            chunk.start : chunk.start + 2048
        ]
        assert (chunk.length, chunk.ids_crc32) == (len(ids), checksum(ids))


def test_shard_checksums_match_source_texts(spark, sample_folder, texts):
    rows = queries.stratified_sharding(spark, sample_folder).collect()
    expected = {
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()
    }
    assert {row[:3] for row in rows} == expected


def test_every_stage_transforms_sample_and_edge_case_rows(spark, sample_folder):
    sample_df = TableFolder(spark, sample_folder)["documents"]
    edge_case_df = corpus.documents(spark, corpus.EDGE_CASE_DOCUMENTS).withColumn(
        "n_chars", length("text")
    )
    docs = sample_df.union(sample_df.filter("doc_id < 20")).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    colliding_output_columns = {"score": lit(5), "removed_lines": lit(5)}
    docs = corpus.with_colliding_columns(docs.withColumns(colliding_output_columns))
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(run_stage(spark, docs, sample_folder))
        stage_outputs.append(docs.collect())
    filtered, line_deduped, near_deduped, mixed, chunks = stage_outputs

    assert (
        0.7 * sample_df.count()
        < len({row.doc_id for row in filtered})
        < sample_df.count()
    )
    assert all(row.text.strip() for row in filtered)
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    line_counts = Counter(
        line for row in near_deduped for line in row.text.split("\n") if line.strip()
    )
    assert len(near_deduped) < len(line_deduped) < len(filtered)
    assert max(line_counts.values()) == 1
    assert max(Counter(row.text for row in mixed).values()) in (2, 3)
    assert corpus.preserves_colliding_columns(mixed)
    assert {(row.score, row.removed_lines) for row in mixed} == {(5, 5)}
    assert sum(c.length for c in chunks) == sum(
        len(corpus.tokenize_reference(r.text, 0)) for r in mixed
    )


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("line_dedup", [1, 2, 3, 7, 7, None]),
        ("simhash_near_dedup", [1, 7, None]),
        ("source_mix", [7, 7, 8, None]),
        ("best_fit_packing", [1, 2, 3, 7, 7, 8, None]),
    ],
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(
    spark, sample_folder, name, kept_ids
):
    text = corpus.generate_text(1, 50)
    other_text = corpus.generate_text(2, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (7, text),
        (7, text),
        (8, text),
        (None, other_text),
    ]
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, [(*row, None) for row in rows])
    )
    result_rows = dict(corpus_pipeline.STAGES)[name](
        spark, docs, sample_folder
    ).collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(kept_ids)


def test_line_dedup_fully_removes_near_duplicate_with_multiple_edited_lines(
    spark, sample_folder
):
    # The documents and the edits in the near-duplicate are synthetic.
    line_lengths = [12, 20, 35, 55, 70, 90, 25, 40]
    texts = {
        doc_id: "\n".join(
            corpus.generate_text(100 * doc_id + n, num_words)
            for n, num_words in enumerate(line_lengths)
        )
        for doc_id in (1, 2, 3)
    }
    edit_counts = [1, 2, 3, 4, 4, 5, 0, 0]
    near_duplicate = "\n".join(
        map(corpus.edited, texts[1].split("\n"), range(len(edit_counts)), edit_counts)
    )
    docs = corpus.documents(spark, [*texts.items(), (4, near_duplicate)])
    deduped_df = dict(corpus_pipeline.STAGES)["line_dedup"](spark, docs, sample_folder)
    assert dict(deduped_df.select("doc_id", "text").collect()) == texts


def test_pipeline_handles_empty_corpus(spark, sample_folder, tmp_path):
    for name in ("documents", "labels"):
        df = TableFolder(spark, sample_folder)[name]
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
