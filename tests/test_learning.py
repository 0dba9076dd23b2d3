"""Tests for the amount imputation and triage models, evaluated on holdout data."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql.functions import expr

from aerosift.learning.amounts import build_amount_examples, predict_amounts
from aerosift.learning.triage import suggest_decisions
from aerosift.plans.layers import Layers
from aerosift.sources.scratch import materialize
from aerosift.sources.tables import TableFolder
from tests.samples import make_booking, make_flight, make_payment
from tests.support import make_raw_tables, collect_sorted_rows, table

HOLDOUT_FROM = datetime(2024, 8, 1)


def test_amount_model_beats_route_mean_baseline_without_holdout_leakage(
    spark, larger_folder
):
    examples_df = materialize(
        build_amount_examples(Layers.without_amounts(spark, larger_folder))
    )
    masked_amount = expr("if(row_role = 'HOLDOUT', 1D, actual_amount)")
    predictions = predict_amounts(examples_df)
    masked_predictions = predict_amounts(
        examples_df.withColumn("actual_amount", masked_amount).repartition(5)
    )

    assert predictions.scores.holdout_rows > 1000
    assert predictions.scores.model_error < 0.8 * predictions.scores.baseline_error
    columns = ("raw_payment_row_id", "predicted_amount", "baseline_amount")
    predicted_rows = collect_sorted_rows(predictions.rows, *columns)
    assert predicted_rows == collect_sorted_rows(masked_predictions.rows, *columns)
    assert len(predicted_rows) == examples_df.count()
    assert all(math.isfinite(amount) for _, amount, _ in predicted_rows)


def test_amount_predictions_fall_back_to_route_means(spark):
    refunds = [
        ("B1", "-10"),
        ("B1", "-20"),
        ("B9", "-60"),
        ("B1", "5"),
        ("B1", "?"),
        (None, None),
    ]
    tables = make_raw_tables(
        spark,
        flights=[make_flight("V01")],
        bookings=[make_booking("B1")],
        payments=[make_payment(None, *refund) for refund in refunds],
    )
    examples_df = materialize(
        build_amount_examples(Layers(spark, tables, fill_payments=False))
    )

    assert collect_sorted_rows(predict_amounts(examples_df).rows)[3:] == [
        (4, "HOLDOUT", 5, -15, -15),
        (5, "IMPUTE", None, -15, -15),
        (6, "IMPUTE", None, -30, -30),
    ]
    untrained_df = predict_amounts(examples_df.filter("row_role != 'TRAIN'")).rows
    assert (
        collect_sorted_rows(untrained_df, "baseline_amount", "predicted_amount")
        == [(None, None)] * 3
    )


def test_triage_model_beats_majority_baseline_without_holdout_leakage(
    spark, larger_folder
):
    quarantine_df = TableFolder(spark, larger_folder)["quarantine_records"]
    masked_decision = expr("if(created_at >= '2024-08-01', 'OTHER', review_decision)")
    triage = suggest_decisions(quarantine_df, HOLDOUT_FROM)
    masked_triage = suggest_decisions(
        quarantine_df.withColumn("review_decision", masked_decision), HOLDOUT_FROM
    )

    assert triage.scores.model_accuracy > triage.scores.baseline_accuracy
    columns = ("quarantine_id", "suggested_decision", "confidence")
    suggestions = collect_sorted_rows(triage.rows, *columns)
    assert suggestions == collect_sorted_rows(masked_triage.rows, *columns)
    assert len(suggestions) == quarantine_df.count()
    assert all(0 < confidence < 1 for _, _, confidence in suggestions)


def test_triage_handles_unseen_categories_and_malformed_payloads(spark):
    def make_record(quarantine_id, category, decision, payload=None):
        return {
            "quarantine_id": quarantine_id,
            "issue_category": category,
            "review_decision": decision,
            "original_payload": payload,
            "created_at": datetime(2024, 1, 1),
        }

    # The malformed payloads are synthetic test data.
    quarantine_df = table(
        spark,
        "quarantine_records",
        make_record(1, "tied", "RELEASE"),
        make_record(2, "tied", "CORRECT"),
        make_record(3, "other", "RELEASE"),
        make_record(4, "tied", None, '{"status": [1'),
        make_record(5, "unseen", None, "[]"),
    )
    columns = ("baseline_decision", "suggested_decision")
    open_df = suggest_decisions(quarantine_df, HOLDOUT_FROM).rows.filter(
        "row_role = 'OPEN'"
    )
    assert collect_sorted_rows(open_df, *columns) == [
        ("CORRECT", "CORRECT"),
        ("RELEASE", "RELEASE"),
    ]
    untrained_df = suggest_decisions(quarantine_df, datetime(2020, 1, 1)).rows
    assert (
        collect_sorted_rows(untrained_df, *columns, "confidence")
        == [(None, None, None)] * 5
    )
