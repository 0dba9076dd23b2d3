"""Store model suggestions and scores in separate tables, without modifying amounts or reviews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from aerosift.concurrency import run_concurrently
from aerosift.learning.amounts import build_amount_examples, predict_amounts
from aerosift.learning.triage import suggest_decisions
from aerosift.sources.tables import Tables, create_small_table
from aerosift.sources.warehouse import Warehouse


def store_suggestions(
    tables: Tables, warehouse: Warehouse, holdout_from: datetime
) -> DataFrame:
    """Publish imputed amounts and suggested quarantine decisions, and return the model scores."""
    amount_predictions, triage_predictions = run_concurrently(
        warehouse.spark,
        lambda: predict_amounts(build_amount_examples(tables)),
        lambda: suggest_decisions(tables["quarantine_records"], holdout_from),
    )
    scores_df = create_small_table(
        warehouse.spark,
        [
            ("amounts", "mean absolute error", *amount_predictions.scores),
            ("triage", "accuracy", *triage_predictions.scores),
        ],
        "model string, measure string, holdout_rows bigint, of_model double, of_baseline double",
    )
    warehouse.publish(
        {
            "suggested_amounts": amount_predictions.rows.filter("row_role = 'IMPUTE'"),
            "suggested_decisions": triage_predictions.rows.filter("row_role = 'OPEN'"),
            "triage_rules": triage_predictions.rules,
            "suggestion_scores": scores_df,
        }
    )
    return scores_df
