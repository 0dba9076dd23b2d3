"""Model-based suggestions for data repairs. Each query logs its metrics on a holdout set."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aerosift.learning.amounts import build_amount_examples, predict_amounts
from aerosift.learning.triage import suggest_decisions
from aerosift.plans.layers import Layers
from aerosift.sources.tables import TableFolder

# Start of the holdout set. A time-based split reflects how the model will do on future records.
TRIAGE_HOLDOUT_FROM = datetime(2024, 8, 1)

log = logging.getLogger(__name__)


def learned_amount_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each raw payment's amount from flight features, with the route mean as a baseline."""
    predictions = predict_amounts(
        build_amount_examples(Layers.without_amounts(spark, folder))
    )
    log.info("mean absolute error of amounts: %s", predictions.scores.asDict())
    return predictions.rows


def learned_quarantine_triage(
    spark: SparkSession, folder: str, holdout_from: datetime = TRIAGE_HOLDOUT_FROM
) -> DataFrame:
    """Suggest a decision per quarantined record, with its category's usual one as a baseline."""
    predictions = suggest_decisions(
        TableFolder(spark, folder)["quarantine_records"], holdout_from
    )
    log.info("accuracy of suggested decisions: %s", predictions.scores.asDict())
    return predictions.rows
