"""Suggest review decisions for quarantined records, based on manual reviews of similar records.

The model is a decision stump per issue category: it selects the single feature that best explains
deviations from the majority decision, such as "the booking was cancelled" or "there is no id".
Reviewers can read and verify these rules, which matters more here than a marginal accuracy gain.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, get

from aerosift.functions.literals import literal, sql_value_at
from aerosift.model import ENTITIES
from aerosift.operators.joins import join_statistics, lookup
from aerosift.sources.scratch import materialize

# Low-cardinality payload columns are used directly as features. The others only contribute a
# presence flag, so that no name or document number ends up in a rule.
CATEGORICAL_COLUMNS = ("status", "gender", "payment_method", "airline")

_BUSINESS_COLUMNS = tuple(
    dict.fromkeys(name for entity in ENTITIES for name in entity.cells)
)
CANDIDATE_FEATURES = {
    "none": "''",
    "entity_name": "entity_name",
    "severity": "severity",
    "reason": "reason",
    "has_identifier": "trim(record_identifier) != ''",
    "has_payload": "original_payload IS NOT NULL",
    **{name: f"upper(trim(cells.{name}))" for name in CATEGORICAL_COLUMNS},
    **{
        f"has_{name}": f"trim(cells.{name}) != ''"
        for name in _BUSINESS_COLUMNS
        if name not in CATEGORICAL_COLUMNS
    },
}

# Minimum sign-test z-score for a rule to override the majority decision.
SIGNIFICANCE_THRESHOLD = 2.5


class TriageResult(NamedTuple):
    """Suggested decisions, learned rules and holdout metrics.

    ``scores`` contains ``holdout_rows``, ``model_accuracy`` and ``baseline_accuracy``.
    """

    rows: DataFrame
    rules: DataFrame
    scores: Row


def suggest_decisions(quarantine: DataFrame, holdout_from: datetime) -> TriageResult:
    """Train on reviewed records created before ``holdout_from`` and predict for all records."""
    payload_schema = ", ".join(f"{name} string" for name in _BUSINESS_COLUMNS)
    features_sql = ", ".join(
        f"coalesce(string({expr}), '')" for expr in CANDIDATE_FEATURES.values()
    )
    records = materialize(
        quarantine.withColumn(
            "cells", from_json("original_payload", payload_schema)
        ).selectExpr(
            "quarantine_id",
            f"""CASE WHEN review_decision IS NULL THEN 'OPEN'
                     WHEN created_at >= {literal(holdout_from)} THEN 'HOLDOUT'
                     ELSE 'TRAIN' END AS row_role""",
            "review_decision",
            "issue_category",
            f"array({features_sql}) AS traits",
        )
    )
    decision_counts = materialize(
        records.filter("row_role = 'TRAIN'")
        .selectExpr(
            "issue_category", "posexplode(traits) AS (trait, value)", "review_decision"
        )
        .groupBy("issue_category", "trait", "value", "review_decision")
        .count()
    )
    rules = materialize(_learn_rules(decision_counts))
    predictions = materialize(_apply_rules(records, rules, decision_counts))
    scores = predictions.filter("row_role = 'HOLDOUT'").selectExpr(
        "count(*) AS holdout_rows",
        "avg(int(suggested_decision = review_decision)) AS model_accuracy",
        "avg(int(baseline_decision = review_decision)) AS baseline_accuracy",
    )
    readable_rules = rules.withColumn(
        "trait", F.expr(sql_value_at(CANDIDATE_FEATURES, "trait"))
    )
    return TriageResult(predictions, readable_rules, scores.first())


def _get_majority_decisions(decision_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's most frequent ``decision``, its count (``wins``) and smoothed share."""
    return decision_counts.groupBy(*group_cols).agg(
        F.expr("min_by(review_decision, (-count, review_decision)) AS decision"),
        F.expr("max(count) AS wins"),
        F.expr("(max(count) + 1) / (sum(count) + 2) AS confidence"),
    )


def _learn_rules(decision_counts: DataFrame) -> DataFrame:
    """Return a ``decision`` and ``confidence`` per value of each category's best feature."""
    leaf_keys = ["issue_category", "trait", "value"]
    baseline = _get_majority_decisions(
        decision_counts.filter("trait = 0"), "issue_category"
    )
    baseline_counts = decision_counts.join(
        baseline.selectExpr("issue_category", "decision AS review_decision"),
        ["issue_category", "review_decision"],
    ).selectExpr(*leaf_keys, "count AS usual_votes")
    leaves = (
        _get_majority_decisions(decision_counts, *leaf_keys)
        .join(baseline_counts, leaf_keys, "left")
        .fillna({"usual_votes": 0})
    )
    candidate_rules = leaves.withColumn("gain", F.expr("wins - usual_votes")).filter(
        f"gain = 0 OR gain >= {SIGNIFICANCE_THRESHOLD} * sqrt(wins + usual_votes)"
    )
    gains = candidate_rules.groupBy("issue_category", "trait").agg(
        F.expr("sum(gain) AS gain")
    )
    best_features = gains.groupBy("issue_category").agg(
        F.expr("min_by(trait, (-gain, trait)) AS trait")
    )
    return candidate_rules.join(best_features, ["issue_category", "trait"]).select(
        *leaf_keys, "decision", "confidence"
    )


def _apply_rules(
    records: DataFrame, rules: DataFrame, decision_counts: DataFrame
) -> DataFrame:
    """Apply the matching rule, falling back to the category majority, then the global majority."""
    category_counts = decision_counts.filter("trait = 0")
    global_majority = _get_majority_decisions(
        category_counts.groupBy("review_decision").agg(F.expr("sum(count) AS count"))
    )
    category_majorities = _get_majority_decisions(
        category_counts, "issue_category"
    ).join(rules.select("issue_category", "trait").distinct(), "issue_category")
    prediction_sql = "struct(decision, confidence)"
    category_defaults = category_majorities.selectExpr(
        "issue_category", "trait", f"{prediction_sql} AS usual"
    )
    rule_predictions = rules.selectExpr(
        "issue_category", "value", f"{prediction_sql} AS ruled"
    )
    df = join_statistics(
        records, global_majority.selectExpr(f"{prediction_sql} AS overall")
    )
    df = lookup(df, category_defaults, ["issue_category"]).withColumn(
        "value", get("traits", "trait")
    )
    df = lookup(df, rule_predictions, ["issue_category", "value"])
    return df.selectExpr(
        "quarantine_id",
        "row_role",
        "review_decision",
        "coalesce(usual, overall).decision AS baseline_decision",
        "coalesce(ruled, usual, overall).decision AS suggested_decision",
        "coalesce(ruled, usual, overall).confidence AS confidence",
    )
