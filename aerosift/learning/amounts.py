"""Impute payment amounts from flight features, aiming to improve on a route-mean baseline.

Fare effects are multiplicative: an airline charges a percentage premium across all routes. The
model is therefore additive in the log amount, with each effect fitted in turn to the residuals.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit

from aerosift.functions.cells import EXACT_DECIMAL_TYPE, as_number, strip_columns
from aerosift.functions.ratios import ratio
from aerosift.model import PAYMENTS
from aerosift.operators.joins import join_statistics, lookup
from aerosift.sources.scratch import materialize
from aerosift.sources.tables import Tables

HOLDOUT_EVERY = 5


class GroupEffect(NamedTuple):
    """An effect fitted as the mean residual grouped by ``columns``, shrunk for small groups."""

    columns: tuple[str, ...]
    prior_payments: float


# Ordered coarse to fine, so rare routes fall back on fares for flights of similar duration.
GROUP_EFFECTS = (
    GroupEffect((), 0),
    GroupEffect(("half_hours",), 2),
    GroupEffect(("airline",), 2),
    GroupEffect(("source", "destination"), 2),
    GroupEffect(("airline", "source", "destination"), 20),
)
_FEATURES = ("airline", "source", "destination", "half_hours")

# Log amounts are summed as fixed-point integers, in millionths.
_LOG_SCALE = 1e6


class AmountPredictions(NamedTuple):
    """Predicted amounts and scores: ``holdout_rows`` and the model and baseline MAE."""

    rows: DataFrame
    scores: Row


def build_amount_examples(
    tables: Tables, holdout_every: int = HOLDOUT_EVERY
) -> DataFrame:
    """Join raw payments to flight features and assign each to TRAIN, HOLDOUT or IMPUTE."""
    payments_df = strip_columns(tables["raw_payments"], ["booking_id", "amount"])
    bookings_df = tables["clean_bookings"].select("booking_id", "flight_id")
    flights_df = tables["clean_flights"].withColumn(
        "half_hours", expr("duration_minutes DIV 30")
    )
    joined_df = lookup(
        payments_df.withColumn("actual_amount", as_number("amount")),
        bookings_df,
        ["booking_id"],
    )
    return lookup(
        joined_df, flights_df.select("flight_id", *_FEATURES), ["flight_id"]
    ).selectExpr(
        PAYMENTS.row_id,
        f"""CASE WHEN actual_amount IS NULL THEN 'IMPUTE'
                 WHEN source_row_num % {holdout_every} = 0 THEN 'HOLDOUT'
                 ELSE 'TRAIN' END AS row_role""",
        "actual_amount",
        *_FEATURES,
    )


def predict_amounts(examples_df: DataFrame) -> AmountPredictions:
    """Fit on the TRAIN rows from ``build_amount_examples`` and predict an amount for every row.

    Falls back to the route-mean baseline if the model does not achieve a lower training error,
    for example when amounts are mostly refunds.
    """
    examples_df = materialize(examples_df)
    stats_df = materialize(_aggregate_by_features(examples_df))
    fares_df = materialize(_with_route_means(_with_predicted_fares(stats_df), stats_df))
    predictions_df = lookup(examples_df, fares_df, _FEATURES, match_nulls=True)
    metrics = predictions_df.selectExpr(
        "count_if(row_role = 'HOLDOUT') AS holdout_rows",
        f"{_mean_absolute_error('fare', 'TRAIN')} < {_mean_absolute_error('baseline_amount', 'TRAIN')} AS fare_is_better",
        f"{_mean_absolute_error('fare', 'HOLDOUT')} AS fare",
        f"{_mean_absolute_error('baseline_amount', 'HOLDOUT')} AS baseline_amount",
    ).first()
    prediction_column = "fare" if metrics.fare_is_better else "baseline_amount"
    return AmountPredictions(
        predictions_df.selectExpr(
            PAYMENTS.row_id,
            "row_role",
            "actual_amount",
            "baseline_amount",
            f"{prediction_column} AS predicted_amount",
        ),
        Row(
            holdout_rows=metrics.holdout_rows,
            model_error=metrics[prediction_column],
            baseline_error=metrics.baseline_amount,
        ),
    )


def _aggregate_by_features(examples_df: DataFrame) -> DataFrame:
    """Compute the training sums and counts needed for fitting, per feature combination."""
    labeled_df = examples_df.withColumn(
        "known", expr("if(row_role = 'TRAIN', actual_amount, NULL)")
    )
    return labeled_df.groupBy(*_FEATURES).agg(
        expr(f"sum(CAST(known AS {EXACT_DECIMAL_TYPE})) AS total"),
        expr("count(known) AS payments"),
        expr(f"coalesce(sum(bigint(ln(known) * {_LOG_SCALE}D)), 0) AS log_total"),
        expr("count_if(known > 0) AS fares"),
    )


def _with_predicted_fares(stats_df: DataFrame) -> DataFrame:
    fitted_df = stats_df.withColumn("log_fare", lit(0).cast("bigint"))
    for columns, prior in GROUP_EFFECTS:
        effect_sql = (
            f"try_divide(sum(log_total - fares * log_fare), sum(fares) + {prior}D)"
        )
        effects_df = fitted_df.groupBy(*columns).agg(
            expr(f"coalesce(bigint({effect_sql}), 0) AS step")
        )
        joined_df = join_statistics(fitted_df, effects_df, columns, match_nulls=True)
        fitted_df = materialize(
            joined_df.withColumn("log_fare", expr("log_fare + step")).drop("step")
        )
    return fitted_df.selectExpr(
        *_FEATURES, f"round(exp(log_fare / {_LOG_SCALE}D), 2) AS fare"
    )


def _with_route_means(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    mean_sql = ratio("sum(total)", "sum(payments)")
    route_keys = ["source", "destination"]
    df = join_statistics(
        df,
        stats_df.groupBy(*route_keys).agg(expr(f"{mean_sql} AS route_mean")),
        route_keys,
    )
    return join_statistics(
        df, stats_df.selectExpr(f"{mean_sql} AS overall_mean")
    ).selectExpr(
        *_FEATURES, "fare", "coalesce(route_mean, overall_mean) AS baseline_amount"
    )


def _mean_absolute_error(prediction_column: str, role: str) -> str:
    return f"avg(abs({prediction_column} - actual_amount)) FILTER (WHERE row_role = '{role}')"
