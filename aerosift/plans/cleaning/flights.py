"""Clean flights: keep the first row per id and impute missing airlines from the id prefix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, upper

from aerosift.functions.cells import (
    DATE_FORMATS,
    as_time,
    carrier_prefix,
    strip_columns,
)
from aerosift.model import FLIGHTS, MAX_FLIGHT_MINUTES
from aerosift.operators.dedup import deduplicate_keep_first
from aerosift.operators.joins import lookup
from aerosift.operators.rules import Correction, ValidationRule, apply_rules
from aerosift.plans.cleaning.base import Cleaner
from aerosift.sources.tables import Tables, get_active_reference_rows

# Id collisions are checked before content, so duplicates are rejected even if the first row with
# that id fails a later rule.
RULES = (
    ValidationRule(
        "invalid_critical_identifier",
        "flight_id IS NULL",
        "the row has no flight id",
        "review",
    ),
    ValidationRule(
        "flight_id_collision",
        "is_repeat",
        "an earlier row has this flight id",
        "review",
    ),
    ValidationRule(
        "missing_airline",
        "airline IS NULL",
        "no airline, and no active prefix names one",
    ),
    ValidationRule(
        "invalid_flight_time",
        f"micros IS NULL OR micros < 0 OR micros > {MAX_FLIGHT_MINUTES * 60_000_000}",
        f"the times give no duration from 0 to {MAX_FLIGHT_MINUTES} minutes",
        "review",
    ),
    ValidationRule(
        "missing_airport",
        "source IS NULL OR destination IS NULL",
        "the route lacks an airport",
    ),
)


def validate_flights(
    df: DataFrame, tables: Tables, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse and validate stripped flight rows. The input must already have ``is_repeat``."""
    with_prefix = df.withColumn("prefix", upper(carrier_prefix()))
    with_times = with_prefix.withColumns(
        {c: as_time(c, formats) for c in ("departure_time", "arrival_time")}
    )
    seconds_sql = "CAST(arrival_time - departure_time AS decimal(18,6))"
    with_times = with_times.withColumn(
        "micros", expr(f"bigint({seconds_sql} * 1000000)")
    )
    normalized = lookup(
        with_times, _airlines_by_prefix(df, tables), ["prefix"]
    ).selectExpr(
        "* EXCEPT (airline, source, destination, prefix, prefix_airline)",
        "coalesce(airline, prefix_airline) AS airline",
        "airline IS NULL AND prefix_airline IS NOT NULL AS airline_filled",
        "upper(source) AS source",
        "upper(destination) AS destination",
    )
    # Round half up to 0.01 minutes with integer division; decimal division costs more than parsing.
    minutes = expr("(micros + 300000) DIV 600000 * 0.01").try_cast("decimal(8,2)")
    return apply_rules(normalized, RULES).withColumn("duration_minutes", minutes)


def _airlines_by_prefix(df: DataFrame, tables: Tables) -> DataFrame:
    prefixes = get_active_reference_rows(
        df.sparkSession, tables, "airline_prefix_reference"
    )
    return (
        strip_columns(prefixes, ["airline_name"])
        .groupBy(expr("upper(airline_prefix) AS prefix"))
        .agg(expr("min(airline_name) AS prefix_airline"))
    )


class FlightCleaner(Cleaner):
    """Cleans flights, deriving the duration from the departure and arrival times.

    The source sheet's duration column is ignored because it often contains a formula.
    """

    entity = FLIGHTS
    columns = (
        "flight_id",
        "airline",
        "source",
        "destination",
        "departure_time",
        "arrival_time",
        "duration_minutes",
    )
    rules = RULES
    corrections = (
        Correction(
            rule="'FLIGHT_AIRLINE_PREFIX'",
            action="impute",
            applies_when="airline_filled AND NOT is_repeat",
            after="airline",
            reason="airline taken from the prefix of the flight id",
            confidence="0.95",
        ),
    )

    def accepted(self) -> DataFrame:
        deduplicated = deduplicate_keep_first(self.rows, self.keys, "row_id")
        valid_df = self._judged(deduplicated).filter("issue_category IS NULL")
        return valid_df.selectExpr(*self._lineage(), *self.columns)

    def verdicts(self) -> DataFrame:
        return self._judged(self._with_repeats(self.rows))

    def _judged(self, df: DataFrame) -> DataFrame:
        return validate_flights(
            self._after_earlier(df), self.tables, self.options.date_formats
        )
