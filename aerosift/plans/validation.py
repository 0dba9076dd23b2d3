"""Data quality checks for the clean layer. Even counts expected to be zero are computed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    when,
    zeroifnull,
)

from aerosift.errors import DataQualityError
from aerosift.functions.cells import carrier_prefix, matches, stripped
from aerosift.functions.literals import literal, sql_in_list
from aerosift.model import (
    BOOKING_STATUSES,
    BOOKINGS,
    ENTITIES,
    FLIGHTS,
    GENDERS,
    MAX_AGE,
    MAX_FLIGHT_MINUTES,
    PASSENGERS,
    SUCCEEDED,
    Entity,
)
from aerosift.operators.dedup import find_dependency_violations
from aerosift.operators.joins import (
    sum_by_group,
    key_counts,
    union_all,
    pad_missing_groups,
)
from aerosift.operators.tally import Check, Probe, tally
from aerosift.plans.gold import CLEAN_INPUTS
from aerosift.plans.investigations import find_route_payment_outliers
from aerosift.plans.issues import NATIONAL_ID_PATTERN
from aerosift.plans.lineage import count_stored_rows
from aerosift.plans.links import clean_layer, collated, coverage
from aerosift.sources.scratch import materialize
from aerosift.sources.tables import Tables, get_active_reference_rows

PASS, WARNING, FAIL = "PASS", "WARNING", "FAIL"

EXPECTED_COUNTS_SCHEMA = "table_name string, run_id string, expected_count bigint"

# Business columns required by the checks.
CHECKED_COLUMNS = {
    "clean_flights": CLEAN_INPUTS["clean_flights"],
    "clean_bookings": (
        *CLEAN_INPUTS["clean_bookings"],
        "passport_number",
        "emergency_contact_phone",
    ),
    "clean_passengers": (
        *CLEAN_INPUTS["clean_passengers"],
        "email",
        "phone",
        "aadhaar_id",
    ),
    "clean_payments": ("payment_id", "booking_id", "amount"),
}

# Validation only checks that a phone number looks dialable; profiling is stricter.
PHONE_PATTERN = r"[0-9+ ()-]{7,}"

UNEXPECTED_STATUS = (
    f"status IS NULL OR upper(status) NOT IN {sql_in_list(BOOKING_STATUSES)}"
)


def _any_blank(*columns: str) -> str:
    """Return a SQL predicate that is true if any column is null, empty or only spaces."""
    return " OR ".join(f"{column} IS NULL OR trim({column}) = ''" for column in columns)


_MISSING_LINEAGE_PREDICATES = {
    **{
        c: _any_blank(c)
        for c in ("entity_name", "issue_category", "reason", "run_id", "batch_id")
    },
    "original_payload": "original_payload IS NULL",
}
_UNTRACEABLE = " OR ".join(_MISSING_LINEAGE_PREDICATES.values())


def count_check_matches(probes: Sequence[Probe]) -> DataFrame:
    """Return one row per check with its count of matching rows or groups."""
    return tally({"checks": probes}).selectExpr(
        "name AS check_name", "total AS check_value"
    )


def build_validation_report(
    tables: Tables,
    today: date,
    expected_counts: DataFrame | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Return all check results by section, plus the ``overall`` status derived from them.

    Checks that determine the status have a severity; the rest are informational. Each table is
    grouped by id once and the result is shared across sections. Key checks compare ids using
    ``collation`` (e.g. UNICODE_CI_AI) if given, and by exact match otherwise.
    """
    id_counts = {entity: _count_rows_by_id(tables, entity) for entity in ENTITIES}
    id_counts[BOOKINGS] = _aggregate_by_booking_id(tables)
    collated_counts = (
        {e: _count_rows_by_id(tables, e, collation) for e in ENTITIES}
        if collation
        else id_counts
    )
    conflict_check = Check("booking_conflicts", "has_several_states", label=WARNING)
    check_counts = tally(
        {
            "raw_counts": [_build_raw_count_probe(tables, expected_counts)],
            "keys": [
                _build_key_probe(collated_counts[entity], entity) for entity in ENTITIES
            ],
            "states": [Probe(id_counts[BOOKINGS], conflict_check)],
            "payments": build_payment_probes(tables, id_counts[BOOKINGS]),
            "flights": build_flight_probes(tables, id_counts[FLIGHTS]),
            "bookings": build_booking_probes(tables, id_counts[BOOKINGS]),
            "passengers": build_passenger_probes(tables, today, id_counts[PASSENGERS]),
            "quarantine": [
                Probe(tables["quarantine_records"], Check("untraceable", _UNTRACEABLE))
            ],
        }
    )
    check_results = materialize(
        check_counts.selectExpr(
            "section",
            "name AS check_name",
            "total AS check_value",
            f"if(total > 0 OR label IS NULL, label, '{PASS}') AS severity",
        )
    )
    is_warning = """check_name = 'airport_reference_available' AND check_value = 0
                  OR check_name IN ('ambiguous_prefixes', 'untraceable') AND check_value > 0"""
    overall_status = check_results.selectExpr(
        "'overall' AS section",
        "'status' AS check_name",
        f"""CASE WHEN bool_or(severity = '{FAIL}') THEN '{FAIL}'
                 WHEN bool_or({is_warning}) THEN '{WARNING}' ELSE '{PASS}' END AS severity""",
    )
    return union_all([check_results, overall_status])


def build_flight_probes(
    tables: Tables, id_counts: DataFrame | None = None
) -> list[Probe]:
    """Build checks for clean flights and the carrier prefix and airport data they depend on."""
    flights = tables["clean_flights"]
    raw_flights_with_id = tables["raw_flights"].filter("trim(flight_id) != ''")
    carriers = raw_flights_with_id.select(
        carrier_prefix().alias("prefix"), expr("nullif(trim(airline), '') AS airline")
    )
    airports = get_active_reference_rows(
        flights.sparkSession, tables, "airport_reference"
    )
    return [
        Probe(
            flights,
            Check("missing_flight_id", _any_blank("flight_id")),
            Check("missing_airline", _any_blank("airline")),
            Check("missing_source_or_destination", _any_blank("source", "destination")),
            Check(
                "invalid_timestamps", "departure_time IS NULL OR arrival_time IS NULL"
            ),
            Check("arrival_before_departure", "arrival_time < departure_time"),
            Check("duration_over_12_hours", f"duration_minutes > {MAX_FLIGHT_MINUTES}"),
            Check("same_source_destination", "source = destination"),
        ),
        _build_duplicate_id_probe(tables, FLIGHTS, id_counts),
        Probe(
            find_dependency_violations(carriers, ["prefix"], "airline"),
            Check("ambiguous_prefixes"),
        ),
        Probe(
            airports.groupBy().count(),
            Check("airport_reference_available", "count > 0"),
        ),
    ]


def build_booking_probes(
    tables: Tables, id_counts: DataFrame | None = None
) -> list[Probe]:
    """Build checks for clean bookings, including cancelled ones."""
    bookings = tables["clean_bookings"]
    passport_conflicts = find_dependency_violations(
        bookings, ["passport_number"], "passenger_id"
    )
    seat_conflicts = find_dependency_violations(
        bookings, ["flight_id", "seat_number"], "passenger_id"
    )
    return [
        Probe(
            bookings,
            Check("missing_booking_id", _any_blank("booking_id")),
            Check("invalid_booking_dates", "booking_date IS NULL"),
            Check("unexpected_status_values", UNEXPECTED_STATUS),
            Check(
                "emergency_contact_format_candidates",
                _is_invalid_phone("emergency_contact_phone"),
            ),
        ),
        _build_duplicate_id_probe(tables, BOOKINGS, id_counts),
        Probe(passport_conflicts, Check("passport_conflicts")),
        Probe(seat_conflicts, Check("seat_conflicts")),
    ]


def build_passenger_probes(
    tables: Tables, today: date, id_counts: DataFrame | None = None
) -> list[Probe]:
    """Build checks for clean passengers. Null contact details are not flagged."""
    is_invalid_email = (
        "instr(email, '@') = 0 OR locate('.', email, instr(email, '@') + 2) = 0"
    )
    is_invalid_birth_date = f"date_of_birth IS NULL OR date_of_birth > {literal(today)}"
    is_invalid_national_id = f"NOT {matches('aadhaar_id', NATIONAL_ID_PATTERN)}"
    return [
        Probe(
            tables["clean_passengers"],
            Check("missing_passenger_id", _any_blank("passenger_id")),
            Check("invalid_age", f"age IS NULL OR age < 0 OR age > {MAX_AGE}"),
            Check("invalid_date_of_birth", is_invalid_birth_date),
            Check(
                "invalid_gender_candidates",
                f"upper(gender) NOT IN {sql_in_list(GENDERS)}",
            ),
            Check(
                "invalid_email_candidates",
                f"email IS NOT NULL AND ({is_invalid_email})",
            ),
            Check("invalid_phone_candidates", _is_invalid_phone("phone")),
            Check("invalid_national_id_candidates", is_invalid_national_id),
        ),
        _build_duplicate_id_probe(tables, PASSENGERS, id_counts),
    ]


def build_payment_probes(
    tables: Tables, id_counts: DataFrame | None = None
) -> list[Probe]:
    """Build checks for clean payments, using amounts after imputation and rounding."""
    payments = tables["clean_payments"]
    if id_counts is None:
        id_counts = key_counts(
            ["booking_id"], booked=tables["clean_bookings"], paid=payments
        ).dropna()
    return [
        Probe(
            payments,
            Check("total_payments"),
            Check("missing_booking_id", _any_blank("booking_id")),
            Check("null_amounts", "amount IS NULL"),
            Check("zero_amounts", "amount = 0"),
            Check("negative_amounts", "amount < 0"),
        ),
        Probe(
            id_counts,
            Check("bookings_with_zero_payments", "paid = 0", weight="booked"),
            Check("bookings_with_one_payment", "paid = 1", weight="booked"),
            Check("bookings_with_multiple_payments", "paid > 1"),
            Check("payments_of_multiple_payment_bookings", "paid > 1", weight="paid"),
            Check("orphan_payments", "booked = 0", weight="paid"),
        ),
        Probe(find_route_payment_outliers(tables), Check("statistical_anomalies")),
    ]


def check_referential_integrity(
    clean_tables: Tables, collation: str | None = None
) -> DataFrame:
    """Count the clean rows with matched, orphaned and missing foreign keys."""
    counts = coverage(clean_layer(clean_tables), collation)
    return counts.withColumnRenamed("unmatched_count", "orphan_count")


def compare_row_counts(
    tables: Tables, expected_counts: DataFrame | None = None
) -> DataFrame:
    """Compare actual and expected row counts for each raw table and run.

    ``expected_counts`` has ``table_name``, ``run_id`` and ``expected_count``. Where no count is
    supplied, every line of the source sheet up to its last one is expected to be stored.
    """
    counts = count_stored_rows(tables)
    if expected_counts is None:
        counts = counts.withColumnRenamed("line_count", "expected_count")
    else:
        counts = counts.join(
            expected_counts, ["table_name", "run_id"], "full"
        ).withColumns(
            {
                "expected_count": coalesce("expected_count", "line_count"),
                "actual_count": zeroifnull("actual_count"),
            }
        )
    runs = tables["etl_runs"].selectExpr("run_id", "status AS run_status")
    return counts.join(runs, "run_id", "left").selectExpr(
        "table_name",
        "run_id",
        "run_status",
        "expected_count",
        "actual_count",
        f"if(actual_count = expected_count, '{PASS}', '{FAIL}') AS status",
    )


def require_matching_counts(count_comparison: DataFrame) -> None:
    """Raise ``DataQualityError`` listing any tables that failed ``compare_row_counts``."""
    failures = (
        count_comparison.filter(col("status") == FAIL)
        .groupBy("table_name")
        .count()
        .collect()
    )
    if failures:
        details = ", ".join(
            f"{table} in {run_count} run(s)" for table, run_count in sorted(failures)
        )
        raise DataQualityError(f"unexpected row counts: {details}")


def audit_rollup(audit_log: DataFrame) -> DataFrame:
    """Count audit events and distinct affected records by entity, rule and action."""
    return audit_log.groupBy("entity_name", "rule_identifier", "action").agg(
        expr("count(*) AS event_count"),
        expr("count(DISTINCT record_identifier) AS record_count"),
    )


def summarize_quarantine(quarantine: DataFrame) -> DataFrame:
    """Count total and untraceable quarantined records by entity and issue category."""
    return quarantine.groupBy("entity_name", "issue_category").agg(
        expr("count(*) AS record_count"),
        expr(f"count_if({_UNTRACEABLE}) AS untraceable_count"),
    )


def find_untraceable_records(quarantine: DataFrame) -> DataFrame:
    """Return quarantined records with incomplete lineage, listing each one's missing fields."""
    missing_fields_sql = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in sorted(_MISSING_LINEAGE_PREDICATES.items())
    )
    return quarantine.filter(_UNTRACEABLE).selectExpr(
        "quarantine_id",
        "entity_name",
        "run_id",
        f"concat_ws(', ', {missing_fields_sql}) AS missing_fields",
    )


def compute_payment_count_distribution(clean_tables: Tables) -> DataFrame:
    """Count clean bookings by number of payments, including bookings with none."""
    id_counts = key_counts(
        ["booking_id"],
        booked=clean_tables["clean_bookings"],
        paid=clean_tables["clean_payments"],
    )
    bookings = id_counts.filter("booked > 0").selectExpr(
        "paid AS payments_per_booking",
        "booked AS booking_count",
        "paid AS payment_count",
    )
    return sum_by_group(bookings, ["payments_per_booking"])


def count_rows_by_layer(tables: Tables, quarantine: DataFrame) -> DataFrame:
    """Count raw, clean and quarantined rows per entity and run, each from its own table."""
    layer_indicators = [
        tables[table].selectExpr(
            f"'{entity.name}' AS entity_name", "run_id", f"1 AS {count_column}"
        )
        for entity in ENTITIES
        for table, count_column in (
            (entity.raw_table, "raw_count"),
            (entity.clean_table, "clean_count"),
        )
    ]
    quarantine_indicators = quarantine.selectExpr(
        "entity_name", "run_id", "1 AS quarantined_count"
    )
    return sum_by_group(
        union_all([*layer_indicators, quarantine_indicators]), ["entity_name", "run_id"]
    )


def reconcile_layers(tables: Tables, quarantine: DataFrame) -> DataFrame:
    """Add reconciliation columns and entity totals (null ``run_id``) to ``count_rows_by_layer``."""
    counts = count_rows_by_layer(tables, quarantine)
    rollup_rows = counts.withColumn("run_id", expr("explode(array(run_id, NULL))"))
    return sum_by_group(
        pad_missing_entities(rollup_rows), ["entity_name", "run_id"]
    ).selectExpr(
        "*",
        "raw_count - clean_count AS raw_minus_clean",
        "clean_count + quarantined_count AS clean_plus_quarantine",
    )


def pad_missing_entities(df: DataFrame) -> DataFrame:
    """Add placeholder rows so that entities with no data still appear in aggregates."""
    return pad_missing_groups(df, "entity_name", (entity.name for entity in ENTITIES))


def _build_raw_count_probe(tables: Tables, expected_counts: DataFrame | None) -> Probe:
    count_comparison = compare_row_counts(tables, expected_counts)
    failures = count_comparison.filter(
        f"status = '{FAIL}' AND run_status = '{SUCCEEDED}'"
    )
    checks = (
        Check(e.raw_table, f"table_name = '{e.raw_table}'", label=FAIL)
        for e in ENTITIES
    )
    return Probe(failures, *checks)


def _count_rows_by_id(
    tables: Tables, entity: Entity, collation: str | None = None
) -> DataFrame:
    """Count clean rows (``count``) and blank keys (``blanks``) per ``id``, including null."""
    grouped = tables[entity.clean_table].groupBy(
        collated(entity.key, collation).alias("id")
    )
    return grouped.agg(count("*").alias("count"), _count_blank_keys(entity))


def _aggregate_by_booking_id(tables: Tables) -> DataFrame:
    """Count bookings as in ``_count_rows_by_id``, adding payment counts and status conflicts."""
    # Hashing distinguishes null from non-null statuses, and numeric aggregation avoids a sort.
    status_hashes = tables["clean_bookings"].selectExpr(
        "booking_id", "xxhash64(status) AS state"
    )
    is_booking = isnotnull("state")
    return (
        union_all([status_hashes, tables["clean_payments"].select("booking_id")])
        .groupBy(col("booking_id").alias("id"))
        .agg(
            count("state").alias("count"),
            _count_blank_keys(BOOKINGS, is_booking),
            count(when(is_booking, col("booking_id"))).alias("booked"),
            count(when(~is_booking, col("booking_id"))).alias("paid"),
            expr("min(state) < max(state) AS has_several_states"),
        )
    )


def _count_blank_keys(entity: Entity, condition: Column | bool = True) -> Column:
    return count_if(stripped(entity.key).isNull() & condition).alias("blanks")


def _build_key_probe(id_counts: DataFrame, entity: Entity) -> Probe:
    return Probe(
        id_counts,
        Check(f"{entity.name}_missing", label=FAIL, weight="blanks"),
        Check(f"{entity.name}_duplicates", "count > 1", label=FAIL),
    )


def _build_duplicate_id_probe(
    tables: Tables, entity: Entity, id_counts: DataFrame | None
) -> Probe:
    id_counts = _count_rows_by_id(tables, entity) if id_counts is None else id_counts
    return Probe(id_counts, Check(f"duplicate_{entity.key}_groups", "count > 1"))


def _is_invalid_phone(column: str) -> str:
    return f"NOT {matches(column, PHONE_PATTERN)}"
