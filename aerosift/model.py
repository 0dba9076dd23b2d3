"""The four business entities, their table schemas, and shared constants."""

from __future__ import annotations

from dataclasses import dataclass

SUCCEEDED = "succeeded"
COMPLETED_WITH_ERRORS = "completed_with_errors"
RUNNING = "running"

# Line 1 of a sheet or file is its header.
FIRST_DATA_LINE = 2

# Allowed values and upper bounds. Strings are upper-cased before comparison.
BOOKING_STATUSES = ("CONFIRMED", "CANCELLED", "PENDING")
GENDERS = ("M", "F")
MAX_AGE = 120
MAX_FLIGHT_MINUTES = 720

# Date and timestamp columns.
TEMPORAL_COLUMNS = ("departure_time", "arrival_time", "booking_date", "date_of_birth")

# Outlier thresholds for amounts and flight durations, in standard deviations from the mean.
AMOUNT_SIGMAS = 3
DURATION_SIGMAS = 2

# Columns that identify a person directly. They never leave the clean layer.
PII_COLUMNS = frozenset(
    {
        "first_name",
        "last_name",
        "email",
        "phone",
        "aadhaar_id",
        "passport_number",
        "emergency_contact_name",
        "emergency_contact_phone",
    }
)

# Lineage columns, present on every raw row and propagated to the clean layer.
LINEAGE_COLUMNS = ("run_id", "batch_id", "source_file", "source_row_num")
_LINEAGE_SCHEMA = (
    "run_id string, batch_id string, source_file string, source_row_num bigint"
)


@dataclass(frozen=True)
class Entity:
    """A business entity, loaded from one sheet of a source delivery.

    ``row_id`` names the raw table's surrogate key, which is unique and increases in load order.
    ``cells`` lists the raw business columns, all strings; the first is the business key.
    ``typed_cells`` is their DDL schema in the clean table, whose surrogate key is ``clean_id``.
    """

    name: str
    row_id: str
    clean_id: str
    cells: tuple[str, ...]
    typed_cells: str

    @property
    def key(self) -> str:
        return self.cells[0]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def clean_table(self) -> str:
        return f"clean_{self.name}"

    @property
    def raw_schema(self) -> str:
        columns_ddl = ", ".join(f"{column} string" for column in self.cells)
        return f"{self.row_id} bigint, {_LINEAGE_SCHEMA}, ingestion_timestamp timestamp_ntz, {columns_ddl}"

    @property
    def clean_schema(self) -> str:
        metadata_ddl = (
            f"{self.clean_id} bigint, {_LINEAGE_SCHEMA}, processed_at timestamp_ntz"
        )
        return f"{metadata_ddl}, {self.typed_cells}"


FLIGHTS = Entity(
    name="flights",
    row_id="raw_flight_id",
    clean_id="clean_flight_id",
    cells=(
        "flight_id",
        "airline",
        "source",
        "destination",
        "departure_time",
        "arrival_time",
        "duration",
    ),
    typed_cells=(
        "flight_id string, airline string, source string, destination string, "
        "departure_time timestamp_ntz, arrival_time timestamp_ntz, duration_minutes decimal(8,2)"
    ),
)
BOOKINGS = Entity(
    name="bookings",
    row_id="raw_booking_id",
    clean_id="clean_booking_id",
    cells=(
        "booking_id",
        "passenger_id",
        "flight_id",
        "booking_date",
        "status",
        "passport_number",
        "seat_number",
        "emergency_contact_name",
        "emergency_contact_phone",
    ),
    typed_cells=(
        "booking_id string, passenger_id string, flight_id string, booking_date date, "
        "status string, passport_number string, seat_number string, "
        "emergency_contact_name string, emergency_contact_phone string"
    ),
)
PASSENGERS = Entity(
    name="passengers",
    row_id="raw_passenger_id",
    clean_id="clean_passenger_id",
    cells=(
        "passenger_id",
        "first_name",
        "last_name",
        "age",
        "gender",
        "email",
        "phone",
        "aadhaar_id",
        "date_of_birth",
    ),
    typed_cells=(
        "passenger_id string, first_name string, last_name string, age int, gender string, "
        "email string, phone string, aadhaar_id string, date_of_birth date"
    ),
)
PAYMENTS = Entity(
    name="payments",
    row_id="raw_payment_row_id",
    clean_id="clean_payment_id",
    cells=("payment_id", "booking_id", "amount", "payment_method"),
    typed_cells=(
        "payment_id string, booking_id string, amount decimal(12,2), payment_method string, "
        "source_key_missing boolean"
    ),
)

# Listed in load order, which also determines batch numbering.
ENTITIES = (FLIGHTS, BOOKINGS, PASSENGERS, PAYMENTS)


@dataclass(frozen=True)
class Relationship:
    """A foreign key from ``child`` to ``parent``, with the same column name as the parent's key."""

    child: Entity
    parent: Entity

    @property
    def name(self) -> str:
        return f"{self.child.name}_to_{self.parent.name}"

    @property
    def key(self) -> str:
        return self.parent.key


RELATIONSHIPS = (
    Relationship(BOOKINGS, FLIGHTS),
    Relationship(BOOKINGS, PASSENGERS),
    Relationship(PAYMENTS, BOOKINGS),
)

# Primary key of each table in the reporting star schema.
GOLD_KEYS = {
    "dim_flights": "flight_id",
    "dim_passengers": "passenger_id",
    "booking_payment_summary": "booking_id",
    "fact_bookings": "booking_id",
}

REFERENCE_TABLES = (
    "airline_prefix_reference",
    "airport_reference",
    "payment_method_reference",
)

_QUARANTINE_SCHEMA = (
    "quarantine_id bigint, run_id string, batch_id string, entity_name string, "
    "source_row_num bigint, record_identifier string, issue_category string, reason string, "
    "severity string, original_payload string, trace_details string, status string, "
    "created_at timestamp_ntz, reviewed_at timestamp_ntz, review_decision string"
)

# DDL schema of every table that jobs take as input.
SCHEMAS = {
    **{entity.raw_table: entity.raw_schema for entity in ENTITIES},
    "etl_runs": (
        "run_id string, source_file string, file_hash string, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, status string, error_message string, notes string"
    ),
    "audit_log": (
        "audit_id bigint, run_id string, batch_id string, entity_name string, "
        "record_identifier string, rule_identifier string, action string, before_value string, "
        "after_value string, reason string, confidence decimal(5,4), event_timestamp timestamp_ntz"
    ),
    "quarantine_records": _QUARANTINE_SCHEMA,
    "replica_quarantine": _QUARANTINE_SCHEMA,
    "replica_flights": FLIGHTS.clean_schema,
    "airline_prefix_reference": (
        "airline_prefix string, airline_name string, active boolean, "
        "effective_from timestamp_ntz, effective_to timestamp_ntz"
    ),
    "airport_reference": (
        "iata_code string, airport_name string, city string, country string, active boolean"
    ),
    "payment_method_reference": "payment_method string, active boolean",
}
