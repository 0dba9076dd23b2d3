"""Gold-layer star schema: two dimensions, a payment summary and the booking fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from aerosift.errors import Refused
from aerosift.functions.cells import MONEY_TOTAL_TYPE
from aerosift.functions.literals import sql_in_list
from aerosift.functions.ratios import ratio_or_zero
from aerosift.model import DURATION_SIGMAS, GOLD_KEYS, PII_COLUMNS
from aerosift.operators.census import union_table_metrics
from aerosift.operators.joins import (
    sum_by_group,
    join_statistics,
    sort_for_shuffle,
    lookup,
    union_all,
    pad_missing_groups,
)
from aerosift.operators.outliers import (
    flag_outliers,
    compute_moments,
    mean_stddev_from_moments,
)
from aerosift.sources.tables import Tables

ROUTE_EXPR = "concat(source, '->', destination)"

# Clean-layer columns that reports may use. None of them directly identifies a person.
CLEAN_INPUTS = {
    "clean_flights": (
        "flight_id",
        "airline",
        "source",
        "destination",
        "departure_time",
        "arrival_time",
        "duration_minutes",
    ),
    "clean_bookings": (
        "booking_id",
        "passenger_id",
        "flight_id",
        "booking_date",
        "status",
        "seat_number",
    ),
    "clean_passengers": ("passenger_id", "age", "gender", "date_of_birth"),
    "clean_payments": ("booking_id", "amount", "payment_method"),
}

# Columns denormalized into the fact table from the flight dimension and the payment summary.
FLIGHT_COLUMNS = (
    "airline",
    "source",
    "destination",
    "departure_time",
    "arrival_time",
    "duration_minutes",
    "flight_date",
    "route",
)
PAYMENT_COLUMNS = (
    "payment_count",
    "total_payment_amount",
    "payment_method_summary",
    "payment_category",
)

_BOOKING_TOTAL_TYPE = "decimal(14,2)"
_TABLES_WITH_PAYMENTS = ("booking_payment_summary", "fact_bookings")

# Predicates that flag rows for review in each gold table.
_FLAG_CONDITIONS = {
    "dim_flights": "duration_anomaly_flag = 1",
    "dim_passengers": "age_group = 'UNKNOWN'",
    "booking_payment_summary": "payment_category = 'MULTIPLE_PAYMENTS'",
    "fact_bookings": "flight_match_status = 'UNMATCHED_FLIGHT'",
}


def dim_flights(clean_flights: DataFrame) -> DataFrame:
    """Build the flight dimension with date and route, flagging global duration outliers."""
    flagged = flag_outliers(
        clean_flights, "duration_minutes", DURATION_SIGMAS, two_sided=True
    )
    return flagged.selectExpr(
        "flight_id",
        "airline",
        "source",
        "destination",
        "departure_time",
        "arrival_time",
        "duration_minutes",
        "int(is_outlier) AS duration_anomaly_flag",
        "if(is_outlier, 'DURATION_OUTLIER', NULL) AS duration_anomaly_reason",
        "date(departure_time) AS flight_date",
        f"{ROUTE_EXPR} AS route",
    )


def dim_passengers(clean_passengers: DataFrame) -> DataFrame:
    """Build the passenger dimension with age groups, excluding names and contact details."""
    return clean_passengers.selectExpr(
        "passenger_id",
        "age",
        """CASE WHEN age IS NULL THEN 'UNKNOWN'
                WHEN age < 18 THEN 'UNDER_18'
                WHEN age < 36 THEN '18_35'
                WHEN age < 56 THEN '36_55'
                ELSE '56_PLUS' END AS age_group""",
        "gender",
        "date_of_birth",
    )


def aggregate_payments_by_booking(clean_payments: DataFrame) -> DataFrame:
    """Aggregate payments to one row per booking id to prevent join fan-out."""
    methods_sql = "array_join(sort_array(collect_set(payment_method)), ', ')"
    return clean_payments.groupBy("booking_id").agg(
        F.expr("count(*) AS payment_count"),
        F.expr("sum(amount) AS total_payment_amount"),
        F.expr(f"{methods_sql} AS payment_method_summary"),
    )


def with_payments(bookings: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``PAYMENT_COLUMNS`` from ``aggregate_payments_by_booking`` or a stored summary."""
    return _with_payment_metrics(_with_totals(bookings, totals))


def _with_totals(bookings: DataFrame, totals: DataFrame) -> DataFrame:
    # Both sides have one row per booking, so there is no skew and the totals' shuffle is reusable.
    joined = bookings.join(totals, "booking_id", "left")
    amount = col("total_payment_amount").cast(_BOOKING_TOTAL_TYPE)
    return joined.withColumn("total_payment_amount", amount)


def _with_payment_metrics(bookings_with_totals: DataFrame) -> DataFrame:
    return bookings_with_totals.withColumns(
        {
            "payment_count": zeroifnull("payment_count"),
            "total_payment_amount": zeroifnull("total_payment_amount").cast(
                _BOOKING_TOTAL_TYPE
            ),
            "payment_method_summary": F.expr("nullif(payment_method_summary, '')"),
            "payment_category": F.expr(payment_category("payment_count")),
        }
    )


def payment_category(payment_count: str) -> str:
    """Return a SQL expression that maps a payment count to its category."""
    return f"""CASE WHEN {payment_count} > 1 THEN 'MULTIPLE_PAYMENTS'
                    WHEN {payment_count} = 1 THEN 'SINGLE_PAYMENT' ELSE 'UNPAID' END"""


def with_flight_details(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Add ``FLIGHT_COLUMNS`` and ``flight_match_status``, keeping unmatched bookings."""
    flight_details = flights.selectExpr(
        "flight_id", *FLIGHT_COLUMNS, "'MATCHED' AS flight_match_status"
    )
    joined = lookup(bookings, flight_details, ["flight_id"])
    return joined.fillna({"flight_match_status": "UNMATCHED_FLIGHT"})


def with_age_group(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Add ``passenger_age_group``, which is null for bookings without a known passenger."""
    age_groups = passengers.selectExpr(
        "passenger_id", "age_group AS passenger_age_group"
    )
    return lookup(bookings, age_groups, ["passenger_id"])


def booking_payment_summary(clean_bookings: DataFrame, totals: DataFrame) -> DataFrame:
    """Return ``PAYMENT_COLUMNS`` for every booking, excluding payments for unknown bookings."""
    return with_payments(clean_bookings.select("booking_id"), totals)


def fact_bookings(
    clean_bookings: DataFrame,
    flights: DataFrame,
    passengers: DataFrame,
    totals: DataFrame,
    *,
    read_whole: bool = False,
) -> DataFrame:
    """Build the fact table with one row per booking.

    Flights are joined last because they add the most columns. Set ``read_whole`` when all columns
    will be read, to apply ``sort_for_shuffle`` between joins. Sorting does not pay off for narrow
    projections, since the sort columns would have to be shuffled too.
    """

    def maybe_sort(df: DataFrame, *extra_sort_columns: str) -> DataFrame:
        sort_columns = [
            "status",
            "passenger_age_group",
            *extra_sort_columns,
            "booking_date",
        ]
        return sort_for_shuffle(df, sort_columns) if read_whole else df

    bookings_with_age = maybe_sort(with_age_group(clean_bookings, passengers))
    bookings_with_totals = maybe_sort(
        _with_totals(bookings_with_age, totals),
        "payment_count",
        "payment_method_summary",
    )
    # Derive the payment metrics from the totals after the last shuffle.
    return _with_payment_metrics(
        with_flight_details(bookings_with_totals, flights)
    ).selectExpr(
        "booking_id",
        "passenger_id",
        "flight_id",
        "airline",
        "source",
        "destination",
        "booking_date",
        "year(booking_date) AS booking_year",
        "month(booking_date) AS booking_month",
        "date_format(booking_date, 'MMMM') AS booking_month_name",
        "day(booking_date) AS booking_day",
        "status",
        "seat_number",
        "departure_time",
        "arrival_time",
        "duration_minutes",
        "flight_date",
        "route",
        "passenger_age_group",
        *PAYMENT_COLUMNS,
        "flight_match_status",
    )


def require_no_pii(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise ``Refused`` if it contains a PII column."""
    if pii_columns := sorted(PII_COLUMNS.intersection(map(str.lower, df.columns))):
        raise Refused(
            f"personal data must stay in the clean layer: {', '.join(pii_columns)}"
        )
    return df


def summarize_duration_anomalies(flights: DataFrame) -> DataFrame:
    """Return one row with duration statistics and the anomaly thresholds, count and percentage."""
    counts = flights.selectExpr(
        "count(*) AS total_flights",
        "count(duration_minutes) AS valid_duration_count",
        "count_if(duration_anomaly_flag = 1) AS anomaly_count",
    )
    return join_statistics(
        counts, mean_stddev_from_moments(compute_moments(flights, "duration_minutes"))
    ).selectExpr(
        "total_flights",
        "valid_duration_count",
        "mean AS mean_duration",
        "stddev AS standard_deviation",
        f"mean - {DURATION_SIGMAS} * stddev AS lower_threshold",
        f"mean + {DURATION_SIGMAS} * stddev AS upper_threshold",
        "anomaly_count",
        f"{ratio_or_zero('100 * anomaly_count', 'total_flights')} AS anomaly_percentage",
    )


def summarize_gold_tables(gold: Tables) -> DataFrame:
    """Return row, key and flagged-row counts and payment metrics for each gold table.

    Payment metrics are null for dimension tables.
    """
    payment_metrics = {
        "payment_total": "total_payment_amount",
        "multi_payment_count": "int(payment_category = 'MULTIPLE_PAYMENTS')",
    }

    def select_metrics(name: str) -> DataFrame:
        return gold[name].selectExpr(
            f"{GOLD_KEYS[name]} AS key",
            f"int({_FLAG_CONDITIONS[name]}) AS flagged_count",
            *(
                f"{expr} AS {column}"
                for column, expr in payment_metrics.items()
                if name in _TABLES_WITH_PAYMENTS
            ),
        )

    # Only keys need a full shuffle. Metrics go under the null key so they are aggregated map-side.
    metrics = union_table_metrics({name: select_metrics(name) for name in GOLD_KEYS})
    exploded = metrics.withColumn(
        "is_key", F.expr("explode(array(true, false))")
    ).selectExpr(
        "table_name",
        "if(is_key, key, NULL) AS key",
        "int(is_key) AS row_count",
        *(
            f"if(is_key, NULL, {column}) AS {column}"
            for column in ("flagged_count", *payment_metrics)
        ),
    )
    key_metrics = sum_by_group(exploded, ["table_name", "key"]).selectExpr(
        "* EXCEPT (key)",
        "int(key IS NOT NULL) AS key_count",
        "int(row_count > 1) AS duplicate_keys",
        "int(row_count > 1 OR key IS NULL AND row_count > 0) AS bad_keys",
    )
    has_payments = f"table_name IN {sql_in_list(_TABLES_WITH_PAYMENTS)}"
    return sum_by_group(
        pad_missing_groups(key_metrics, "table_name", GOLD_KEYS), ["table_name"]
    ).selectExpr(
        f"* EXCEPT ({', '.join(payment_metrics)})",
        f"if({has_payments}, CAST(payment_total AS {MONEY_TOTAL_TYPE}), NULL) AS payment_total",
        f"if({has_payments}, multi_payment_count, NULL) AS multi_payment_count",
    )


def summarize_clean_payments(clean_tables: Tables) -> DataFrame:
    """Return one row of totals and multi-payment booking counts, for all and orphan payments."""
    payments = clean_tables["clean_payments"].selectExpr(
        "booking_id", "1 AS payments", "amount"
    )
    bookings = clean_tables["clean_bookings"].selectExpr("booking_id", "1 AS bookings")
    per_booking = sum_by_group(union_all([payments, bookings]), ["booking_id"])
    return sum_by_group(
        per_booking.selectExpr(
            "int(payments > 1) AS clean_multi_groups",
            "int(payments > 1 AND bookings = 0) AS orphan_multi_groups",
            "amount AS clean_total",
            "if(bookings = 0, amount, 0) AS orphan_total",
        )
    )


def check_gold_integrity(payments: DataFrame, gold: DataFrame) -> DataFrame:
    """Reconcile ``summarize_clean_payments`` with ``summarize_gold_tables``, returning one row.

    ``passed`` is true if keys are unique and all payments are either in gold or belong to an
    unknown booking. ``strict_passed`` makes no exception for such orphan payments.
    """
    is_summary_table = "table_name = 'booking_payment_summary'"
    gold_metrics = gold.selectExpr(
        "bad_keys",
        "if(table_name = 'fact_bookings', flagged_count, 0) AS unmatched_flight_facts",
        f"if({is_summary_table}, multi_payment_count, 0) AS gold_multi_groups",
        f"if({is_summary_table}, payment_total, 0) AS gold_total",
    )
    prefixes = ("clean", "orphan", "gold")
    return sum_by_group(union_all([payments, gold_metrics])).selectExpr(
        "bad_keys",
        "unmatched_flight_facts",
        *(f"{prefix}_multi_groups" for prefix in prefixes),
        *(
            f"CAST({prefix}_total AS {MONEY_TOTAL_TYPE}) AS {prefix}_total"
            for prefix in prefixes
        ),
        f"{' AND '.join(get_integrity_rules(strict=True).values())} AS strict_passed",
        f"{' AND '.join(get_integrity_rules(strict=False).values())} AS passed",
    )


def get_integrity_rules(*, strict: bool) -> dict[str, str]:
    """Return the SQL predicates the ``check_gold_integrity`` row must satisfy, by check name."""

    def build_reconciliation_rule(metric: str) -> str:
        return f"clean_{metric} = gold_{metric}" + (
            "" if strict else f" + orphan_{metric}"
        )

    return {
        "unique_keys": "bad_keys = 0",
        "multi_payment_bookings": build_reconciliation_rule("multi_groups"),
        "payment_total": build_reconciliation_rule("total"),
    }
