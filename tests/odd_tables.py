"""Small tables made almost entirely of edge cases. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerosift.model import ENTITIES, SCHEMAS, Entity

BLANKS = [None, None, "", " ", "\t\n", "\u00a0", "\u3000 "]
PADDING = ["", "", "", "", "", "", " ", "\t", "\u00a0", "\u2003", "\r\n"]
TEXTS = [
    'a "b", c',
    "back\\slash\\",
    "two\r\nlines",
    "\x00\x0b\x1f",
    "é😀",
    '","x":',
    "None",
]
NUMBERS = [
    *(
        ".5",
        "5.",
        "4e1",
        "-0",
        "+3",
        "0",
        "1.005",
        "-1.005",
        "0.004",
        "2.675",
        "1e-400",
    ),
    *("1e9", "NaN", "inf", "1,200", "8d", "0x10", "٣", "1e", ".", "1 2"),
]
TIMES = [
    *(
        "2025-03-09",
        "2025/03/09 02:30",
        "03/09/2025T02:30:00.5",
        "2025-03-09T14:30:00.000001",
    ),
    *(
        "2025-03-09 02:30:00",
        "2025-03-09 14:30",
        "2025-03-09 04:00:18.3",
        "2025-03-10 01:00",
    ),
    *(
        "2025-03-09 03:00",
        "2025-03-09 03:30",
        "2026-01-15 23:59",
        "2026-01-16",
        "2024-02-29",
    ),
]
BAD_TIMES = [
    *(
        "2025-02-30",
        "2025-03-09 24:00",
        "2025-3-9",
        "13/02/2026",
        "1677-12-31",
        "2262-01-01",
    ),
    *("2025-03-09 10:00Z", "2025-03-09 10:00:00.1234567", "2025-03-09 10:00:60", "tbd"),
]
FLIGHT_IDS = [
    f"{prefix}{n}"
    for prefix in ("V0", "v0", "K0", "b0", "B0", "D0", "😀é")
    for n in range(20)
]
BOOKING_IDS = [*(f"B{n}" for n in range(150)), "b1", "1B", "B-1", *TEXTS]
PASSENGER_IDS = [*(f"P{n}" for n in range(120)), "p1", "P😀", "PＡ"]
AIRPORTS = ["QXA", "QXA", "XXA", "XXA", "qxa", "ZZZ", "A->B", "<unknown>"]
PHONES = ["+999 12 345678", "123", "(999) 123-4567", "12345x789", "١٢٣٤٥٦٧٨"]
NAMES = ["Ann O'Made-Up", "Jo", "Zoë", "O’Quote", "1st", *TEXTS]

VALUES_BY_COLUMN = {
    "flight_id": [*FLIGHT_IDS, "V", "V-1"],
    "airline": ["Veldrani Air", "Kestavo Wings", "kestavo wings", None, 'A, "B"'],
    "source": AIRPORTS,
    "destination": AIRPORTS,
    "departure_time": [*TIMES[:5] * 12, *TIMES, *BAD_TIMES],
    "arrival_time": [*TIMES[3:10] * 12, *TIMES, *BAD_TIMES],
    "duration": ["=F2-E2", "=", "720", "720.5", "-5", *NUMBERS],
    "booking_id": BOOKING_IDS,
    "passenger_id": PASSENGER_IDS,
    "booking_date": [*TIMES * 4, *BAD_TIMES],
    "status": [
        "CONFIRMED",
        "confirmed",
        "CANCELLED",
        "Cancelled",
        "PENDING",
        "PENDING",
        "?",
    ],
    "passport_number": [f"{series}{n}" for series in ("ZQ", "zq") for n in range(150)],
    "seat_number": ["1A", "1a", "2B"],
    "emergency_contact_name": NAMES,
    "emergency_contact_phone": PHONES,
    "first_name": NAMES,
    "last_name": NAMES,
    "age": [
        *("17.9", "18", "35.99", "36", "55", "56", "120") * 5,
        "120.1",
        "-0.5",
        *NUMBERS,
    ],
    "gender": ["M", "F", "f", "X"],
    "email": [
        "a@b.example",
        "Ä@B.example",
        "a@.example",
        "a.b",
        "a@b@c.test",
        "a\u00a0b@c.test",
    ],
    "phone": PHONES,
    "aadhaar_id": ["000011112222", "00001111222", "٠٠٠٠١١١١٢٢٢٢"],
    "date_of_birth": [
        *TIMES * 3,
        *BAD_TIMES,
        "1678-01-01",
        "2261-12-31 23:59:59.999999",
    ],
    "payment_id": [*(f"T{n}" for n in range(900)), *[None] * 150],
    "amount": [*(f"{n * 7.31:.2f}" for n in range(80)), *NUMBERS, "98765.432"],
    "payment_method": ["CARD", "card", "WALLET", "CHEQUE", "é, Ａ", "😀"],
}
ROW_COUNTS = {"flights": 300, "bookings": 500, "passengers": 200, "payments": 700}
RUN_STARTS = {
    "r1": datetime(2025, 6, 1),
    "r 2/é": datetime(2025, 7, 1),
    "r3": datetime(2026, 1, 1),
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {
        entity.raw_table: list(_generate_raw_rows(entity, rng)) for entity in ENTITIES
    }
    tables |= {
        "etl_runs": _make_ledger_rows(),
        "audit_log": list(_generate_audit_events(rng)),
        "quarantine_records": list(_generate_quarantine_rows(rng)),
        "replica_quarantine": list(_generate_quarantine_rows(rng)),
        "replica_flights": list(_generate_replica_flights(rng)),
        "airline_prefix_reference": [
            ("V0", " Veldrani Air\u00a0", True, None, None),
            ("v0", "Zephyr", True, None, None),
            ("b0", "Brimquist", True, None, datetime(2020, 1, 1)),
            ("K0", "\t", True, None, None),
            ("D0", "Dravoni", False, None, None),
            ("D01", "Too Long", True, None, None),
        ],
        "airport_reference": [
            ("qxa", "Q", None, None, True),
            ("XXA", "X", None, None, False),
        ],
        "payment_method_reference": [
            ("CARD ", True),
            ("WALLET", True),
            ("CHEQUE", False),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        _write(folder, name, rows)
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name in SCHEMAS:
        _write(folder, name, [])
    return str(folder)


def _write(folder: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def _generate_raw_rows(entity: Entity, rng: random.Random) -> Iterator[tuple]:
    def generate_value(column: str) -> str | None:
        value = rng.choice(BLANKS if rng.random() < 0.08 else VALUES_BY_COLUMN[column])
        return value and rng.choice(PADDING) + value + rng.choice(PADDING)

    generated_rows: list[list[str | None]] = []
    rows_per_run = ROW_COUNTS[entity.name] // len(RUN_STARTS)
    for run_index, (run_id, started_at) in enumerate(RUN_STARTS.items()):
        for offset in range(rows_per_run):
            random_draw = rng.random()
            values = [
                rng.choice(BLANKS) if random_draw < 0.03 else generate_value(column)
                for column in entity.cells
            ]
            if generated_rows and random_draw > 0.75:
                values = list(rng.choice(generated_rows))
            if generated_rows and random_draw > 0.9:
                column_index = rng.randrange(len(values))
                values[column_index] = generate_value(entity.cells[column_index])
            generated_rows.append(values)
            source_row_num = offset + 2 + run_index * rng.randrange(2)
            batch_id = f"{run_id}/{source_row_num // 70}"
            yield 2**40 + 3 * len(
                generated_rows
            ), run_id, batch_id, "in/a b.xlsx", source_row_num, started_at, *values


def _make_ledger_rows() -> list[tuple]:
    june = RUN_STARTS["r1"]
    july = RUN_STARTS["r 2/é"]
    return [
        ("r0", "a", None, june, june, "succeeded", None, None),
        (
            "r1",
            "a",
            "f" * 64,
            june,
            june + timedelta(microseconds=1),
            "succeeded",
            None,
            None,
        ),
        ("r 1", "b", "f" * 64, july, june, "succeeded", None, None),
        ("r 2/é", "c", "f" * 64, july, None, "succeeded", None, None),
        ("r4", "d", None, datetime(2026, 1, 2), None, "Succeeded", "x", None),
        ("r5", "d", "f" * 64, datetime(2026, 1, 3), None, "running", None, None),
    ]


def _generate_audit_events(rng: random.Random) -> Iterator[tuple]:
    for event_id in rng.sample(range(1, 999), 120):
        yield (
            *(event_id, rng.choice(["r1", "r 2/é"]), rng.choice([None, ""]), "flights"),
            *(rng.choice([None, "V01", "v01"]), rng.choice([None, "RULE"]), "impute"),
            *(None, "x", "why", rng.choice([None, Decimal("0.95")])),
            datetime(2024, rng.choice([6, 7]), rng.randrange(1, 3)),
        )


def _generate_quarantine_rows(rng: random.Random) -> Iterator[tuple]:
    for quarantine_id in rng.sample(range(1, 999), 120):
        decision = rng.choice([None, "DISCARD", "CORRECT", "release"])
        yield (
            *(
                quarantine_id,
                rng.choice(["r1", "r 2/é"]),
                rng.choice([None, " ", "\t"]),
                "flights",
            ),
            *(
                rng.choice([None, 2]),
                rng.choice([None, ""]),
                rng.choice(["late", "Late"]),
            ),
            *("why", "error", rng.choice([None, '{"status": "x"}', "{broken"]), None),
            *(
                "reviewed" if decision else "quarantined",
                datetime(2024, rng.choice([7, 8]), 1),
            ),
            *(decision and datetime(2024, 9, 1), decision),
        )


def _generate_replica_flights(rng: random.Random) -> Iterator[tuple]:
    for index, flight_id in enumerate(
        [*rng.sample(FLIGHT_IDS, 50), " V01", "", "GONE"]
    ):
        departure = rng.choice([None, datetime(2025, 3, 9, 2, 30)])
        yield (
            *(
                2**41 - index,
                "old",
                "old-1",
                "old.xlsx",
                2,
                datetime(2024, 1, 1),
                flight_id,
            ),
            *(
                "Old Air",
                "QXA",
                "zzz",
                departure,
                None,
                departure and Decimal("9999.99"),
            ),
        )
