"""Factories for valid rows and deliveries that tests can customize. All data is synthetic."""

from __future__ import annotations

import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

from aerosift.model import ENTITIES

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def make_flight(flight_id: str | None, **overrides: object) -> dict:
    times = {"departure_time": "2025-03-09 10:00", "arrival_time": "2025-03-09 12:00"}
    route = {"source": "QXA", "destination": "XXA"}
    return {
        "flight_id": flight_id,
        "airline": "Veldrani Air",
        **route,
        **times,
        **overrides,
    }


def make_booking(booking_id: str | None, **overrides: object) -> dict:
    defaults = {"passenger_id": "P1", "flight_id": "V01", "booking_date": "2025-03-01"}
    return {"booking_id": booking_id, **defaults, "status": "PENDING", **overrides}


def make_passenger(passenger_id: str | None, **overrides: object) -> dict:
    defaults = {"first_name": "Ann", "age": "30", "date_of_birth": "1995-01-01"}
    return {"passenger_id": passenger_id, **defaults, **overrides}


def make_payment(
    payment_id: str | None, booking_id: str | None, amount: str | None, **overrides
) -> dict:
    fields = {"payment_id": payment_id, "booking_id": booking_id, "amount": amount}
    return {**fields, "payment_method": "CARD", **overrides}


def make_small_delivery() -> dict[str, list[dict]]:
    return {
        "flights": [
            make_flight("V01"),
            make_flight("V02", airline="Kestavo Wings"),
            make_flight("V01"),
        ],
        "bookings": [
            make_booking("B1"),
            make_booking("B2", passport_number="zq1"),
            make_booking("B3"),
            {},
        ],
        "passengers": [make_passenger("P1"), make_passenger("P2", age="old")],
        "payments": [
            make_payment("T1", "B1", "100"),
            make_payment("T2", "B1", "50"),
            make_payment("T3", "B2", ""),
        ],
    }


def write_csv_delivery(folder: Path, sheets: Mapping[str, Sequence[Mapping]]) -> str:
    def quote_field(value: str | None) -> str:
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    folder.mkdir(parents=True, exist_ok=True)
    for entity in ENTITIES:
        rows = [
            [quote_field(row.get(column)) for column in entity.cells]
            for row in sheets[entity.name]
        ]
        text = "".join(",".join(line) + "\n" for line in [entity.cells, *rows])
        (folder / f"{entity.name}.csv").write_bytes(text.encode())
    return str(folder)


def make_row_xml(*values: str | None) -> str:
    cells = (
        f'<c t="inlineStr"><is><t>{escape(v)}</t></is></c>' if v else "<c/>"
        for v in values
    )
    return f"<row>{''.join(cells)}</row>"


def make_sheets_xml(sheets: Mapping[str, Sequence[Mapping]]) -> dict[str, str]:
    return {
        entity.name: make_row_xml(*entity.cells)
        + "".join(
            make_row_xml(*map(row.get, entity.cells)) for row in sheets[entity.name]
        )
        for entity in ENTITIES
    }


def write_workbook(
    path: Path, sheets: Mapping[str, str], shared_strings: str = "", styles: str = ""
) -> str:
    """Write an .xlsx file from each sheet's row XML and return its path."""
    sheet_elements = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    relationships = "".join(
        f'<Relationship Id="r{n}" Target="s{n}.xml"/>' for n in range(len(sheets))
    )
    parts = {
        "workbook.xml": f"<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}><sheets>{sheet_elements}</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
        "styles.xml": f"<styleSheet {_MAIN_XMLNS}>{styles}</styleSheet>",
    }
    for n, rows in enumerate(sheets.values()):
        parts[f"s{n}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(f"xl/{name}"), text)
    return str(path)
