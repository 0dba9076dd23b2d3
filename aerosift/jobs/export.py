"""Export clean data as CSV for external consumers, excluding PII."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aerosift.concurrency import map_concurrently
from aerosift.functions.literals import literal, quoted
from aerosift.operators.joins import union_all
from aerosift.plans.gold import CLEAN_INPUTS, dim_passengers, require_no_pii
from aerosift.session import utc_now
from aerosift.sources.csv_files import CSV_OPTIONS
from aerosift.sources.files import FileSystem, without_globs
from aerosift.sources.tables import Tables

EXPORT_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def build_reporting_exports(clean_tables: Tables) -> dict[str, DataFrame]:
    """Select the externally shareable columns of the four clean tables, keeping all rows."""
    return {
        "clean_flights": clean_tables["clean_flights"].select(
            *CLEAN_INPUTS["clean_flights"]
        ),
        "clean_bookings": clean_tables["clean_bookings"].select(
            *CLEAN_INPUTS["clean_bookings"]
        ),
        "clean_payments": clean_tables["clean_payments"].selectExpr(
            "payment_id",
            *CLEAN_INPUTS["clean_payments"],
            "int(source_key_missing) AS source_key_missing",
        ),
        "clean_passengers": dim_passengers(clean_tables["clean_passengers"]),
    }


def export_csv(spark: SparkSession, exports: Tables, output_dir: str) -> Tables:
    """Write each dataset to ``<output_dir>/<name>/`` as CSV with a header, and read it back.

    Exports are staged and moved into place only after all writes complete. Replaced exports are
    archived under ``<output_dir>/_earlier/``, since this function deletes only files it wrote.
    Raises ``Refused`` before writing anything if a dataset has a PII column.
    """
    validated = {name: require_no_pii(df) for name, df in exports.items()}
    fs = FileSystem(spark, output_dir)
    export_id = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_dir = f"{output_dir}/_draft-{export_id}"
    archive_dir = f"{output_dir}/_earlier/{export_id}"

    def write(name: str) -> None:
        validated[name].write.options(**EXPORT_OPTIONS).csv(f"{staging_dir}/{name}")

    def read(name: str) -> DataFrame:
        reader = spark.read.options(**EXPORT_OPTIONS)
        return reader.csv(without_globs(f"{output_dir}/{name}"), validated[name].schema)

    try:
        map_concurrently(spark, write, validated)
        for name in validated:
            if fs.exists(f"{output_dir}/{name}"):
                fs.make_folder(archive_dir)
                fs.move(f"{output_dir}/{name}", f"{archive_dir}/{name}")
            fs.move(f"{staging_dir}/{name}", f"{output_dir}/{name}")
    finally:
        fs.remove(staging_dir)
    return {name: read(name) for name in validated}


def summarize_exports(exports: Tables) -> DataFrame:
    """Return each export's ``header``, ``row_count`` and non-null count (``filled_cells``)."""
    return union_all(
        df.selectExpr(
            f"{literal(name)} AS export_name",
            f"{literal(','.join(df.columns))} AS header",
            "count(*) AS row_count",
            " + ".join(f"count({quoted(column)})" for column in df.columns)
            + " AS filled_cells",
        )
        for name, df in exports.items()
    )
