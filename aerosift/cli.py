"""The command line: ``python -m aerosift WAREHOUSE COMMAND ...``.

The exit status is 0 on success, and 1 if a job refuses to run or one of its checks fails.
"""

from __future__ import annotations

import json
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from aerosift.errors import AerosiftError, BadDelivery, DataQualityError, Refused
from aerosift.functions.cells import DATE_FORMATS
from aerosift.jobs import cleaning, export, ingestion, migration, sync
from aerosift.jobs.end_to_end import EndToEnd
from aerosift.jobs.gold import rebuild_gold_layer
from aerosift.jobs.profiling import profile_raw_layer
from aerosift.jobs.suggestions import store_suggestions
from aerosift.jobs.validation import overall_status, validate_clean_layer
from aerosift.model import REFERENCE_TABLES
from aerosift.plans import reports
from aerosift.plans.replica import CORE_TABLES, GOLD_TABLES, ROW_KEYS
from aerosift.plans.validation import EXPECTED_COUNTS_SCHEMA, FAIL
from aerosift.session import build_session, utc_now
from aerosift.sources.csv_files import CsvDelivery
from aerosift.sources.database import Database
from aerosift.sources.database_replica import DatabaseReplica
from aerosift.sources.tables import TableFolder
from aerosift.sources.warehouse import Warehouse
from aerosift.streaming.deliveries import watch_deliveries
from aerosift.streaming.increments import POLL_SECONDS

SCOPES = {"core": CORE_TABLES, "gold": GOLD_TABLES, "all": (*CORE_TABLES, *GOLD_TABLES)}
MIGRATIONS = {
    "core": migration.migrate_core_tables,
    "gold": migration.migrate_gold_tables,
}
MAX_DISPLAY_ROWS = 100

log = logging.getLogger(__name__)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aerosift").setLevel(logging.INFO)
    warehouse = Warehouse(spark or build_session(options.master), options.warehouse)
    try:
        options.command(warehouse, options)
    except AerosiftError as error:
        log.error("%s", error)
        return 1
    return 0


def _load_references(warehouse: Warehouse, options: Namespace) -> None:
    """Replace the reference tables with those that a folder of Parquet tables has."""
    tables = TableFolder(warehouse.spark, options.folder)
    found = {name: tables[name] for name in REFERENCE_TABLES if name in tables}
    if not found:
        raise Refused(f"{options.folder} has none of {', '.join(REFERENCE_TABLES)}")
    warehouse.publish(found)


def _ingest_csv(warehouse: Warehouse, options: Namespace) -> None:
    """Load a folder with the CSV files of the four entities as one run."""
    files = CsvDelivery(
        warehouse.spark, options.source, single_line=options.single_line
    )
    source, run, skipped = ingestion.ingest_csv(warehouse, files, options.batch_size)
    log.info(
        "%s %s run %s (%s)",
        source,
        "was in" if skipped else "is in",
        run.run_id,
        run.status,
    )


def _ingest_workbooks(warehouse: Warehouse, options: Namespace) -> None:
    """Load a workbook, or every workbook in a folder, as one run each."""
    _print_summary(
        ingestion.ingest_workbooks(warehouse, options.source, options.batch_size)
    )


def _profile(warehouse: Warehouse, options: Namespace) -> None:
    """Profile the raw layer."""
    _print_summary(
        profile_raw_layer(
            warehouse.snapshot(), warehouse, options.today, options.date_formats
        )
    )


def _clean(warehouse: Warehouse, options: Namespace) -> None:
    """Clean the succeeded runs that are new, and merge them into the clean layer."""
    if options.all_runs or options.latest_run:
        job = (
            cleaning.clean_raw_layer if options.all_runs else cleaning.clean_latest_run
        )
        job(warehouse.snapshot(), warehouse, options.date_formats)
    else:
        cleaning.merge_new_runs(warehouse, options.date_formats)
    _print_summary(cleaning.cleaning_summary(warehouse.snapshot()))


def _validate(warehouse: Warehouse, options: Namespace) -> None:
    """Validate the raw counts and the clean layer."""
    expected = None
    if options.expected_counts:
        reader = warehouse.spark.read.options(
            header=True, enforceSchema=False, mode="FAILFAST"
        )
        expected = reader.csv(options.expected_counts, EXPECTED_COUNTS_SCHEMA)
    findings = validate_clean_layer(
        warehouse.snapshot(),
        warehouse,
        options.today,
        expected,
        collation=options.collation,
    )
    _print_summary(findings)
    if overall_status(findings) == FAIL:
        raise DataQualityError("validation failed")


def _gold(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the reporting tables."""
    check = rebuild_gold_layer(warehouse.snapshot(), warehouse, strict=options.strict)
    _print_summary(check.census)
    check.require()


def _report(warehouse: Warehouse, options: Namespace) -> None:
    """Store the figures of both report pages, and print their cards."""
    star = warehouse.snapshot()
    facts = star["fact_bookings"]
    passengers = star["dim_passengers"]
    flights = star["dim_flights"]
    pages = {
        "executive_page": reports.executive_page(facts, passengers, flights),
        "operations_page": reports.operations_page(flights),
    }
    warehouse.publish(pages)
    for page in pages:
        stored = warehouse.snapshot()[page]
        _print_summary(
            stored.filter(stored.visual.isin(*reports.MEASURES)).drop("label")
        )


def _suggest(warehouse: Warehouse, options: Namespace) -> None:
    """Store learned suggestions for unusable amounts and undecided quarantine records."""
    _print_summary(
        store_suggestions(warehouse.snapshot(), warehouse, options.holdout_from)
    )


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Export the clean data as CSV, without personal data."""
    data_sets = export.build_reporting_exports(warehouse.snapshot())
    for name in export.export_csv(warehouse.spark, data_sets, options.folder):
        log.info("wrote %s/%s", options.folder, name)


def _migrate(warehouse: Warehouse, options: Namespace) -> None:
    """Fill an empty replica."""
    source = warehouse.snapshot()
    replica = _open_replica(warehouse, options)
    migrate = MIGRATIONS[options.scope]
    for copy in migrate(
        source, replica, dict(options.expect), preflight=options.preflight
    ):
        log.info("%s", copy)


def _create_replica(warehouse: Warehouse, options: Namespace) -> None:
    """Give a replica the empty tables that it lacks."""
    stored = warehouse.snapshot()
    tables = [table for table in SCOPES["all"] if table.name in stored]
    sync.create_missing_tables(stored, _open_replica(warehouse, options), tables)


def _sync(warehouse: Warehouse, options: Namespace) -> None:
    """Bring a replica up to date."""
    source = warehouse.snapshot()
    replica = _open_replica(warehouse, options)
    if options.preflight:
        sync.require_no_obstacle(sync.preflight(source, replica, SCOPES[options.scope]))
        return
    synced = sync.sync_tables(source, replica, SCOPES[options.scope])
    _print_summary(sync.sync_report(warehouse.spark, synced))
    sync.require_reconciled(synced)


def _run(warehouse: Warehouse, options: Namespace) -> None:
    """Take a delivery through all stages, once or whenever its content changes."""
    job = EndToEnd(
        warehouse,
        _open_replica(warehouse, options) if options.replica else None,
        profile=not options.skip_profiling,
        preflight=options.preflight,
        batch_size=options.batch_size,
        single_line=options.single_line,
        date_formats=options.date_formats,
    )
    while options.every is not None:
        try:
            log.info(
                "%s: %s",
                options.source,
                job.run(options.source, dict(options.expect)).status,
            )
        except BadDelivery as error:
            log.warning("%s", error)
        time.sleep(max(options.every, 1))
    outcome = job.run(options.source, dict(options.expect))
    if outcome.error:
        raise DataQualityError(f"the job stopped in the {outcome.failed_stage} stage")
    log.info("%s: %s", options.source, outcome.status)


def _watch(warehouse: Warehouse, options: Namespace) -> None:
    """Store and clean the deliveries that are announced in an inbox, and retry after failures."""
    poll_seconds = None if options.once else options.every
    while True:
        query = watch_deliveries(
            options.inbox, warehouse.snapshot(), warehouse, poll_seconds
        )
        try:
            query.awaitTermination()
            return
        except StreamingQueryException as error:
            if options.once:
                raise DataQualityError(
                    f"a delivery could not be stored: {error}"
                ) from error
            log.exception("a delivery could not be stored, and will be tried again")
            time.sleep(max(options.every, 1))


def _show(warehouse: Warehouse, options: Namespace) -> None:
    """Print some rows of a stored table, or list the tables and their folders."""
    stored = warehouse.snapshot()
    if options.table:
        stored[options.table].show(MAX_DISPLAY_ROWS, truncate=False)
        return
    for name in sorted(stored):
        print(name, *stored.folders(name), sep="\n    ")


def _unused(warehouse: Warehouse, options: Namespace) -> None:
    """List the data folders that can be deleted once no job and no reader is running."""
    for folder in warehouse.unused_folders():
        print(folder)


def _open_replica(warehouse: Warehouse, options: Namespace) -> sync.Replica:
    if not options.replica.startswith("jdbc:"):
        return Warehouse(warehouse.spark, options.replica)
    login = json.loads(options.login.read_text()) if options.login else None
    return DatabaseReplica(Database(warehouse.spark, options.replica, login), ROW_KEYS)


def _table_count(text: str) -> tuple[str, int]:
    table, count = text.split("=")
    if table not in ROW_KEYS:
        raise ValueError(text)
    return table, int(count)


def _print_summary(summary: DataFrame) -> None:
    summary.orderBy(*summary.columns[:2]).show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("aerosift", description=__doc__.splitlines()[-1])
    parser.add_argument(
        "--master", help="a Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument("warehouse", help="the folder of the warehouse")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Warehouse, Namespace], None], *places: str, **flags: str
    ):
        name = run.__name__.strip("_").replace("_", "-")
        arguments = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        arguments.set_defaults(command=run)
        for place in places:
            arguments.add_argument(place)
        for flag, meaning in flags.items():
            arguments.add_argument(
                f"--{flag.replace('_', '-')}", action="store_true", help=meaning
            )
        return arguments

    only_check = "make the checks, but write nothing"
    splittable = "no CSV cell has a line break, so large files can be split"
    command(_load_references, "folder")
    csv = command(_ingest_csv, "source", single_line=splittable)
    workbooks = command(_ingest_workbooks, "source")
    profile = command(_profile)
    clean = command(
        _clean,
        all_runs="clean all runs together, and replace the whole clean layer",
        latest_run="clean only the latest run, as if there were no other",
    )
    validate = command(_validate)
    command(_gold, strict="also refuse if some payment belongs to no booking")
    command(_report)
    command(_suggest).add_argument(
        "holdout_from",
        type=datetime.fromisoformat,
        help="test on decisions from this day on",
    )
    command(_export, "folder")
    create = command(_create_replica, "replica")
    migrate = command(_migrate, "replica", preflight=only_check)
    synchronise = command(_sync, "replica", preflight=only_check)
    run = command(
        _run,
        "source",
        skip_profiling="leave out profiling",
        preflight="check the replica first",
        single_line=splittable,
    )
    watch = command(_watch, "inbox", once="process what has been announced, and end")
    command(_show).add_argument("table", nargs="?")
    command(_unused)

    for loading in (csv, workbooks, run):
        loading.add_argument("--batch-size", type=int, default=ingestion.BATCH_SIZE)
    for dated in (profile, validate):
        dated.add_argument("--today", type=date.fromisoformat, default=utc_now().date())
    for reading in (profile, clean, run):
        reading.add_argument(
            "--date-formats", nargs="+", metavar="FORMAT", default=DATE_FORMATS
        )
    for counting in (migrate, run):
        counting.add_argument(
            "--expect", nargs="+", metavar="TABLE=ROWS", type=_table_count, default=()
        )
    for copying in (create, migrate, synchronise, run):
        copying.add_argument(
            "--login", type=Path, help="a JSON file of JDBC connection properties"
        )
    validate.add_argument(
        "--collation", help="compare keys under it, for example UNICODE_CI_AI"
    )
    validate.add_argument(
        "--expected-counts", help="a CSV of table_name, run_id, expected_count"
    )
    migrate.add_argument("--scope", choices=MIGRATIONS, required=True)
    synchronise.add_argument("--scope", choices=SCOPES, default="all")
    run.add_argument(
        "--replica", help="a folder or a JDBC URL; without it nothing is synced"
    )
    run.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep polling the source"
    )
    watch.add_argument("--every", type=float, metavar="SECONDS", default=POLL_SECONDS)
    return parser
