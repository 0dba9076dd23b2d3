"""``python -m aerosift.queries`` lists the queries; with ``NAME FOLDER`` it runs one."""

from __future__ import annotations

import inspect
import logging
import pkgutil
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from aerosift import queries
from aerosift.session import build_session


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name != "__main__":
            module = import_module(f"{queries.__name__}.{module_info.name}")
            queries_by_name.update(inspect.getmembers(module, _is_query))
    return queries_by_name


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named on the command line, or list all queries if none is given."""
    parser = ArgumentParser("python -m aerosift.queries")
    parser.add_argument(
        "--master", help="a Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(metavar="NAME")
    for name, query in discover_queries().items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("folder", help="the folder with the tables")
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    if "query" not in args:
        parser.print_help()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aerosift").setLevel(logging.INFO)
    result = args.query(spark or build_session(args.master), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "folder"]
    return has_query_params and signature.return_annotation == "DataFrame"


if __name__ == "__main__":
    main()
