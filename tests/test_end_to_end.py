"""End-to-end tests for the pipeline and its CLI."""

from __future__ import annotations

import pytest

from aerosift import cli
from aerosift.queries import __main__ as query_command
from tests.samples import (
    make_small_delivery,
    write_csv_delivery,
)
from tests.support import as_dict, collect_sorted_rows


def test_cli_commands_run_end_to_end(
    spark, warehouse, replica, odd_folder, tmp_path, capsys
):
    def run_cli(*args):
        return cli.main([warehouse.location, *map(str, args)], spark)

    assert run_cli("clean") == 1
    assert run_cli("gold") == 1
    for command in (
        ("load-references", odd_folder),
        (
            "ingest-csv",
            write_csv_delivery(tmp_path / "in", make_small_delivery()),
            "--batch-size",
            2,
        ),
        ("clean",),
        ("gold", "--strict"),
        ("report",),
        ("suggest", "2025-01-01"),
        ("export", tmp_path / "out"),
        ("create-replica", replica.location),
        ("migrate", replica.location, "--scope", "gold"),
        ("sync", replica.location, "--scope", "gold"),
        ("watch", tmp_path / "inbox", "--once"),
        ("show", "etl_runs"),
        ("unused",),
    ):
        assert run_cli(*command) == 0, command
    assert run_cli("migrate", replica.location, "--scope", "gold") == 1

    jdbc_url = "jdbc:derby:memory:commands;create=true"
    assert run_cli("create-replica", jdbc_url) == 0
    assert (
        run_cli("migrate", jdbc_url, "--scope", "gold", "--expect", "fact_bookings=4")
        == 1
    )
    assert (
        run_cli("migrate", jdbc_url, "--scope", "gold", "--expect", "fact_bookings=3")
        == 0
    )

    totals_df = warehouse.snapshot()["executive_page"].filter("visual LIKE 'total%'")
    assert as_dict(totals_df, "visual", "measure_value") == {
        "total_bookings": 3,
        "total_flights": 2,
        "total_passengers": 1,
        "total_revenue": 225,
    }
    assert "succeeded" in capsys.readouterr().out


def test_runs_query_by_name(spark, odd_folder, tmp_path, capsys):
    query_command.main([])
    assert "top_routes" in capsys.readouterr().out
    query_command.main(
        ["audit_rollup", odd_folder, "--output", str(tmp_path / "out")], spark
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "sum(event_count)"
    ) == [(120,)]
