from __future__ import annotations

import pytest

from aerosift.errors import ConcurrentWriteError, MissingTableError, Refused
from aerosift.sources.tables import create_small_table
from aerosift.sources.warehouse import Warehouse, read_run_rows
from tests.support import get_file_sizes, collect_sorted_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_table(
        spark, pairs, "run_id string, n int"
    ).coalesce(1)


def test_commit_is_atomic_and_old_snapshots_stay_readable(warehouse, rows):
    warehouse.publish({"a": rows(("r", 1))})
    old_snapshot = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        transaction.replace("a", rows(("r", 2)))
        transaction.append("b", rows(("r", 3)))
        assert collect_sorted_rows(transaction["a"]) == [("r", 2)]
        assert list(warehouse.snapshot()) == ["a"]

    assert sorted(warehouse.snapshot()) == ["a", "b"]
    assert collect_sorted_rows(old_snapshot["a"]) == [("r", 1)]
    assert warehouse.unused_folders() == old_snapshot.folders("a")
    with pytest.raises(MissingTableError):
        old_snapshot["b"]


def test_failed_transaction_rolls_back_written_files(warehouse, rows):
    warehouse.publish({"a": rows(("r", 1))})
    sizes_before = get_file_sizes(warehouse.location)
    with pytest.raises(Exception, match="stop"), warehouse.transaction() as transaction:
        transaction.replace("a", rows(("r", 2)))
        transaction.replace(
            "b", rows(("r", 3)).selectExpr("int(raise_error('stop')) AS n")
        )

    assert get_file_sizes(warehouse.location) == sizes_before


def test_replace_runs_preserves_files_of_other_runs(warehouse, rows):
    warehouse.publish({"t": rows(("a", 1), ("b", 1), (None, 1))})
    with warehouse.transaction() as transaction:
        transaction.append("t", rows(("b", 2), ("c", 2)), ["b", "c"])
    sizes_before = get_file_sizes(warehouse.location)
    for n in (3, 4):
        with warehouse.transaction() as transaction:
            transaction.replace_runs("t", rows(("b", n)), ["b"])

    snapshot = warehouse.snapshot()
    assert collect_sorted_rows(snapshot["t"]) == [
        (None, 1),
        ("a", 1),
        ("b", 4),
        ("c", 2),
    ]
    assert sizes_before.items() <= get_file_sizes(warehouse.location).items()
    assert len(read_run_rows(snapshot, "t", "a").inputFiles()) == 1


def test_concurrent_writes_conflict_only_on_same_table(warehouse, rows):
    with warehouse.transaction() as transaction:
        transaction.replace("a", rows(("r", 1)))
        warehouse.publish({"b": rows(("r", 2))})
    with pytest.raises(
        ConcurrentWriteError, match="b"
    ), warehouse.transaction() as transaction:
        transaction.append("b", rows(("r", 3)))
        warehouse.publish({"b": rows(("r", 4))})

    assert [
        collect_sorted_rows(df, "n") for _, df in sorted(warehouse.snapshot().items())
    ] == [
        [(1,)],
        [(4,)],
    ]


def test_append_enforces_schema_ignoring_column_order(warehouse, rows):
    with warehouse.transaction() as transaction:
        transaction.append("t", rows(("r", 1)))
        transaction.append("t", rows(("r", 2)).select("n", "run_id"))
        with pytest.raises(Refused):
            transaction.append(
                "t", rows(("r", 3)).selectExpr("run_id", "bigint(n) AS n")
            )
    assert collect_sorted_rows(warehouse.snapshot()["t"]) == [("r", 1), ("r", 2)]


def test_add_columns_applies_defaults_only_to_existing_rows(warehouse, rows):
    warehouse.publish({"t": rows(("old", 1))})
    with warehouse.transaction() as transaction:
        added_columns = transaction.add_columns(
            "t", "n string, flag int, why string", {"flag": "0"}
        )
        transaction.append(
            "t", rows(("new", 2)).selectExpr("*", "int(NULL) flag", "'x' why")
        )

    assert added_columns == ["flag", "why"]
    stored_df = warehouse.snapshot()["t"]
    assert collect_sorted_rows(stored_df) == [
        ("new", 2, None, "x"),
        ("old", 1, 0, None),
    ]
    assert collect_sorted_rows(stored_df.filter("flag = 0"), "run_id") == [("old",)]


def test_location_may_contain_glob_characters(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "a b [1] {x} 100%"))
    warehouse.publish({"t": rows(("r", 1))})
    assert collect_sorted_rows(warehouse.snapshot()["t"]) == [("r", 1)]
