"""Tests for cell parsing, JSON payloads and ratios. All malformed text here is synthetic."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from aerosift.errors import Refused
from aerosift.functions import cells
from aerosift.functions.literals import literal, quoted
from aerosift.functions.payloads import content_hash, json_payload, record_hash
from aerosift.functions.ratios import rounded_ratio, percentage, ratio_or_zero
from aerosift.session import session_settings
from aerosift.sources.tables import create_small_table
from tests.support import as_dict, collect_sorted_rows

EDGE_CASE_TEXT = st.text(
    st.sampled_from("\"\\,:{}[]abu0BF$' \n\x00\x0b\x1f\x7f\xa0é😀"), max_size=9
)


def read(spark, parser, texts):
    df = create_small_table(spark, [(text,) for text in texts], "cell string")
    return as_dict(df.withColumn("value", parser("cell")), "cell", "value")


def test_stripping_removes_all_unicode_whitespace_and_nothing_else(spark):
    characters = [chr(code) for code in range(0x3100)]
    is_space = {c: c.isspace() and c not in "\x1c\x1d\x1e\x1f" for c in characters}
    expected = {f"{c}a b": "a b" if is_space[c] else f"{c}a b" for c in characters}
    expected |= {f"a b{c}": "a b" if is_space[c] else f"a b{c}" for c in characters}
    expected |= {None: None, "": None, " \t\u3000": None}
    assert read(spark, cells.stripped, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_as_number_parses_valid_input_and_returns_null_otherwise(spark, ansi):
    expected = {
        ".5": 0.5,
        "5.": 5.0,
        "4e1": 40.0,
        "-3": -3.0,
        "+999999999.5": 999999999.5,
    }
    rejected = [
        "NaN",
        "inf",
        "1,200",
        "8d",
        "1f",
        "1e9",
        "-1e9",
        "0x1",
        "٣",
        ".",
        "e1",
        "1\n",
    ]
    expected |= dict.fromkeys(rejected)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert read(spark, cells.as_number, expected) == expected


def test_as_decimal_rounds_half_away_from_zero_without_double_rounding(spark):
    expected = {
        "1.005": "1.01",
        "-2.675": "-2.68",
        "0.00499999999999999999": "0.00",
        "1234.5e-2": "12.35",
        "999999999.995": "1000000000.00",
        "1e-999999999": "0.00",
        "0e999999999": "0.00",
        "1e9": "None",
    }
    assert {
        k: str(v) for k, v in read(spark, cells.as_decimal, expected).items()
    } == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_as_time_is_independent_of_session_time_zone(spark, zone):
    expected = {
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        "2025/03/09T02:30:01.25": datetime(2025, 3, 9, 2, 30, 1, 250000),
        "03/09/2025": datetime(2025, 3, 9),
        "1678-01-01": datetime(1678, 1, 1),
        "12/31/2261 23:59:59.999999": datetime(2261, 12, 31, 23, 59, 59, 999999),
    }
    expected |= dict.fromkeys(
        ["2025-02-29", "2025-03-09 24:00", "2025-03/09", "01/01/2262"]
    )
    expected |= dict.fromkeys(
        ["2025-03-09T", "2025-03-09 10", "2025-03-09 10:00+01:00", "now"]
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert read(spark, cells.as_time, expected) == expected


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.none() | EDGE_CASE_TEXT] * 2), min_size=60, max_size=100)
)
def test_payload_and_hash_match_python_json_serialization(spark, pairs):
    pairs = [
        *pairs,
        ("".join(map(chr, range(128))), "\\u001F"),
        ("x,", '{"a":"b","a":'),
    ]
    df = create_small_table(spark, pairs, "b string, a string")
    for b, a, payload, digest in df.select(
        "*", json_payload("ba"), record_hash("ba")
    ).collect():
        assert payload == json.dumps({"b": b, "a": a}, ensure_ascii=False)
        sorted_json = json.dumps({"a": a, "b": b}, ensure_ascii=False)
        assert digest == hashlib.sha256(sorted_json.encode()).hexdigest()


def test_content_hash_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("null", "a"),
        ('a","', ""),
    ]
    hashes = create_small_table(spark, pairs, "x string, y string").select(
        content_hash(["x", "y"])
    )
    assert hashes.distinct().count() == len(pairs)


def test_sql_literals_and_identifiers_are_escaped(spark):
    text = "it's \\ ${env:HOME} \n `x`"
    df = spark.range(1).select(expr(literal(text)).alias("a`b.c"))
    assert collect_sorted_rows(df, quoted("a`b.c")) == [(text,)]


def test_ratios_handle_rounding_and_division_by_zero(spark):
    ratios_df = spark.range(1).selectExpr(
        percentage("1", "800", "decimal(5,2)"),
        percentage("0", "0", "decimal(5,2)"),
        percentage("49999999999L", "1000000000000000L", "decimal(5,2)"),
        rounded_ratio("-0.05", "2"),
        ratio_or_zero("1", "0"),
    )
    assert collect_sorted_rows(ratios_df) == [
        (Decimal("0.13"), 0, 0, Decimal("-0.03"), 0)
    ]


def test_as_time_uses_first_format_that_yields_valid_timestamp(spark):
    expected = {
        "03/09/2025": "2025-03-09 00:00:00",
        "13/02/2026T07:30": "2026-02-13 07:30:00",
        "JAN 5 2026 10:00:00.5": "2026-01-05 10:00:00.5",
        "20260105": "2026-01-05 00:00:00",
        **dict.fromkeys(
            ["31/02/2026", "3/9/2025", "January 5 2026", "16000105", "2025-03-09"]
        ),
    }
    df = create_small_table(spark, [(cell,) for cell in expected], "cell string")
    formats = ("MM/dd/yyyy", "dd/MM/yyyy", "MMM d yyyy", "yyyyMMdd")
    parsed_df = df.select("cell", cells.as_time("cell", formats).cast("string"))
    assert dict(parsed_df.collect()) == expected
    with pytest.raises(Refused, match="not a date format"):
        cells.as_time("cell", ["yy-MM-dd"])
