"""Tests for field parsers and calendar functions. All malformed input in this module is synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from loadprint.functions import calendar, parsing
from loadprint.storage import create_small_dataframe
from tests.support import column


def assert_maps(spark, transform, input_type, cases):
    input_df = create_small_dataframe(
        spark, enumerate(cases), f"i int, x {input_type}"
    ).repartition(1)
    assert (
        dict(
            zip(
                cases,
                column(input_df.withColumn("out", transform(col("x"))), "out", "i"),
            )
        )
        == cases
    )


def test_parse_decimal(spark):
    valid = {
        "5": 5.0,
        "-.5": -0.5,
        "+5.": 5.0,
        "1E-3": 0.001,
        "  0.25 ": 0.25,
        "007": 7.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        " ",
        ".",
        "-",
        "NaN",
        "Infinity",
        "1e999",
        "0,25",
        "1d",
        "1f",
        "0x1p3",
        "1 2",
        "\t1",
        "1\n",
        "١",
        "1e",
    ]
    assert_maps(
        spark,
        parsing.parse_decimal,
        "string",
        valid | dict.fromkeys([*invalid, "9" * 20_000 + "x", None]),
    )


def test_non_finite_doubles_become_null(spark):
    cases = {
        1.5: 1.5,
        0.0: 0.0,
        float("nan"): None,
        float("inf"): None,
        -float("inf"): None,
        None: None,
    }
    assert_maps(spark, parsing.finite, "double", cases)


def test_parse_digits_preserves_id_precision(spark):
    valid = {"007": 7, " 12 ": 12, "990100000000001033": 990100000000001033}
    invalid = ["", "-1", "+1", "1.0", "1e3", "1" * 19, "1\n", "１", None]
    assert_maps(spark, parsing.parse_digits, "string", valid | dict.fromkeys(invalid))


def test_parse_suffixed_timestamp(spark):
    valid = {
        "2022-01-01T00:15:00.000Z": datetime(2022, 1, 1, 0, 15),
        " 2024-02-29T23:59:59.123456A ": datetime(2024, 2, 29, 23, 59, 59, 123456),
        "2024-03-31T02:30:00.50": datetime(2024, 3, 31, 2, 30, 0, 500000),
    }
    invalid = [
        "2023-02-29T00:00:00.000Z",
        "2024-01-01T24:00:00.000Z",
        "2024-01-01T23:59:60.000Z",
        "2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00.1234567Z",
        "2024-01-01 00:00:00.000Z",
        "0000-01-01T00:00:00.000Z",
        "",
        None,
    ]
    assert_maps(
        spark,
        parsing.parse_suffixed_timestamp,
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_parse_timestamp(spark):
    cases = {
        "2012-10-12 00:30:00.0000000": datetime(2012, 10, 12, 0, 30),
        "2024-03-31T02:30": datetime(2024, 3, 31, 2, 30),
        "2024-03-31": datetime(2024, 3, 31),
        "2024": None,
        "now": None,
    }
    assert_maps(spark, parsing.parse_timestamp, "string", cases)


def test_epoch_seconds_to_timestamp(spark):
    cases = {
        0: datetime(1970, 1, 1),
        1704067200: datetime(2024, 1, 1),
        9223372036: datetime(2262, 4, 11, 23, 47, 16),
        9223372037: None,
        1704067200000: None,
        2**63 - 1: None,
        -1: None,
    }
    assert_maps(spark, parsing.epoch_to_timestamp, "bigint", cases)


def test_time_code_decoding_and_slot_overflow(spark):
    cases = {
        19501: datetime(2007, 7, 15),
        19548: datetime(2007, 7, 15, 23, 30),
        19500: datetime(2007, 7, 14, 23, 30),
    }
    assert_maps(spark, lambda code: parsing.decode_time_code(code, 30), "bigint", cases)
    assert_maps(
        spark,
        lambda code: parsing.is_overflow_slot(code, 30),
        "bigint",
        {19548: False, 19549: True},
    )


def test_calendar_functions_ignore_dst_gap(spark):
    dst_gap_ts = datetime(2024, 3, 31, 2, 30, 7, 999999)
    assert_maps(
        spark,
        lambda _: calendar.format_time_of_day("x"),
        "timestamp_ntz",
        {dst_gap_ts: "02:30:07"},
    )
    assert_maps(
        spark,
        lambda _: calendar.weekday_name(calendar.date_of("x")),
        "timestamp_ntz",
        {dst_gap_ts: "Sunday"},
    )


def test_calendar_functions_handle_pre_epoch_timestamps(spark):
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 500000)
    assert_maps(
        spark,
        lambda _: calendar.format_time_of_day("x"),
        "timestamp_ntz",
        {pre_epoch_ts: "23:59:59"},
    )
    assert_maps(
        spark,
        lambda _: calendar.iso_weekday(calendar.date_of("x")),
        "timestamp_ntz",
        {pre_epoch_ts: 3},
    )


def test_business_hour_bounds_are_inclusive(spark):
    cases = {
        datetime(2024, 1, 6, 8, 59, 59): False,
        datetime(2024, 1, 6, 9): True,
        datetime(2024, 1, 6, 17): True,
        datetime(2024, 1, 6, 17, 0, 0, 1): False,
    }
    assert_maps(spark, lambda _: calendar.is_business_hour("x"), "timestamp_ntz", cases)


@pytest.mark.parametrize("minutes", [0, -30, 7, 2880, 7.5])
def test_slots_per_day_rejects_invalid_intervals(minutes):
    with pytest.raises(ValueError, match="divide a day"):
        calendar.slots_per_day(minutes)
