"""Tests for layouts, raw file scans and ingestion. All meter IDs and malformed lines are synthetic."""

import re
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadprint import cli
from loadprint.plans import daily_sql
from loadprint.plans.any_source import run_features_job
from loadprint.plans.ingest import (
    UnreadableValuesError,
    ingest,
    ingest_by_header,
    ingest_deliveries,
)
from loadprint.sources.layouts import (
    BUILDING,
    CODED,
    EXPORT,
    HOME,
    LAYOUTS,
    PLANT,
    TARIFF,
    LayoutError,
    resolve_layouts,
)
from loadprint.sources.scans import (
    read_readings,
    scan_dataset,
    scan_lines,
    scan_parquet,
)
from loadprint.storage import create_small_dataframe
from tests.support import (
    MONDAY,
    assert_same_rows,
    collect_by_key,
    column,
    counting_rows,
    get_physical_plan,
    run_sql,
)

HEADER = ";".join(EXPORT.header)


def make_export_line(meter="541", time="2024-01-01T00:00:00.000Z", value="0.5"):
    return f"{meter};2024-01-01;{time};{value};0.0;0;0;1;Gezin;zon"


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_declared_schema_matches_table_schema(spark, tiny_dir, layout):
    assert (
        ", ".join(map(" ".join, scan_dataset(spark, tiny_dir, layout).dtypes))
        == layout.schema
    )


def test_resolve_layouts_ignores_case_and_duplicates():
    assert resolve_layouts(["Export", "HOME", "home"]) == [EXPORT, HOME]


@pytest.mark.parametrize("names", [["home", "houses"], [], "home"])
def test_resolve_layouts_rejects_invalid_dataset_names(names):
    with pytest.raises(ValueError, match="dataset"):
        resolve_layouts(names)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("seq bigint, unique_id string, y double", "'ts' or 'timestamp'"),
        ("seq bigint, unique_id string, ts date, y double", "'ts' is date"),
        (
            "seq bigint, unique_id double, ts timestamp_ntz, y double",
            "'unique_id' is double",
        ),
        ("seq string, unique_id string, ts timestamp_ntz, y double", "'seq' is string"),
    ],
)
def test_schema_mismatch_raises_layout_error(spark, columns, complaint):
    with pytest.raises(LayoutError, match=complaint):
        HOME.readings(create_small_dataframe(spark, [], columns))


def test_export_lines_are_split_into_readings_and_quarantine(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}" + HEADER,
        HEADER,
        make_export_line(meter=" 007 ", value=" 1E-3 "),
        make_export_line(value=""),
        make_export_line(value="0,5"),
        "",
        make_export_line() + ";extra",
        make_export_line(meter='"541"'),
        make_export_line(time="2024-02-30T00:00:00.000Z"),
    ]
    raw_df = create_small_dataframe(
        spark, [(seq, "a.csv", line) for seq, line in enumerate(lines)], EXPORT.schema
    )

    readings_df = ingest(raw_df, EXPORT, str(tmp_path))

    assert sorted(map(tuple, readings_df.collect())) == [
        (2, 7, MONDAY, 0.001),
        (3, 541, MONDAY, None),
        (4, 541, MONDAY, None),
    ]
    assert sorted(
        map(tuple, spark.read.parquet(f"{tmp_path}/quarantine").collect())
    ) == [
        (5, "a.csv", "wrong field count", lines[5]),
        (6, "a.csv", "wrong field count", lines[6]),
        (7, "a.csv", "unreadable id", lines[7]),
        (8, "a.csv", "unreadable time", lines[8]),
    ]
    assert dict(spark.read.parquet(f"{tmp_path}/row_counts").collect()) == {
        "read": 2,
        "unreadable value": 1,
        "header": 2,
        "wrong field count": 2,
        "unreadable id": 1,
        "unreadable time": 1,
    }


def test_out_of_range_slots_are_dropped_without_quarantine(spark, tmp_path):
    rows = [
        ("1", "19548"),
        ("1", "19549"),
        ("x", "19501"),
        (None, "19501"),
        ("1", "123456789"),
        ("1", None),
    ]
    raw_df = create_small_dataframe(
        spark,
        [(seq, "batch_1", *row, "1") for seq, row in enumerate(rows)],
        CODED.schema,
    )

    assert column(ingest(raw_df, CODED, str(tmp_path)), "seq") == [0]
    reasons = column(spark.read.parquet(f"{tmp_path}/quarantine"), "reason", "seq")
    assert reasons == [
        "unreadable id",
        "unreadable id",
        "unreadable time",
        "unreadable time",
    ]


def test_strict_ingestion_rejects_unparseable_values_but_allows_empty_values(
    spark, tmp_path
):
    rows = [
        (0, "1", 0, "1.5"),
        (1, "1", 3600, " "),
        (2, "1", 7200, None),
        (3, "1", 10800, "Null"),
    ]
    assert (
        ingest(
            create_small_dataframe(spark, rows[:3], PLANT.schema),
            PLANT,
            f"{tmp_path}/good",
            strict=True,
        ).count()
        == 3
    )
    with pytest.raises(UnreadableValuesError, match="1 unreadable"):
        ingest(
            create_small_dataframe(spark, rows, PLANT.schema),
            PLANT,
            f"{tmp_path}/bad",
            strict=True,
        )
    assert not (tmp_path / "bad").exists()


def test_reads_file_with_supplier_column_names(spark, tmp_path):
    columns = {
        "LCLid": ["MAC1", "MAC1"],
        "stdorToU": ["Std", "Std"],
        "DateTime": ["2024-01-01 00:00:00.0000000", "2024-01-01 00:30:00.0000000"],
        "KWH/hh (per half hour) ": [" 0.25 ", "Null"],
    }
    pq.write_table(pa.table(columns), tmp_path / "tariff_readings.parquet")
    readings = collect_by_key(read_readings(spark, str(tmp_path), TARIFF), "ts")
    assert {ts: row["y"] for ts, row in readings.items()} == {
        MONDAY: 0.25,
        MONDAY.replace(minute=30): None,
    }


def test_timezone_aware_timestamps_are_read_as_utc(spark):
    row = (0, "a", datetime(2024, 3, 31, 2, 30, tzinfo=UTC), 1.0)
    raw_df = create_small_dataframe(
        spark, [row], "seq bigint, unique_id string, timestamp timestamp, y float"
    )
    assert column(HOME.readings(raw_df), "ts") == [datetime(2024, 3, 31, 2, 30)]


def test_scan_parquet_derives_missing_seq_from_file_and_row_order(spark, tmp_path):
    for name, values in (("file 2", range(50, 90)), ("file 1", range(50))):
        pq.write_table(
            pa.table({"value": list(values)}),
            tmp_path / f"{name}.parquet",
            row_group_size=7,
        )
    assert column(scan_parquet(spark, f"{tmp_path}/*.parquet"), "value", "seq") == list(
        range(90)
    )


def test_scan_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number} é" for number in range(60_000)]
    (tmp_path / "a.csv").write_text("\r\n".join(lines[:59_000]), encoding="utf-8")
    (tmp_path / "b.csv").write_text("\n".join(lines[59_000:]), encoding="utf-8")
    assert spark.read.text(f"{tmp_path}/a.csv").rdd.getNumPartitions() > 1
    with counting_rows(spark) as row_counts:
        scanned_df = scan_lines(spark, str(tmp_path))
        assert column(scanned_df, "raw_line", "seq") == lines
    assert row_counts["shuffled"] < 100 and not re.search(
        r"Window|Sort|\bExchange", get_physical_plan(scanned_df)
    )


def test_export_falls_back_to_csv_when_lines_table_is_missing(spark, tmp_path):
    (tmp_path / "export_lines_1.csv").write_text(
        f"{HEADER}\n{make_export_line()}\n", encoding="utf-8-sig"
    )
    assert [
        row[1:] for row in read_readings(spark, str(tmp_path), EXPORT).collect()
    ] == [(541, MONDAY, 0.5)]


def test_export_files_are_parsed_with_per_file_headers(spark, tmp_path):
    swapped_header = (
        HEADER.replace("Afname", "?")
        .replace("Injectie", "Afname")
        .replace("?", "Injectie")
    )
    (tmp_path / "1.csv").write_text(f"{HEADER}\n{make_export_line(value='0.25')}\n")
    (tmp_path / "2.csv").write_text(
        f"{swapped_header}\n{make_export_line(value='9.0').replace(';0.0;', ';0.5;')}\n"
    )
    minimal_csv = "Volume_Afname_kWh;Datum_Startuur;EAN_ID\r\n0.75;2024-01-01T00:00:00.000Z;541\r\n"
    (tmp_path / "3.csv").write_text(minimal_csv, encoding="utf-8-sig")
    (tmp_path / "4.csv").write_text(f"{make_export_line()}\n{make_export_line()}\n")
    readings_df = read_readings(
        spark, "elsewhere", EXPORT.adapted(files=f"{tmp_path}/*.csv")
    )
    assert [row[1:] for row in sorted(readings_df.collect())] == [
        (541, MONDAY, y) for y in (0.25, 0.5, 0.75)
    ]


def test_files_with_invalid_headers_are_reported(spark, tmp_path):
    time = "2024-01-01T00:00:00.000Z"
    lines = [
        ("twice", "Datum_Startuur;Volume_Afname_kWh;Volume_Afname_kWh;EAN_ID"),
        ("lacking", "EAN_ID;Datum_Startuur; Volume_Afname_kWh"),
        ("twice", f"{time};1;2;541"),
        ("twice", f"{time};1;541"),
        ("lacking", f"541;{time};1"),
    ]
    raw_df = create_small_dataframe(
        spark, [(seq, *line) for seq, line in enumerate(lines)], EXPORT.schema
    )
    assert list(
        map(tuple, ingest_by_header(raw_df, EXPORT, str(tmp_path)).collect())
    ) == [(2, "twice", 541, MONDAY, 1, 2)]
    assert tuple(*spark.read.parquet(f"{tmp_path}/unusable_files").collect()) == (
        "lacking",
        2,
        ["Volume_Afname_kWh"],
    )
    reasons = column(spark.read.parquet(f"{tmp_path}/quarantine"), "reason", "seq")
    assert reasons == [
        "header lacks a column",
        "wrong field count",
        "header lacks a column",
    ]


@pytest.mark.parametrize(
    "layout", [HOME, TARIFF, BUILDING], ids=lambda layout: layout.name
)
def test_parses_all_supported_timestamp_and_value_types(spark, tmp_path, layout):
    meter, time, value = (
        field.names[0] for field in (layout.meter, layout.time, layout.value)
    )

    def make_delivery(time_type, value_type, *rows):
        schema = f"seq bigint, {meter} string, {time} {time_type}, {value} {value_type}"
        return layout, create_small_dataframe(
            spark, [(seq, "a", *row) for seq, *row in rows], schema
        )

    deliveries = [
        make_delivery("timestamp_ntz", "double", (0, MONDAY, 1.0)),
        make_delivery("bigint", "float", (1, 1704067200, 1.0), (2, 1704067200000, 1.0)),
        make_delivery(
            "string",
            "string",
            (3, "2024-01-01 00:00:00", "1.0E0"),
            (4, "2024-02-30 00:00:00", "1"),
        ),
    ]
    assert sorted(
        map(tuple, ingest_deliveries(deliveries, str(tmp_path)).collect())
    ) == [
        (layout.name, seq, "a", MONDAY, 1.0, time_format)
        for seq, time_format in [(0, "timestamp"), (1, "epoch"), (3, "text")]
    ]
    with pytest.raises(UnreadableValuesError, match="1 unreadable times"):
        ingest_deliveries(deliveries[1:2], str(tmp_path), strict=True)


def test_features_job_writes_daily_and_series_tables_from_recognized_columns(
    spark, tiny_dir, tmp_path
):
    table = (
        pq.read_table(f"{tiny_dir}/building_readings.parquet")
        .sort_by("seq")
        .drop_columns("seq")
    )
    pq.write_table(
        table.rename_columns(["LCLID", "DateTime", "KWH/hh (per half hour) "]),
        tmp_path / "own.data",
    )
    output_paths = [
        f"{tmp_path}/out/{name}" for name in ("daily_features", "series_features", "")
    ]

    cli.main(
        f"features --input {tmp_path}/own.data --output {tmp_path}/out --step-minutes 60 --period 12".split()
    )
    assert set(column(spark.read.parquet(output_paths[1]), "seasonal_period")) == {12}
    expected_daily = run_sql(tiny_dir, daily_sql.BUILDING_FEATURE_TABLE).drop_columns(
        "row_index"
    )
    assert_same_rows(spark.read.parquet(output_paths[0]), expected_daily)
    assert {path.name for path in (tmp_path / "out").iterdir()} > {
        "quality_report",
        "quality_rankings",
    }

    pq.write_table(table.drop_columns("y"), tmp_path / "lacking.data")
    with pytest.raises(LayoutError, match="'y' or 'kwh_hh'"):
        run_features_job(spark, f"{tmp_path}/lacking.data", 60, 12, *output_paths)
