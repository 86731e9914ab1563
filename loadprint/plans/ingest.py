"""Ingestion: parse raw tables into readings and quarantine malformed rows."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType, StringType

from loadprint.functions.calendar import (
    date_of,
    is_business_hour,
    format_time_of_day,
    weekday_name,
)
from loadprint.functions.columns import derive, to_aliased_columns
from loadprint.operators.skew import skew_aware_lookup_join
from loadprint.session import map_concurrently
from loadprint.sources.layouts import (
    CODED,
    EXPORT,
    HEADER,
    LAYOUTS,
    PLANT,
    QUARANTINE_REASONS,
    READING_COLUMNS,
    SURPLUS_SLOT,
    UNREADABLE_TIME,
    DelimitedLayout,
    Layout,
    resolve_layouts,
    filter_quarantined_rows,
    filter_valid_rows,
)
from loadprint.sources.scans import read_file_headers, scan_dataset
from loadprint.storage import (
    materialize,
    resolve_output_folder,
    overwrite_table,
    scratch_tables,
    create_small_dataframe,
)

READ = "read"
UNREADABLE_VALUE = "unreadable value"
# Possible parse outcomes for a source row.
OUTCOMES = (READ, UNREADABLE_VALUE, HEADER, SURPLUS_SLOT, *QUARANTINE_REASONS)

log = logging.getLogger(__name__)


class UnreadableValuesError(ValueError):
    """Raised when ingestion in strict mode finds fields that cannot be parsed."""


def ingest(
    raw_df: DataFrame, layout: Layout, output_dir: str, strict: bool = False
) -> DataFrame:
    """Parse a raw table into readings, writing rows with an invalid ID or timestamp to ``quarantine``.

    Text input is parsed once and materialized for reuse, with counts per outcome written to ``row_counts``.
    Unparseable values become null; with ``strict`` they fail the run before ``output_dir`` is modified.
    """
    return _ingest(
        raw_df, layout, output_dir, [UNREADABLE_VALUE] if strict else []
    ).select(*READING_COLUMNS)


def ingest_deliveries(
    deliveries: Sequence[tuple[Layout, DataFrame]],
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Ingest and union raw tables in any format their layouts support, adding ``dataset`` and ``time_form``.

    ``time_form`` is inferred from the time column's type: ``epoch`` seconds, date-time ``text`` or ``timestamp``.
    The :func:`ingest` reports go to a numbered folder per delivery. ``strict`` also fails on unparseable timestamps.
    """
    fail_on = [UNREADABLE_TIME, UNREADABLE_VALUE] if strict else []

    def ingest_delivery(index: int) -> DataFrame:
        layout, raw_df = deliveries[index]
        dtype = layout.time.find(raw_df).dataType
        time_form = (
            "epoch"
            if isinstance(dtype, IntegralType)
            else "text" if isinstance(dtype, StringType) else "timestamp"
        )
        readings = _ingest(
            raw_df, layout, f"{output_dir}/{index}-{layout.name}", fail_on
        )
        return readings.select(*READING_COLUMNS, lit(time_form).alias("time_form"))

    layouts, tables = zip(*deliveries)
    return union_datasets(
        layouts,
        map_concurrently(
            tables[0].sparkSession, ingest_delivery, range(len(deliveries))
        ),
    )


def ingest_by_header(
    lines: DataFrame, layout: DelimitedLayout, output_dir: str, strict: bool = False
) -> DataFrame:
    """Ingest delimited lines like :func:`ingest`, resolving the column order from each file's header.

    Each reading includes ``file_name`` and ``y_position``, the position of the value column in the header.
    Files missing a required column produce no readings and are listed in ``unusable_files``.
    """
    headers = read_file_headers(lines, layout)
    joined_df = skew_aware_lookup_join(
        lines, headers.drop("row_count"), ["file_name"], ["seq"], sizes=headers
    )
    fail_on = [UNREADABLE_VALUE] if strict else []
    readings = _ingest(
        derive(joined_df, y_position="header.places[2]"),
        layout,
        output_dir,
        fail_on,
        ["y_position"],
    )

    missing_columns = F.filter(
        lit(layout.needed_columns), lambda _, i: col("header.places")[i] == 0
    )
    unusable_files = (
        derive(headers, missing_columns=missing_columns)
        .filter("size(missing_columns) > 0")
        .drop("header")
    )
    overwrite_table(unusable_files, f"{output_dir}/unusable_files")
    return readings.select("seq", "file_name", "unique_id", "ts", "y", "y_position")


def load_table(
    raw_df: DataFrame, layout: Layout, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load readings through :func:`ingest` if the table needs parsing, or directly if it is already typed."""
    return (
        ingest(raw_df, layout, output_dir, strict)
        if layout.needs_parsing(raw_df)
        else layout.readings(raw_df)
    )


def load_dataset(
    spark: SparkSession,
    input_dir: str,
    layout: Layout,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Scan a dataset in ``input_dir`` and load its readings with :func:`load_table`."""
    return load_table(
        scan_dataset(spark, input_dir, layout), layout, output_dir, strict
    )


def union_datasets(layouts: Sequence[Layout], tables: Sequence[DataFrame]) -> DataFrame:
    """Union one table per layout, prepending a ``dataset`` column and casting IDs to strings."""

    def add_dataset_column(layout: Layout, df: DataFrame) -> DataFrame:
        columns = (
            "string(unique_id) AS unique_id" if name == "unique_id" else name
            for name in df.columns
        )
        return df.selectExpr(f"'{layout.name}' AS dataset", *columns)

    return reduce(DataFrame.unionByName, map(add_dataset_column, layouts, tables))


def canonical_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    datasets: Sequence[str | Layout] = tuple(LAYOUTS),
    strict: bool = False,
) -> DataFrame:
    """Write all datasets to a single ``readings`` table, with calendar columns and a business-hour flag."""
    layouts, output_dir = resolve_layouts(datasets), resolve_output_folder(
        spark, output_dir, "readings"
    )

    def ingest_dataset(layout: Layout) -> DataFrame:
        readings = ingest(
            scan_dataset(spark, data_dir, layout),
            layout,
            f"{output_dir}/{layout.name}",
            strict,
        )
        return derive(readings, step_minutes=str(layout.step_minutes))

    calendar_columns = to_aliased_columns(
        date=date_of("ts"),
        time_label=format_time_of_day("ts"),
        weekday_name=weekday_name(date_of("ts")),
        business_hour=is_business_hour("ts"),
    )
    with scratch_tables(spark):
        combined_df = union_datasets(
            layouts, map_concurrently(spark, ingest_dataset, layouts)
        )
        return overwrite_table(
            combined_df.select("*", *calendar_columns), f"{output_dir}/readings"
        )


def decode_time_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse text with day-and-slot time codes into typed readings, dropping extra slots from DST transitions."""
    return load_dataset(
        spark,
        data_dir,
        CODED,
        resolve_output_folder(spark, output_dir, "coded"),
        strict,
    )


def decode_epoch_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the plant dataset's string IDs, string values and epoch seconds into typed readings."""
    return load_dataset(
        spark,
        data_dir,
        PLANT,
        resolve_output_folder(spark, output_dir, "plant"),
        strict,
    )


def parse_export_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the grid operator's semicolon-delimited export lines into typed readings."""
    return load_dataset(
        spark,
        data_dir,
        EXPORT,
        resolve_output_folder(spark, output_dir, "export"),
        strict,
    )


def _ingest(
    raw_df: DataFrame,
    layout: Layout,
    output_dir: str,
    fail_on: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Decode a table, write its reports and return the valid rows. Raise on any parse outcome in ``fail_on``."""
    decoded_df = layout.decode(raw_df, extra_columns)
    reports = {}
    if layout.needs_parsing(raw_df):
        decoded_df, counts = _materialize_with_counts(decoded_df)
        if errors := [
            f"{counts[outcome]} {outcome}s" for outcome in fail_on if outcome in counts
        ]:
            raise UnreadableValuesError(f"{layout.table} has {' and '.join(errors)}")
        if UNREADABLE_VALUE in counts:
            log.warning(
                "%s has %d unreadable values; they count as missing",
                layout.table,
                counts[UNREADABLE_VALUE],
            )
        reports["row_counts"] = create_small_dataframe(
            raw_df.sparkSession, counts.items(), "outcome string, row_count bigint"
        )
    reports["quarantine"] = filter_quarantined_rows(decoded_df)
    map_concurrently(
        raw_df.sparkSession,
        lambda name: overwrite_table(reports[name], f"{output_dir}/{name}"),
        list(reports),
    )
    return filter_valid_rows(decoded_df)


def _materialize_with_counts(decoded_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the decoded rows and return them with counts per outcome, collected during the write."""
    outcome_expr = (
        f"coalesce(problem, if(unreadable_value, '{UNREADABLE_VALUE}', '{READ}'))"
    )
    observation = Observation()
    observed_df = derive(decoded_df, outcome=outcome_expr).observe(
        observation,
        *to_aliased_columns(
            **{name: f"count_if(outcome = '{name}')" for name in OUTCOMES}
        ),
    )
    materialized_df = materialize(
        observed_df.drop("outcome", "unreadable_value"), "decoded"
    )
    return materialized_df, {
        name: count for name, count in observation.get.items() if count
    }
