"""Readers for raw files. A missing ``seq`` column is derived by ordering on file path, then row position."""

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, first

from loadprint.functions.columns import derive, to_aliased_columns
from loadprint.operators.skew import skew_aware_lookup_join, with_positions
from loadprint.sources.layouts import DelimitedLayout, Layout
from loadprint.storage import glob_paths, materialize

# Number of low bits of a derived seq that hold the row index. The high bits hold the file or split rank.
_ROW_BITS = 36


def scan_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files, folders or glob patterns into one DataFrame, adding ``seq`` if it is missing."""
    df = spark.read.parquet(*paths)
    if "seq" in map(str.lower, df.columns):
        return df
    file_name_columns = [] if "file_name" in df.columns else ["_metadata.file_name"]
    with_metadata = df.selectExpr(
        "*",
        *file_name_columns,
        "_metadata.file_path AS _path",
        "_metadata.row_index AS _row",
    )
    files = materialize(
        _with_start_offsets(
            with_metadata.groupBy("_path").agg(
                *to_aliased_columns(row_count="count(*)")
            ),
            "_path",
        ),
        "files",
    )
    with_offsets = skew_aware_lookup_join(
        with_metadata,
        files.drop("row_count"),
        ["_path"],
        ["_row"],
        "inner",
        sizes=files,
    )
    return with_offsets.selectExpr("_start + _row AS seq", "*").drop(
        "_path", "_row", "_start"
    )


def scan_lines(
    spark: SparkSession,
    *paths: str,
    read_header: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read UTF-8 text files as rows of ``seq``, ``file_name`` and ``raw_line``.

    If ``read_header`` is given, it parses each file's first line into a ``header`` column on that file's rows.
    A first pass records the starting row id of each split, so the lines can be numbered without shuffling them.
    """
    split_keys = ["_path", "_split"]
    lines = spark.read.text(list(paths)).selectExpr(
        "_metadata.file_name",
        "value AS raw_line",
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _row",
    )
    splits = lines.groupBy(*split_keys).agg(
        *to_aliased_columns(
            row_count="count(*)",
            first_row="min(_row)",
            opening="min_by(raw_line, _row)",
        )
    )
    header_columns = ["header"] if read_header else []
    if read_header:
        first_line = first("opening").over(
            Window.partitionBy("_path").orderBy("_split")
        )
        splits = derive(
            derive(splits, first_line=first_line), header=read_header(col("first_line"))
        )
    splits = materialize(
        _with_start_offsets(
            splits.select(*split_keys, "row_count", "first_row", *header_columns),
            *split_keys,
        ),
        "splits",
    )

    seq_sql = """if(
        _row - first_row BETWEEN 0 AND row_count - 1,
        _start + _row - first_row,
        raise_error(_path || ' changed, or was split differently, between two reads'))"""
    with_offsets = skew_aware_lookup_join(
        lines, splits, split_keys, ["_row"], sizes=splits
    )
    return with_offsets.selectExpr(
        f"{seq_sql} AS seq", "file_name", "raw_line", *header_columns
    )


def read_file_headers(lines: DataFrame, layout: DelimitedLayout) -> DataFrame:
    """Materialize each file's ``row_count`` and ``header``, parsing the header from the line with the lowest seq."""
    files = lines.groupBy("file_name").agg(
        *to_aliased_columns(row_count="count(*)", opening="min_by(raw_line, seq)")
    )
    return materialize(
        derive(files, header=layout.read_header(col("opening"))).drop("opening"),
        "headers",
    )


def scan_dataset(spark: SparkSession, input_dir: str, layout: Layout) -> DataFrame:
    """Read a raw dataset from the layout's ``files``, falling back to ``<table>.parquet`` or ``<table>*.csv``.

    Relative paths are resolved against ``input_dir``. Each text file is parsed using its own header.
    """
    path = f"{input_dir}/{layout.table}.parquet"
    if layout.files:
        path = (
            layout.files
            if ":/" in layout.files
            else posixpath.join(input_dir, layout.files)
        )
    elif isinstance(layout, DelimitedLayout) and not glob_paths(spark, path):
        path = f"{input_dir}/{layout.table}*.csv"
    if isinstance(layout, DelimitedLayout) and not path.endswith(".parquet"):
        return scan_lines(spark, path, read_header=layout.read_header)
    return scan_parquet(spark, path)


def read_readings(spark: SparkSession, input_dir: str, layout: Layout) -> DataFrame:
    """Validate a dataset's schema and return its valid rows as readings."""
    return layout.readings(scan_dataset(spark, input_dir, layout))


def _with_start_offsets(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``_start``, the seq of the first row of each file or split."""
    numbered = with_positions(derive(df, listing="'all'"), ["listing"], order_by)
    return numbered.select(
        *df.columns, *to_aliased_columns(_start=f"shiftleft(position, {_ROW_BITS})")
    )
