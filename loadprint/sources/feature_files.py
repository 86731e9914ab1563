"""Lossless reading and writing of daily features as one CSV file per meter.

Each file is stored in a partition directory ``meter=<readable name>-<id hash>-<rows>d``. The hash distinguishes
ids that would collide or be invalid on a file system, and the row count is used to detect truncated files.

These directories are nested under ``group=<task>/bucket=<number>``. Each bucket holds a bounded number of meters
and buckets are read in small batches, so the size of each file listing does not grow with the total meter count.
"""

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    format_string,
    get,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    struct,
    to_csv,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from loadprint.functions.columns import derive, derive_once, to_aliased_columns
from loadprint.session import session_default
from loadprint.sources.mounted_files import write_mounted_files
from loadprint.storage import (
    create_folder,
    glob_paths,
    materialize_parts,
    create_small_dataframe,
)

# Row count at which a bucket is full, which also caps the number of meters per bucket.
BUCKET_ROWS = 8192
BUCKETS_PER_READ = 16

# Commit each task's files as soon as it succeeds, so an interrupted run keeps its completed meters.
TASK_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "maxRecordsPerFile": "0",
}

_MOUNTED = "file:"
# By default, Hadoop stores a checksum next to each local file and rejects files that were edited or truncated.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_LISTING_THRESHOLD_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A record ends at the first unquoted newline, and a cell at the first unquoted comma.
_RECORD_PATTERN = r'\G((?:[^"\n]++|"[^"]*+")*+)\n'
_CELL_PATTERN = r'\G((?:[^",]++|"[^"]*+")*+),'
# Matches a feature file path, capturing the meter id hash and the expected row count.
_FEATURE_FILE_PATTERN = r"/meter=[^/]*-([0-9a-f]{24})-([0-9]+)d/part-[^/]*\.csv\z"
_KEY_COLUMNS = ("unique_id", "date")


class CorruptFileError(ValueError):
    """Raised when a feature file is corrupt and no valid file exists for the same meter."""


def write_feature_files(features_df: DataFrame, folder: str) -> None:
    """Write one CSV file per meter, with a header and sorted by date, to a new ``folder``.

    Input that is already partitioned by meter, such as freshly computed features, is not shuffled again.
    """
    meter_window = "PARTITION BY unique_id ORDER BY date"
    numbered_df = derive(
        features_df,
        all_days=f"count(*) OVER ({meter_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        earlier_days=f"row_number() OVER ({meter_window}) - 1",
    ).sortWithinPartitions(*_KEY_COLUMNS)
    # The lower 33 bits of monotonically_increasing_id() are the row's index within its partition.
    bucketed_df = derive(
        numbered_df,
        bucket=f"(monotonically_increasing_id() % {1 << 33} - earlier_days) div {BUCKET_ROWS}",
    )
    meter_label_sql = """concat_ws(
        '-',
        left(regexp_replace(string(unique_id), '[^A-Za-z0-9]+', '_'), 40),
        left(sha2(string(unique_id), 256), 24),
        concat(all_days, 'd'))"""
    csv_columns = to_aliased_columns(
        **{field.name: _serialize_cell_sql(field) for field in features_df.schema}
    )

    root = create_folder(features_df.sparkSession, folder)
    if root.startswith(_MOUNTED):
        first_row_folder_sql = f"if(earlier_days = 0, concat('bucket=', bucket, '/meter=', {meter_label_sql}), NULL)"
        lines_df = bucketed_df.select(
            *to_aliased_columns(
                folder=first_row_folder_sql,
                line=to_csv(struct(*csv_columns), _CSV_OPTIONS),
            )
        )
        write_mounted_files(
            lines_df, root.removeprefix(_MOUNTED), ",".join(features_df.columns)
        )
    else:
        labelled_df = bucketed_df.select(
            *csv_columns,
            *to_aliased_columns(
                group="spark_partition_id()", bucket="bucket", meter=meter_label_sql
            ),
        )
        sorted_df = labelled_df.sortWithinPartitions("group", "bucket", "meter", "date")
        writer = sorted_df.write.options(
            header=True, **_CSV_OPTIONS, **_NO_CHECKSUM_OPTIONS, **TASK_COMMIT_OPTIONS
        )
        writer.partitionBy("group", "bucket", "meter").csv(root, mode="append")


def read_feature_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str | None = None,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the feature files under ``folder`` into a materialized DataFrame, cast to ``schema``.

    Reads the files written by :func:`write_feature_files`, or those whose names match ``pattern`` if given.
    Columns are resolved by name from each file's header, and missing columns are null. ``row_index`` holds
    the row's position within its file and ``path`` holds the source file path.

    A file is corrupt if it is truncated, lacks a key column, or has a row whose cell count differs from the
    header's. Corrupt files contribute no rows. Unless ``skip_damaged`` is set, a corrupt file raises
    :class:`CorruptFileError`, except when the same meter also has a valid file, e.g. after a resumed run.
    """

    def read_buckets(buckets: tuple[str, ...]) -> DataFrame:
        # Without coalescing, Spark creates one task, and therefore one Parquet file, per few dozen meters.
        parsed_df = _parse_files(spark, list(buckets), schema, pattern).coalesce(
            spark.sparkContext.defaultParallelism
        )
        if skip_damaged:
            return parsed_df
        # Spark skips empty files. Add a marker row per listed file to detect files that produced no other rows.
        input_files_df = create_small_dataframe(
            spark, zip(parsed_df.inputFiles()), "path string"
        )
        return parsed_df.unionByName(
            input_files_df.filter(_build_path_filter(pattern)), allowMissingColumns=True
        )

    rows = materialize_parts(
        spark,
        read_buckets,
        batched(_list_buckets(spark, folder), BUCKETS_PER_READ),
        "files",
    )
    if not skip_damaged:
        _raise_on_corrupt_files(rows)
    return rows.filter("row_index IS NOT NULL").drop("damage")


def _raise_on_corrupt_files(rows: DataFrame) -> None:
    first_rows_df = rows.filter("zeroifnull(row_index) = 0").withColumn(
        "path", regexp_replace("path", ":/+", ":/")
    )
    file_status_df = first_rows_df.groupBy("path").agg(
        *to_aliased_columns(damage="if(count(*) = 1, 'is empty', max(damage))")
    )
    meter_key = coalesce(
        nullif(regexp_extract("path", _FEATURE_FILE_PATTERN, 1), lit("")), "path"
    )
    meter_status_df = file_status_df.groupBy(meter_key).agg(
        *to_aliased_columns(
            whole="bool_or(damage IS NULL)", complaint="max(path || ' ' || damage)"
        )
    )
    if corrupt_meter := meter_status_df.filter("NOT whole").first():
        raise CorruptFileError(corrupt_meter.complaint)


def _build_path_filter(pattern: str | None) -> Column:
    return lit(True) if pattern else col("path").rlike(_FEATURE_FILE_PATTERN)


def _list_buckets(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the bucket paths under a store, run or group. A folder without buckets is treated as a single bucket."""
    is_bucket = folder.rpartition("/")[2].startswith("bucket=")
    partition_paths = (
        [] if is_bucket else glob_paths(spark, f"{folder}/{{run_no,group,bucket}}=*")
    )
    for partition_path in partition_paths:
        yield from _list_buckets(spark, partition_path)
    if not partition_paths:
        yield folder


def _parse_files(
    spark: SparkSession, folders: list[str], schema: StructType, pattern: str | None
) -> DataFrame:
    """Return the rows of all valid files, plus one row per corrupt file with the reason in ``damage``.

    Spark's CSV reader matches columns by position and provides no row index. Each file has only one row per
    calendar day, so it is read as a single string instead, giving name-based matching and row indexes without a shuffle.
    """
    reader = spark.read.options(
        pathGlobFilter=pattern or "part-*.csv",
        recursiveFileLookup=True,
        **_NO_CHECKSUM_OPTIONS,
    )
    # By default, Spark runs one listing job per bucket and one task per meter folder.
    with (
        session_default(spark, _LISTING_THRESHOLD_SETTING, 1),
        session_default(
            spark, _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        ),
    ):
        # The text reader is slower to open files, but is needed for external files, which may be compressed.
        raw_df = (
            reader.text(folders, wholetext=True)
            if pattern
            else reader.load(folders, "binaryFile")
        )
    text = ltrim(
        col("value" if pattern else "content").cast("string"),
        lit("\N{BYTE ORDER MARK}"),
    )
    files_df = raw_df.select(
        text.alias("text"), col("_metadata.file_path").alias("path")
    ).filter(_build_path_filter(pattern))

    records_df = derive_once(files_df, records=_split_records(col("text")))
    lines_df = derive_once(
        records_df,
        lines=transform(
            F.filter("records", lambda record: ~record.isin("", "\r")), _parse_cells
        ),
    )
    column_indexes_sql = ", ".join(
        f"int(array_position(get(lines, 0), '{name}')) - 1" for name in schema.names
    )
    exploded_df = derive_once(
        lines_df, places=f"array({column_indexes_sql})", damage=_detect_corruption()
    ).selectExpr(
        "path",
        "damage",
        "places",
        "posexplode_outer(if(damage IS NULL, slice(lines, 2, size(lines)), NULL)) AS (row_index, cells)",
    )
    return exploded_df.selectExpr(
        *(
            f"{_cast_cell_sql(f'get(cells, places[{index}])', field)} AS `{field.name}`"
            for index, field in enumerate(schema)
        ),
        "bigint(row_index) AS row_index",
        "path",
        "damage",
    )


def _detect_corruption() -> Column:
    """Return the reason a file is corrupt, or null if valid, based on its ``text``, ``records`` and parsed ``lines``."""
    header = get("lines", 0)
    row_count = size("lines") - 1
    parsed_length = length(array_join("records", "")) + size("records")
    expected_row_count = regexp_extract("path", _FEATURE_FILE_PATTERN, 2).try_cast(
        "int"
    )
    has_ragged_rows = exists("lines", lambda cells: size(cells) != size(header))
    return (
        when(
            header.isNull() | (parsed_length < length("text")),
            "ends within a row or an open quote",
        )
        .when(
            row_count != expected_row_count,
            format_string("has %d rows instead of %d", row_count, expected_row_count),
        )
        .when(
            size(array_except(lit(list(_KEY_COLUMNS)), header)) > 0,
            f"has no header with {' and '.join(_KEY_COLUMNS)}",
        )
        .when(has_ragged_rows, "has a row that does not fit its header")
    )


def _split_records(text: Column) -> Column:
    """Split a file into records, including blank ones. Without quotes, a plain split suffices and is much cheaper than regex matching."""
    is_plain = text.endswith("\n") & ~text.contains('"')
    return when(is_plain, split(text, "\n")).otherwise(
        regexp_extract_all(text, lit(_RECORD_PATTERN))
    )


def _parse_cells(record: Column) -> Column:
    """Parse a CSV record into an array of unquoted cells."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    line = when(record.endswith("\r"), rtrim(record, lit("\r"))).otherwise(record)
    unquoted_cells = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN)), unquote
    )
    return when(record.contains('"'), unquoted_cells).otherwise(split(line, ","))


def _serialize_cell_sql(field: StructField) -> str:
    """Return SQL that serializes a column for CSV. Arrays become strings like ``[6.0 16.5]``."""
    column = f"`{field.name}`"
    return (
        f"'[' || array_join({column}, ' ') || ']'"
        if isinstance(field.dataType, ArrayType)
        else column
    )


def _cast_cell_sql(cell: str, field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return cell
    value = f"nullif({cell}, '')"
    if isinstance(field.dataType, ArrayType):
        # Prefer a single-character separator: anything longer is recompiled as a regex for every cell.
        separator = f"if(contains({cell}, ',') OR contains({cell}, '  '), '[ ,]+', ' ')"
        value = f"split(btrim({value}, '[ ]'), {separator})"
    return f"cast({value} AS {field.dataType.simpleString()})"
