"""Utilities for tables and folders on the file system shared by all executors."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadprint.session import run_concurrently

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_PARTS = 4
# Thread-local Spark property, inherited by the jobs that the thread submits concurrently.
_SCRATCH_PROPERTY = "loadprint.scratch.folder"

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured on the cluster for intermediate data.

    If none is configured, fall back to Hadoop's temporary directory on the session's default file system,
    provided that every executor can access that file system.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not folder:
        fs, hadoop_path = _resolve_hadoop_path(
            spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        )
        if fs.getScheme() == "file" and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
            )
        folder = fs.makeQualified(hadoop_path).toString()
    return folder.rstrip("/")


def generate_folder_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/loadprint/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared folder."""
    folder = output_dir or generate_folder_path(spark, label)
    log.info("Writing to %s", folder)
    return folder


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder, which must be absent or empty, and return its fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(f"{path} is not empty")
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as model parameters. Arrow avoids a Python job."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new temporary table in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate sizes
    for later joins. The table is deleted when the enclosing :func:`scratch_tables` block exits, or
    otherwise when the application ends. ``rows_per_file`` keeps files with very wide rows small enough
    to read in one batch.
    """
    spark = df.sparkSession
    return _write_and_read_back(
        df, _create_temp_folder(spark, label, _get_scratch_folder(spark)), rows_per_file
    )


def materialize_parts(
    spark: SparkSession,
    build_part: Callable[..., DataFrame],
    parts: Iterable,
    label: str,
) -> DataFrame:
    """Apply ``build_part`` to one or more ``parts``, a few at a time, and store the union like :func:`materialize`.

    The next part starts as soon as any part is written, so it is planned while the others keep the cluster busy.
    No new parts start after a failure.
    """
    path = _create_temp_folder(spark, label, _get_scratch_folder(spark))
    pending, lock, failed, schema = (
        iter(parts),
        threading.Lock(),
        threading.Event(),
        None,
    )

    def get_next_part():
        with lock:
            return None if failed.is_set() else next(pending, None)

    def write_parts() -> None:
        nonlocal schema
        try:
            while (part := get_next_part()) is not None:
                df = build_part(part)
                df.write.parquet(f"{path}/{uuid.uuid4().hex}")
                schema = df.schema
        except Exception:
            failed.set()
            raise

    run_concurrently(spark, *[write_parts] * MAX_CONCURRENT_PARTS)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


@contextmanager
def scratch_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables created by :func:`materialize` inside the block when it exits.

    Yields a function like :func:`materialize` for results that must outlive the block.
    """
    outer_folder = _get_scratch_folder(spark)
    inner_folder = generate_folder_path(spark, "scratch")
    spark.sparkContext.setLocalProperty(_SCRATCH_PROPERTY, inner_folder)
    try:
        yield lambda df, label: _write_and_read_back(
            df, _create_temp_folder(spark, label, outer_folder)
        )
    finally:
        spark.sparkContext.setLocalProperty(_SCRATCH_PROPERTY, outer_folder)
        fs, hadoop_path = _resolve_hadoop_path(spark, inner_folder)
        fs.delete(hadoop_path, True)


def fits_size_limit(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether the files backing a materialized table total at most ``limit_bytes``."""
    spark = df.sparkSession
    parse_uri = spark._jvm.java.net.URI
    folders = {uri.rpartition("/")[0] for uri in df.inputFiles()}
    resolved_paths = (
        _resolve_hadoop_path(spark, parse_uri(folder)) for folder in folders
    )
    return (
        sum(fs.getContentSummary(path).getLength() for fs, path in resolved_paths)
        <= limit_bytes
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def _get_scratch_folder(spark: SparkSession) -> str | None:
    return spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)


def _create_temp_folder(
    spark: SparkSession, label: str, scratch_folder: str | None
) -> str:
    """Return a new temporary folder path, deleted with ``scratch_folder`` if given, otherwise on application exit."""
    if scratch_folder:
        return f"{scratch_folder}/{label}-{uuid.uuid4().hex}"
    path = create_folder(spark, generate_folder_path(spark, label))
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def _write_and_read_back(df: DataFrame, path: str, rows_per_file: int = 0) -> DataFrame:
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
