"""Tests that series kernels receive bounded batches regardless of partition size."""

import weakref

import pytest
from pyspark.sql.functions import count, struct

from loadprint.functions.vectors import batch_udf
from loadprint.operators.series import FAMILIES, series_features, spectrum
from loadprint.operators.series.statistics import Family, Statistic
from loadprint.plans.series import write_series_features
from tests.support import MONDAY, assert_same_rows, column

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 1 << 20


@pytest.fixture
def one_task(spark):
    """Return a session with no explicit batch size and one shuffle partition, so one task processes all series."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


def create_hourly_readings_df(spark, num_meters, num_hours):
    return spark.range(num_meters * num_hours).selectExpr(
        "id AS seq",
        f"concat('m', id % {num_meters}) AS unique_id",
        f"TIMESTAMP_NTZ '{MONDAY}' + id div {num_meters} * INTERVAL 1 HOUR AS ts",
        "double(pmod(xxhash64(id), 1000)) AS y",
    )


def batch_bytes() -> Family:
    """Build a feature family that reports, per series, the byte size of the largest Arrow batch holding its values."""

    def measure_batch_bytes(ys):
        return [ys.nbytes] * len(ys)

    batch_stat = Statistic(
        "batch",
        struct(batch_udf(measure_batch_bytes, "bigint")("ys").alias("bytes")),
        maxima=("bytes",),
    )
    return Family([batch_stat], {"batch_bytes": "batch.bytes"})


def test_series_job_limits_arrow_batch_size(one_task, tmp_path):
    readings = create_hourly_readings_df(one_task, 400, 1000)
    families = [*FAMILIES, batch_bytes()]
    features_df = write_series_features(
        readings, 24, f"{tmp_path}/features", str(tmp_path), families=families
    )
    assert max(column(features_df, "batch_bytes")) < 1.1 * MEGABYTE
    lengths_df = readings.groupBy("unique_id").agg(count("*").alias("series_length"))
    assert_same_rows(features_df.select(*lengths_df.columns), lengths_df)


def test_long_series_use_one_block_per_arrow_batch(one_task):
    (row,) = series_features(
        create_hourly_readings_df(one_task, 1, 900_000), 48, ["length", batch_bytes()]
    ).collect()
    assert row.series_length == 900_000 and row.batch_bytes < 2.2 * MEGABYTE


def test_batch_size_does_not_grow_with_meter_count(one_task):
    input_dfs = (
        create_hourly_readings_df(one_task, num_meters, 800)
        for num_meters in (200, 2000)
    )
    small_run, large_run = (
        column(series_features(df, 24, [batch_bytes()]), "batch_bytes")
        for df in input_dfs
    )
    assert (len(small_run), len(large_run), max(large_run)) == (
        200,
        2000,
        max(small_run),
    )


def test_configured_batch_size_is_respected_and_does_not_affect_volatility_features(
    one_task,
):
    readings = create_hourly_readings_df(one_task, 400, 1000)
    families = ["heterogeneity", batch_bytes()]
    default_table = series_features(readings, 24, families).toArrow()
    one_task.conf.set(BATCH_BYTES_CONFIG_KEY, 64 * MEGABYTE)
    override_table = series_features(readings, 24, families).toArrow()
    assert (
        max(default_table["batch_bytes"].to_pylist())
        < 1.1 * MEGABYTE
        < min(override_table["batch_bytes"].to_pylist())
    )
    assert_same_rows(
        default_table.drop_columns("batch_bytes"),
        override_table.drop_columns("batch_bytes"),
    )


@pytest.mark.parametrize("step", ["_transform_columns", "_convolve_rows"])
def test_long_series_spectrum_releases_tiles_between_strips(
    one_task, monkeypatch, step
):
    kernel, tile_refs = getattr(spectrum, step), []

    class Tiles(list):
        """A list subclass that supports weak references."""

    def kernel_spy(*args):
        if any(ref() is not None for ref in tile_refs):
            raise MemoryError("The tiles of an earlier strip are still held")
        tiles = Tiles(kernel(*args))
        tile_refs.append(weakref.ref(tiles))
        return tiles

    monkeypatch.setattr(spectrum, step, kernel_spy)
    readings = create_hourly_readings_df(one_task, 2, 5000)
    multi_block_df = series_features(readings, 24, ["entropy"], block_size=480)
    assert_same_rows(multi_block_df, series_features(readings, 24, ["entropy"]))


def test_strip_spanning_multiple_batches_preserves_all_tiles(one_task):
    readings = create_hourly_readings_df(one_task, 1, 300_000)
    single_block_df = series_features(readings, 24, ["entropy"], block_size=300_000)
    assert_same_rows(series_features(readings, 24, ["entropy"]), single_block_df)
