"""Tests for joins, row numbers and medians on skewed data, where one hot key holds most of the rows."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from loadprint.operators import medians
from loadprint.operators.skew import (
    fits_broadcast,
    skew_aware_lookup_join,
    with_positions,
)
from loadprint.storage import fits_size_limit, materialize, create_small_dataframe
from tests.support import assert_same_rows, collect_by_key, get_physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(30_000).selectExpr(
        "id AS seq", "if(id % 3 = 0, id % 50, 7) AS key", "hash(id) % 5 AS tick"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return materialize(
        spark.range(5, 40).selectExpr("id AS key", "id * id AS square"), "test"
    )


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_small_lookup_is_broadcast(rows, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_aware_lookup_join(rows, lookup, ["key"], ["seq"])
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    joined_df = skew_aware_lookup_join(
        rows, lookup, ["key"], ["seq"], how, rows_per_task=300
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, rows.join(lookup, ["key"], how))


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_salted_join_distributes_hot_key_across_partitions(spark, rows, lookup):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        assert largest_partition_fraction(rows.join(lookup, "key")) > 0.66
        assert (
            largest_partition_fraction(
                skew_aware_lookup_join(
                    rows, lookup, ["key"], ["seq"], "inner", rows_per_task=300
                )
            )
            < 0.25
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_positions_match_zero_based_row_numbers(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        indexed_df = with_positions(rows, ["key"], ["tick", "seq"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    row_number = (
        F.row_number()
        .over(Window.partitionBy("key").orderBy("tick", "seq"))
        .cast("bigint")
    )
    assert_same_rows(indexed_df, rows.withColumn("position", row_number - 1))
    assert largest_partition_fraction(indexed_df) < 0.34


def make_median_cases():
    rng = np.random.default_rng(0)
    return {
        "odd": rng.normal(size=20_001),
        "even": rng.exponential(size=40_000) ** 9,
        "sorted": np.arange(30_000.0),
        "all equal": np.full(5000, 0.1),
        "two halves": np.repeat([1.0, 4.0], 5000),
        "tie below the middle": np.r_[np.zeros(5000), rng.random(5000)],
        "tie above the middle": np.r_[-rng.random(5000), np.zeros(5000)],
        "few values": rng.integers(0, 4, 9000).astype(float),
        "huge": np.array([1.5e308, 1.7e308] * 40),
        "just over the limit": rng.normal(size=51),
        "single": np.array([3.0]),
    }


@pytest.mark.parametrize("sort_limit", [medians.SORT_LIMIT, 1000, 50])
def test_medians_are_exact_regardless_of_sort_limit(spark, sort_limit):
    cases = make_median_cases()
    pairs = [
        (name, value) for name, values in cases.items() for value in [*values, None]
    ] + [("only nulls", None)]
    df = create_small_dataframe(
        spark,
        [(seq, *pair) for seq, pair in enumerate(pairs)],
        "seq bigint, name string, y double",
    )
    actual = collect_by_key(
        medians.exact_medians(
            df.repartition(5), ["name"], "y", ["seq"], sort_limit=sort_limit
        ),
        "name",
    )
    assert {name: row["median"] for name, row in actual.items()} == {
        name: 2 * np.median(values / 2) for name, values in cases.items()
    }


def test_large_group_median_avoids_full_sort(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        medians,
        "_select_medians",
        lambda values_df, keys: captured_dfs.append(values_df),
    )
    df = spark.range(400_000).selectExpr(
        "id AS seq", "0 AS key", "double(hash(id)) AS y"
    )
    medians.exact_medians(df, ["key"], "y", ["seq"], sort_limit=4000)
    assert 0 < captured_dfs[0].filter("value > low AND value < high").count() <= 4000


def test_highly_compressed_lookup_with_millions_of_keys_is_not_broadcast(spark):
    ids_df = spark.range(3_000_000, numPartitions=2)
    keys_df = ids_df.selectExpr(
        "concat('M-', lpad(id div 500, 9, '0')) AS meter", "id % 500 AS day"
    )
    lookup_df = materialize(keys_df, "test")
    assert fits_size_limit(lookup_df, 4 << 20) and not fits_broadcast(lookup_df)
    assert fits_broadcast(materialize(keys_df.limit(1000), "test"))

    input_df = spark.sql(
        "VALUES ('M-000000007', 3L), ('M-000000007', 500L), ('other', 3L) AS rows(meter, day)"
    )
    joined_df = skew_aware_lookup_join(
        input_df, lookup_df, ["meter", "day"], ["day"], "left_semi"
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert [tuple(row) for row in joined_df.collect()] == [("M-000000007", 3)]
