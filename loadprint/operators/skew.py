"""Joins and row numbering for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    map_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from loadprint.storage import fits_size_limit, materialize

BROADCAST_BYTES = 64 << 20
# Per-row overhead of the broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 96
ROWS_PER_TASK = 1_000_000
# Maximum number of hot keys to salt, largest first. Any key beyond this limit has at most 1/100,000 of the rows.
SALTED_KEYS = 100_000


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table's decoded size is within the broadcast limit.

    File size alone is unreliable: millions of regularly patterned keys can compress to very few bytes.
    """
    if not fits_size_limit(table, BROADCAST_BYTES):
        return False
    row_bytes = sum(
        (_estimate_decoded_bytes(table[f.name], f.dataType) for f in table.schema),
        lit(_ROW_OVERHEAD_BYTES),
    )
    # Limit the scan: at this row count, the overhead alone exceeds the broadcast limit.
    limited_df = table.coalesce(1).limit(BROADCAST_BYTES // _ROW_OVERHEAD_BYTES + 1)
    return (limited_df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough. Use when join keys cannot be skewed."""
    return broadcast(table) if fits_broadcast(table) else table


def skew_aware_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    rows_per_task: int = ROWS_PER_TASK,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table that has at most one row per join key.

    The lookup table is broadcast if it fits. Otherwise both sides are shuffled, and hot keys are salted
    with a hash of ``salt_columns`` to distribute their rows across tasks. Hashing keeps the salt
    deterministic across task retries. ``how`` must be inner, left, left_semi or left_anti.

    ``sizes`` gives the ``row_count`` per key and must cover all hot keys. If omitted, it is computed
    with an extra pass over ``rows``.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), join_keys, how)

    if sizes is None:
        sizes = rows.groupBy(*join_keys).agg(count("*").alias("row_count"))
    salt_counts = sizes.select(
        *join_keys, ceil(col("row_count") / rows_per_task).alias("_salts")
    )
    hot_keys = broadcast(
        materialize(
            salt_counts.filter("_salts > 1").orderBy(desc("_salts")).limit(SALTED_KEYS),
            "heavy",
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted_rows = rows.join(hot_keys, join_keys, "left").withColumn(
        "_salt", pmod(xxhash64(*salt_columns), num_salts)
    )
    replicated_lookup = lookup.join(hot_keys, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, for work that is expensive relative to its data size.

    The explicit partition count stops adaptive query execution from coalescing small partitions into a
    few long-running tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_positions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, the zero-based row number within each key, sorted by ``order``.

    Unlike ``row_number``, this does not require all rows of a key in one task. Rows are range-partitioned,
    sorted and numbered locally; the window only processes one count per key and partition.
    """
    sort_columns = [*keys, *order]
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    numbered_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        ),
        "sorted",
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        numbered_df.groupBy(*keys, "_range")
        .agg(count("*").alias("rows"), F.min("_row").alias("first_row"))
        .select(
            *keys,
            "_range",
            (zeroifnull(F.sum("rows").over(preceding_window)) - col("first_row")).alias(
                "_shift"
            ),
        )
    )
    joined_df = numbered_df.join(
        broadcast_if_small(materialize(offsets, "shifts")), [*keys, "_range"]
    )
    return joined_df.select(
        *df.columns, (col("_row") + col("_shift")).alias("position")
    )


def _estimate_decoded_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in Spark's row format: an eight-byte slot plus any variable-length data."""
    slot_bytes = lit(8).cast("bigint")
    match kind:
        case StringType() | BinaryType():
            return slot_bytes + zeroifnull(octet_length(value))
        case StructType():
            return sum(
                (
                    _estimate_decoded_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                slot_bytes,
            )
        case ArrayType():
            array_bytes = aggregate(
                value,
                slot_bytes,
                lambda acc, item: acc + _estimate_decoded_bytes(item, kind.elementType),
            )
            return slot_bytes + zeroifnull(array_bytes)
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            return _estimate_decoded_bytes(map_entries(value), ArrayType(entry_type))
    return slot_bytes
