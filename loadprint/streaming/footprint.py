"""Data skipping helpers for reading only the stored history that a batch affects.

Incremental tables give every row two clustering columns: the ``period`` of its date and the hash ``bucket`` of its
meter. Rows are sorted by these columns and written in small Parquet pages, so filtering on them skips
unrelated files, row groups and pages. The filter has at most one range per bucket, regardless of batch size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, floor, unix_date

from loadprint.functions.columns import derive, to_aliased_columns
from loadprint.operators.skew import broadcast_if_small

ADDRESS_COLUMNS = ("period", "bucket")
PERIOD_DAYS = 32
NUM_BUCKETS = 1024
# Period bounds that cover every possible date.
FIRST_PERIOD, LAST_PERIOD = -(1 << 30), 1 << 30
# Number of 64-bit words in the bitmap of a batch's key hashes.
_BITMAP_WORDS = 1 << 19


def with_period_and_bucket(rows: DataFrame, date: Column) -> DataFrame:
    """Add the ``period`` of ``date`` and the hash ``bucket`` of the meter."""
    period = floor(unix_date(date) / PERIOD_DAYS).cast("int")
    return derive(
        rows, period=period, bucket=f"int(pmod(xxhash64(unique_id), {NUM_BUCKETS}))"
    )


def prune_by_bucket_and_period(
    stored_df: DataFrame,
    lookup_df: DataFrame,
    first: str = "period",
    last: str = "period",
) -> DataFrame:
    """Filter ``stored_df`` to the buckets in ``lookup_df`` and, per bucket, periods ``min(first)`` to ``max(last)``."""
    period_ranges = (
        lookup_df.groupBy("bucket")
        .agg(*to_aliased_columns(low=f"min({first})", high=f"max({last})"))
        .collect()
    )
    buckets_by_range: dict[tuple[int, int], list[str]] = {}
    for bucket, low, high in period_ranges:
        buckets_by_range.setdefault((low, high), []).append(str(bucket))
    predicates = (
        f"period BETWEEN {low} AND {high} AND bucket IN ({', '.join(buckets)})"
        for (low, high), buckets in buckets_by_range.items()
    )
    return stored_df.filter(" OR ".join(predicates) or "false")


def lookup_rows(
    stored_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose ``join_keys`` are in ``lookup_df``, a materialized table with period and bucket."""
    return prune_by_bucket_and_period(stored_df, lookup_df).join(
        broadcast_if_small(lookup_df.select(*join_keys)), list(join_keys), "left_semi"
    )


def prefilter_by_keys(
    stored_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of :func:`lookup_rows` plus any hash collisions, without shuffling ``stored_df``.

    The keys are broadcast as a bitmap of bounded size, so more keys only raise the false positive rate.
    """
    key_hash = f"xxhash64({', '.join(join_keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = lookup_df.groupBy(*to_aliased_columns(_word=word_index)).agg(
        *to_aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    bit_is_set = expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0")
    return prune_by_bucket_and_period(stored_df, lookup_df).join(
        broadcast(bitmap), bit_is_set, "left_semi"
    )
