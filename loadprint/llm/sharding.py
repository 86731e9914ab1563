"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions.

A row's shard depends only on its key and the number of shards; there is no hash ring or lookup table to
maintain. When a shard is added to n existing shards, one row in n + 1 moves, and only to the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from loadprint.llm.expressions import wrap_rows_in_struct, let, make_struct
from loadprint.operators.skew import with_positions

# The multiplier of the algorithm's linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(num_shards) times. Even with 2^31 shards, fewer than one key in 10^34 exceeds this limit.
_MAX_JUMPS = 100
_LOW_32_BITS_MASK = (1 << 32) - 1


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard index for a 64-bit key."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError("The number of shards must be a positive 32-bit integer")

    def jump(state: Column, _: Column) -> Column:
        def build_next_state(lcg_state: Column) -> Column:
            jump_factor = lit(float(1 << 31)) / (shiftrightunsigned(lcg_state, 33) + 1)
            return make_struct(
                draw=lcg_state,
                shard=state["target"],
                target=floor((state["target"] + 1) * jump_factor),
            )

        return when(
            state["target"] < num_shards,
            let(_next_lcg_state(state["draw"]), build_next_state),
        ).otherwise(state)

    zero = lit(0).cast("bigint")
    initial_state = make_struct(draw=key.cast("bigint"), shard=zero, target=zero)
    return aggregate(
        sequence(lit(1), lit(min(num_shards, _MAX_JUMPS))), initial_state, jump
    )["shard"].cast("int")


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard index for a key column.

    Keys are hashed as strings, so widening their type does not change the assignment. Null is a valid key.
    """
    return jump_hash(_stable_hash(key), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Slots number a shard's rows consecutively from 0, in a pseudorandom order determined by the keys. No task
    holds an entire shard. Rows with equal or null keys share a shard and get adjacent slots, with ties broken
    by row contents. Text has no other effect on the assignment, and an empty input gives an empty result.
    """
    keyed_df = wrap_rows_in_struct(
        df,
        shard=shard_for_key(key, num_shards),
        draw=_stable_hash(key),
        tie=xxhash64(struct("*").cast("string")),
    )
    data_columns = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return with_positions(keyed_df, ["shard"], ["draw", "tie"]).select(
        *data_columns, "shard", col("position").alias("slot")
    )


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows reassigned when ``num_shards`` increases to ``new_num_shards``. All move to new shards."""
    if new_num_shards < num_shards:
        raise ValueError("Shards can only be appended")
    return df.filter(shard_for_key(key, new_num_shards) >= num_shards)


def write_shards(
    df: DataFrame, folder: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the result of :func:`assign_shards` to a new ``folder``, partitioned by shard and sorted by slot."""
    assign_shards(df, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)


def _stable_hash(key: str) -> Column:
    return xxhash64(col(key).cast("string"))


def _next_lcg_state(state: Column) -> Column:
    """Compute ``state * LCG_MULTIPLIER + 1`` modulo 2^64, in 32-bit halves because Spark raises on overflow."""
    # As a negative value, the multiplier's low half has a magnitude below 2^31, so every product fits in 63 bits.
    multiplier_low = (LCG_MULTIPLIER & _LOW_32_BITS_MASK) - (1 << 32)
    multiplier_high = (LCG_MULTIPLIER >> 32) + 1
    low = state.bitwiseAND(_LOW_32_BITS_MASK)
    high = shiftrightunsigned(state, 32)
    new_low = low * multiplier_low + 1
    new_high = shiftright(new_low, 32) + high * multiplier_low + low * multiplier_high
    return shiftleft(new_high, 32).bitwiseOR(new_low.bitwiseAND(_LOW_32_BITS_MASK))
