"""Deterministic hash-based sampling, reproducible across task retries and reruns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def uniform_draw(key: str, seed: int = 0) -> Column:
    """Return a uniform value in [0, 1) derived from a hash of the ``key`` column."""
    return shiftrightunsigned(xxhash64(key, lit(seed)), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``max_rows`` from approximately ``total_rows`` rows, for model fitting.

    Rows are filtered within each partition first, so the data gathered for the final limit does not grow
    with the number of partitions.
    """
    random_value = uniform_draw(key, seed)
    return (
        df.filter(random_value * total_rows < max_rows)
        .orderBy(random_value)
        .limit(max_rows)
    )
