"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used repeatedly or in nested lambdas."""
    return transform(F.array(value), lambda x: body(x))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def array_sum(numbers: Column, kind: str = "bigint") -> Column:
    """Sum an array, returning zero if it is empty."""
    return aggregate(numbers, lit(0).cast(kind), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles at each step, so the cost is O(n log n) rather than the O(n^2) of appending one by one.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return let(values, scan)


def number_array(numbers: Iterable[float], kind: str = "double") -> Column:
    """Build a constant array from one string that Spark constant-folds; much faster than one literal per number."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{kind}>")


def wrap_rows_in_struct(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``extra_cols`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )
