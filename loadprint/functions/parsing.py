"""Parse source fields into ids, timestamps and values. Malformed input becomes null.

Spark's built-in casts are too lenient for meter data: they accept ``1d``, ``0x1p3``, ``Infinity`` and a
bare year. Each parser therefore validates the format with a regex before casting. Fields may be padded
with plain spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, left, length, trim, when

from loadprint.functions.calendar import timestamp_from_offset, slots_per_day

# The largest epoch second that fits a 64-bit nanosecond timestamp; epoch milliseconds are far above it.
MAX_EPOCH_SECONDS = 9_223_372_036
# Eighteen digits always fit in a bigint.
MAX_ID_DIGITS = 18
# A time code is day * 100 + slot. Day 0 is the origin, and slot 1 starts at midnight.
TIME_CODE_ORIGIN = "2007-01-01"
TIME_CODE_BASE = 100
TIME_CODE_DIGITS = 8

_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{1,6}}\z"
)
_PLAIN_TIMESTAMP_PATTERN = rf"\A *{_DATE_PATTERN}(?:[T ][0-9]{{2}}:[0-9]{{2}}(?::[0-9]{{2}}(?:\.[0-9]{{1,9}})?)?)? *\z"


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number such as ``5``, ``-.5`` or ``1E-3``."""
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_digits(text: Column, max_digits: int = MAX_ID_DIGITS) -> Column:
    """Parse an unsigned integer of at most ``max_digits`` ASCII digits."""
    return when(
        text.rlike(rf"\A *+[0-9]{{1,{max_digits}}}+ *+\z"), text.try_cast("bigint")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timezone-naive timestamp such as ``2024-01-31 23:45``; seconds and fractions are optional."""
    return when(text.rlike(_PLAIN_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_suffixed_timestamp(text: Column) -> Column:
    """Parse a timestamp such as ``2024-01-31T23:45:00.000Z``. The time zone suffix is stripped, not applied."""
    trimmed = trim(text)
    without_suffix = left(trimmed, length(trimmed) - 1)
    return when(
        without_suffix.rlike(_ISO_TIMESTAMP_PATTERN),
        without_suffix.try_cast("timestamp_ntz"),
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timezone-naive timestamp; null for negative or millisecond-scale values."""
    return timestamp_from_offset(when(seconds.between(0, MAX_EPOCH_SECONDS), seconds))


def decode_time_code(
    code: Column, step_minutes: int, origin: str = TIME_CODE_ORIGIN
) -> Column:
    """Convert a numeric time code to its slot's start timestamp. Slot 0 is the previous day's last slot."""
    day = floor(code / TIME_CODE_BASE)
    slot = code % TIME_CODE_BASE
    return timestamp_from_offset(
        (day * slots_per_day(step_minutes) + slot - 1) * (step_minutes * 60), origin
    )


def is_overflow_slot(code: Column, step_minutes: int) -> Column:
    """Check whether a time code's slot is past the end of its day, as happens when daylight saving ends."""
    return code % TIME_CODE_BASE > slots_per_day(step_minutes)
