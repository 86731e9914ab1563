"""Calendar arithmetic on timezone-naive (``timestamp_ntz``) columns.

Several built-ins (``date_format``, ``timestampdiff``) first convert a naive timestamp to the session
time zone, which shifts readings inside a daylight-saving gap, and most allocate a date object per row.
These functions use epoch seconds instead, which is timezone-independent and several times faster.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, get, lit, pmod, unix_date

MINUTES_PER_DAY = 1440
BUSINESS_HOURS = (9, 17)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
EPOCH = "1970-01-01"

_EPOCH_WEEKDAY_NAME = "Thursday"
_SECONDS_PER_DAY = 60 * MINUTES_PER_DAY


def slots_per_day(step_minutes: int) -> int:
    """Return the number of slots per day; ``step_minutes`` must divide a day evenly."""
    if (
        not isinstance(step_minutes, int)
        or step_minutes < 1
        or MINUTES_PER_DAY % step_minutes
    ):
        raise ValueError(f"A slot of {step_minutes!r} minutes does not divide a day")
    return MINUTES_PER_DAY // step_minutes


def validate_business_hours(hours: tuple[int, int]) -> None:
    """Raise ``ValueError`` unless ``hours`` is a pair of whole hours from 0 to 23."""
    if len(hours) != 2 or any(hour not in range(24) for hour in hours):
        raise ValueError(
            f"Business hours must be two whole hours from 0 to 23, not {hours!r}"
        )


def timestamp_from_offset(seconds: Column, origin: str = EPOCH) -> Column:
    """Convert an offset in whole seconds from midnight on the date ``origin`` to a timestamp."""
    return lit(origin).cast("timestamp_ntz") + expr("INTERVAL '1' SECOND") * seconds


def date_of(ts: str) -> Column:
    """Extract the date from a timestamp column."""
    return expr(f"date_from_unix_date({_epoch_days(ts)})")


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (
        pmod(
            unix_date(date) + WEEKDAY_NAMES.index(_EPOCH_WEEKDAY_NAME),
            lit(len(WEEKDAY_NAMES)),
        )
        + 1
    )


def weekday_name(date: Column) -> Column:
    """Return the English name of the weekday."""
    return get(lit(list(WEEKDAY_NAMES)), iso_weekday(date) - 1)


def format_time_of_day(ts: str) -> Column:
    """Format the time of day as ``HH:mm:ss``, truncating fractional seconds."""
    zero_padded = f"array({', '.join(repr(f'{number:02d}') for number in range(60))})"
    second = _second_of_day(ts)
    parts = (f"{second} div 3600", f"{second} div 60 % 60", f"{second} % 60")
    return concat_ws(":", *(expr(f"{zero_padded}[{part}]") for part in parts))


def is_business_hour(ts: str, hours: tuple[int, int] = BUSINESS_HOURS) -> Column:
    """Check whether the time of day is between two whole hours (inclusive), regardless of the weekday."""
    validate_business_hours(hours)
    start, end = (hour * 3600 for hour in hours)
    second = _second_of_day(ts)
    return expr(
        f"{second} >= {start} AND ({second} < {end} OR {second} = {end} AND NOT {_has_fractional_seconds(ts)})"
    )


def _has_fractional_seconds(ts: str) -> str:
    return f"(extract(SECOND FROM {ts}) % 1 > 0)"


def _epoch_seconds(ts: str) -> str:
    """Return epoch seconds, rounded down. ``unix_timestamp`` alone truncates towards zero."""
    return f"(unix_timestamp({ts}) - int({ts} < TIMESTAMP_NTZ '{EPOCH}' AND {_has_fractional_seconds(ts)}))"


def _second_of_day(ts: str) -> str:
    return f"pmod({_epoch_seconds(ts)}, {_SECONDS_PER_DAY})"


def _epoch_days(ts: str) -> str:
    return f"int(floor({_epoch_seconds(ts)} / {_SECONDS_PER_DAY}))"
