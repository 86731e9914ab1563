"""The 21 load-shape features of a meter's day: 13 of the whole day and 8 of its peak periods.

All come from one compiled aggregate over the day's slots. Profiles arrive partitioned by meter, so it
needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from loadprint.functions.arrays import differences, double
from loadprint.functions.calendar import (
    BUSINESS_HOURS,
    validate_business_hours,
    slots_per_day,
)
from loadprint.functions.columns import derive, to_aliased_columns
from loadprint.functions.runs import (
    count_set_slots,
    longest_run_length,
    build_slot_mask,
    pack_slots,
    run_lengths,
    find_runs,
    unpack_slot,
)
from loadprint.operators.profiles import daily_profiles
from loadprint.operators.sax import ALPHABET_SIZE, breakpoints, encoded_slots

HISTOGRAM_BINS = 5

DAY_KEY = ("unique_id", "date")
GLOBAL_FEATURES = (
    "load_mean",
    "load_std",
    "load_max",
    "load_min",
    "load_range",
    "frac_above_mean",
    "business_sum",
    "non_business_sum",
    "load_skewness",
    "load_kurtosis",
    "histogram_mode",
    "longest_above_mean_h",
    "longest_increase_h",
)
PEAK_FEATURES = {
    "peak_count": IntegerType(),
    "peak_times_h": ArrayType(DoubleType()),
    "peak_min_gap_h": DoubleType(),
    "peak_durations_h": ArrayType(DoubleType()),
    "longest_peak_time_h": DoubleType(),
    "longest_peak_duration_h": DoubleType(),
    "longest_peak_up_slope": IntegerType(),
    "longest_peak_down_slope": IntegerType(),
}
DAILY_FEATURES = dict.fromkeys(GLOBAL_FEATURES, DoubleType()) | PEAK_FEATURES
SCALAR_FEATURES = tuple(
    name for name, kind in DAILY_FEATURES.items() if not isinstance(kind, ArrayType)
)


@dataclass(frozen=True)
class DaySettings:
    """How days are cut into slots and described. Impossible settings are refused at once.

    Attributes:
        step_minutes: Slot length; it must divide a day.
        business_hours: The slots starting from the first to the second full hour, both included.
        alphabet_size: Number of symbolic levels, 2 to 52. A peak is a run of the top level.
        legacy_peak_gap: Multiply ``peak_min_gap_h`` by the slot length in hours once more, to
            compare with older feature tables that were scaled that way.
    """

    step_minutes: int
    business_hours: tuple[int, int] = BUSINESS_HOURS
    alphabet_size: int = ALPHABET_SIZE
    legacy_peak_gap: bool = False

    def __post_init__(self) -> None:
        slots_per_day(self.step_minutes)
        validate_business_hours(self.business_hours)
        breakpoints(self.alphabet_size)

    @property
    def label(self) -> str:
        """A folder name for these settings, which keeps stored features of different settings apart."""
        opens, closes = self.business_hours
        gap = "-legacy" if self.legacy_peak_gap else ""
        return (
            f"{self.step_minutes}min-{opens}to{closes}h-{self.alphabet_size}levels{gap}"
        )

    @property
    def slot_hours(self) -> float:
        return self.step_minutes / 60

    @property
    def slots(self) -> int:
        return slots_per_day(self.step_minutes)

    @property
    def top_level(self) -> int:
        return self.alphabet_size - 1


def feature_schema(id_type: DataType) -> StructType:
    """The columns of :func:`daily_features` for meter ids of the given type."""
    columns = {"unique_id": id_type, "date": DateType(), **DAILY_FEATURES}
    return StructType([StructField(name, kind) for name, kind in columns.items()])


def daily_features(readings: DataFrame, settings: DaySettings) -> DataFrame:
    """All 21 features for every meter and complete day, from raw readings."""
    return profile_features(daily_profiles(readings, settings.step_minutes), settings)


def profile_features(
    profiles: DataFrame, settings: DaySettings, keys: Sequence[str] = DAY_KEY
) -> DataFrame:
    """All 21 features of each profile, beside the columns ``keys`` that identify it.

    A constant day has neither skewness nor kurtosis. On a day without a peak, the peak count is 0 and
    the other peak features are null.
    """
    days = _with_peak_features(
        _with_global_features(_slot_totals(profiles, settings, keys), settings),
        settings,
    )
    return days.select(*keys, *DAILY_FEATURES)


def global_features(profiles: DataFrame, settings: DaySettings) -> DataFrame:
    """The 13 whole-day features."""
    return profile_features(profiles, settings).drop(*PEAK_FEATURES)


def peak_features(profiles: DataFrame, settings: DaySettings) -> DataFrame:
    """The 8 peak features."""
    return profile_features(profiles, settings).drop(*GLOBAL_FEATURES)


def peak_segments(profiles: DataFrame, settings: DaySettings) -> DataFrame:
    """One row per peak, numbered from 1 within its day, with its slots, centre and length."""
    peaks = _slot_totals(profiles, settings).selectExpr(
        *DAY_KEY, f"posexplode({find_runs('at_top')}) AS (i, peak)"
    )
    return peaks.select(
        *DAY_KEY,
        *to_aliased_columns(
            peak_no="i + 1",
            first_slot="peak.first",
            last_slot="peak.last",
            time_h=_peak_centre_hours("peak", settings),
            duration_h=_peak_duration_hours("peak", settings),
        ),
    )


def day_run_lengths(profiles: DataFrame, settings: DaySettings) -> DataFrame:
    """Each day's runs above its mean and runs of rises, as lengths in slots; ``[0]`` without any."""
    lengths = to_aliased_columns(
        above_mean=run_lengths("above_mean"), increases=run_lengths("rising")
    )
    return _slot_totals(profiles, settings).select(*DAY_KEY, *lengths)


def _slot_totals(
    profiles: DataFrame, settings: DaySettings, keys: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Per day, everything that the features need to know about its slots. Unused totals are pruned."""
    opens, closes = (hour * 60 for hour in settings.business_hours)
    is_business = f"slot * {settings.step_minutes} BETWEEN {opens} AND {closes}"
    # An inner edge belongs to the upper bin, and the highest load to the last.
    edges = (
        f"int(y >= low + {edge} * ((high - low) / {HISTOGRAM_BINS}))"
        for edge in range(1, HISTOGRAM_BINS)
    )
    encoded = encoded_slots(profiles, settings.alphabet_size)
    slots = derive(encoded, bin=" + ".join(edges), previous="get(loads, slot - 1)")
    return slots.groupBy(*keys).agg(
        *to_aliased_columns(
            load_mean="max(mean)",
            load_std="max(std)",
            load_max="max(y)",
            load_min="min(y)",
            business_sum=f"sum(if({is_business}, y, 0D))",
            non_business_sum=f"sum(if({is_business}, 0D, y))",
            load_skewness="avg(z * z * z)",
            load_kurtosis="avg(z * z * z * z) - 3",
            bin_counts=f"array({', '.join(f'count_if(bin = {number})' for number in range(HISTOGRAM_BINS))})",
            above_mean=build_slot_mask("y > mean", settings.slots),
            rising=build_slot_mask("y > previous", settings.slots),
            at_top=build_slot_mask(f"level = {settings.top_level}", settings.slots),
            levels=pack_slots("level", settings.top_level.bit_length(), settings.slots),
        )
    )


def _with_global_features(totals: DataFrame, settings: DaySettings) -> DataFrame:
    fullest_bin = "array_position(bin_counts, array_max(bin_counts))"
    return derive(
        totals,
        load_range="load_max - load_min",
        frac_above_mean=f"{count_set_slots('above_mean')} / {settings.slots}",
        histogram_mode=f"load_min + ({fullest_bin} - 0.5D) * (load_max - load_min) / {HISTOGRAM_BINS}",
        longest_above_mean_h=f"{longest_run_length('above_mean')} * {double(settings.slot_hours)}",
        longest_increase_h=f"{longest_run_length('rising')} * {double(settings.slot_hours)}",
    )


def _with_peak_features(totals: DataFrame, settings: DaySettings) -> DataFrame:
    def below_top(slot: str) -> str:
        return f"({settings.top_level} - {unpack_slot('levels', slot, settings.top_level.bit_length())})"

    peaks = derive(
        derive(totals, peaks=find_runs("at_top")),
        peak_count="coalesce(array_size(peaks), 0)",
        peak_times_h=f"transform(peaks, peak -> {_peak_centre_hours('peak', settings)})",
        peak_durations_h=f"transform(peaks, peak -> {_peak_duration_hours('peak', settings)})",
        longest="""aggregate(
            peaks, peaks[0], (best, peak) -> if(peak.last - peak.first > best.last - best.first, peak, best))""",
    )
    gap_scale = double(settings.slot_hours if settings.legacy_peak_gap else 1)
    return derive(
        peaks,
        peak_min_gap_h=f"array_min({differences('peak_times_h')}) * {gap_scale}",
        longest_peak_time_h=_peak_centre_hours("longest", settings),
        longest_peak_duration_h=_peak_duration_hours("longest", settings),
        longest_peak_up_slope=f"if(longest.first = 0, NULL, {below_top('longest.first - 1')})",
        # A peak that lasts until midnight is taken to fall by one level.
        longest_peak_down_slope=f"-if(longest.last = {settings.slots - 1}, 1, {below_top('longest.last + 1')})",
    )


def _peak_centre_hours(peak: str, settings: DaySettings) -> str:
    return f"({peak}.first + {peak}.last) / 2 * {double(settings.slot_hours)}"


def _peak_duration_hours(peak: str, settings: DaySettings) -> str:
    return f"({peak}.last - {peak}.first + 1) * {double(settings.slot_hours)}"
