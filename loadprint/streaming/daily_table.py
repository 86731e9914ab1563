"""A daily feature table that is updated incrementally with late and duplicate readings.

Alongside the features, every batch is stored as daily slot arrays. Merging them is order-independent (the
lowest ``seq`` is kept per slot), so the table always equals a full rebuild from all readings received so far.
A merge reads only the recent days of the meters in the batch, then prunes in three more steps: to the days
around those in the batch, to the days whose inputs differ, and to the days whose profile actually changed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadprint.functions.arrays import let
from loadprint.functions.columns import derive, to_aliased_columns
from loadprint.operators.daily import (
    DAILY_FEATURES,
    DAY_KEY,
    DaySettings,
    profile_features,
)
from loadprint.operators.grid import (
    METER_DAY_WINDOW,
    day_date,
    build_daily_slot_arrays,
    with_interpolation,
    with_neighbours,
)
from loadprint.operators.profiles import IS_COMPLETE
from loadprint.operators.skew import broadcast_if_small
from loadprint.sources.batches import BatchTable, KeyedTable
from loadprint.storage import materialize, scratch_tables
from loadprint.streaming.footprint import (
    ADDRESS_COLUMNS,
    FIRST_PERIOD,
    LAST_PERIOD,
    lookup_rows,
    with_period_and_bucket,
    prune_by_bucket_and_period,
)

# A day counts as updated only if one of its loads changed by more than this.
LOAD_TOLERANCE = 1e-9

_SLOT_DAY_KEY = ["unique_id", "midnight"]
_DAYS_PER_PAGE = 128
# A reading can affect the nearest day with a value on either side, whose profile in turn depends on the
# next such day. A batch's context is therefore bounded by this many untouched days guaranteed to have a value.
_CONTEXT_BOUNDARY_DAYS = 2
# Per slot, the lowest seq and its load across a day's partial records; all null if there are no records.
_FIRST_ARRIVALS_SQL = """aggregate(
    slice(day.parts, 2, size(day.parts)),
    coalesce(
        get(day.parts, 0),
        named_struct('seqs', array_repeat(NULL, day.slots), 'loads', array_repeat(NULL, day.slots))),
    (kept, part) -> named_struct(
        'seqs', zip_with(kept.seqs, part.seqs, (a, b) -> least(a, b)),
        'loads', transform(
            kept.seqs, (seq, i) -> if(seq IS NULL OR part.seqs[i] < seq, part.loads[i], kept.loads[i]))))"""


class DailyFeatureTable:
    """Daily features for all batches merged into ``folder``. Supports one writer at a time.

    If any setting other than the slot length changes, the next merge recomputes the features of all stored days.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: DaySettings) -> None:
        self.settings = settings
        self._deliveries = _SlotDayBatchStore(
            spark, f"{folder}/slot_days", settings.step_minutes
        )
        self._features = KeyedTable(
            spark, f"{folder}/features/{settings.label}", DAY_KEY
        )

    def merge(self, readings: DataFrame, batch_id: int | None = None) -> None:
        """Insert, update or delete the days affected by a batch of readings.

        Replaying the latest ``batch_id`` is a no-op. If an earlier merge was interrupted after
        storing its readings, this call also completes it.
        """
        if batch_id is None:
            batch_id = self._deliveries.last_batch() + 1
        self._deliveries.add(batch_id, readings)

        history = self._deliveries.rows()
        last_merged_batch = self._features.last_batch()
        if last_merged_batch < 0:
            days = _with_profile(with_neighbours(_merged(history)))
            self._publish(
                batch_id, derive(days, new="profile", old="cast(NULL AS array<double>)")
            )
        elif last_merged_batch < batch_id:
            with scratch_tables(history.sparkSession):
                day_keys = materialize(
                    _select_touched_days_with_context(
                        _get_updated_meter_day_states(history, last_merged_batch)
                    ),
                    "days",
                )
                self._publish(
                    batch_id,
                    _get_affected_profiles(
                        lookup_rows(history, day_keys, _SLOT_DAY_KEY), last_merged_batch
                    ),
                )
        self._deliveries.compact()

    def read(self) -> DataFrame:
        """Return the current features per meter and day."""
        return self.read_with_outcomes().drop("outcome")

    def read_with_outcomes(self) -> DataFrame:
        """Return the current features and whether the latest merge ``inserted``, ``updated`` or ``kept`` each day."""
        outcome_sql = (
            f"if(batch = {self._features.last_batch()}, outcome, 'kept') AS outcome"
        )
        return self._features.read().selectExpr(*DAY_KEY, *DAILY_FEATURES, outcome_sql)

    def _publish(self, batch_id: int, days: DataFrame) -> None:
        """Upsert features for days whose ``old`` and ``new`` profiles differ; a null profile means incomplete."""
        exceeds_tolerance = (
            f"array_max(zip_with(old, new, (a, b) -> abs(a - b))) > {LOAD_TOLERANCE}"
        )
        changed_days = days.filter("NOT old <=> new").select(
            "unique_id",
            day_date(self.settings.step_minutes),
            *to_aliased_columns(
                loads="coalesce(new, old)",
                outcome=f"CASE WHEN old IS NULL THEN 'inserted' WHEN {exceeds_tolerance} THEN 'updated' ELSE 'kept' END",
                removed="new IS NULL",
            ),
        )
        self._features.upsert(
            batch_id,
            profile_features(
                changed_days, self.settings, [*DAY_KEY, "outcome", "removed"]
            ),
        )


class _SlotDayBatchStore(BatchTable):
    """Stores daily slot arrays per batch. Compaction merges each day's partial records so they do not accumulate."""

    def __init__(self, spark: SparkSession, folder: str, step_minutes: int) -> None:
        super().__init__(
            spark,
            f"{folder}/{step_minutes}min",
            [*ADDRESS_COLUMNS, *_SLOT_DAY_KEY],
            _DAYS_PER_PAGE,
        )
        self._step_minutes = step_minutes

    def add(self, batch_id: int, readings: DataFrame) -> None:
        self.append(
            batch_id,
            self._annotated(build_daily_slot_arrays(readings, self._step_minutes)),
        )

    def _combine(self, partial_days: DataFrame) -> DataFrame:
        return self._annotated(_merged(partial_days))

    def _annotated(self, days: DataFrame) -> DataFrame:
        """Add the period, the bucket, and the counts of slots with a reading and with a non-null load."""
        days_with_counts = derive(
            days,
            read_slots="size(array_compact(seqs))",
            valued_slots="size(array_compact(loads))",
        )
        return with_period_and_bucket(days_with_counts, day_date(self._step_minutes))


def _get_updated_meter_day_states(
    history: DataFrame, last_merged_batch: int
) -> DataFrame:
    """Return day states for meters updated after ``last_merged_batch``, with enough lookback to bound their context.

    For most meters, the period before their first touched day is enough. For the rest, the full
    history is scanned, so gaps of any length are handled.
    """
    meters = history.filter(f"batch > {last_merged_batch}").groupBy(
        "unique_id", "bucket"
    )
    meters = materialize(
        meters.agg(
            *to_aliased_columns(since="min(period) - 1", first_touched="min(midnight)")
        ),
        "meters",
    )

    def read_day_states(
        selected_meters: DataFrame, first_period: str, last_period: str
    ) -> DataFrame:
        partial_days = prune_by_bucket_and_period(
            history, selected_meters, first_period, last_period
        ).join(broadcast_if_small(selected_meters), ["unique_id", "bucket"])
        return _compute_day_states(
            partial_days.filter(f"period BETWEEN {first_period} AND {last_period}"),
            last_merged_batch,
        )

    recent_states = materialize(
        read_day_states(meters, "since", str(LAST_PERIOD)), "recent-days"
    )
    boundary_counts = recent_states.groupBy(*meters.columns).agg(
        *to_aliased_columns(days="sum(if(midnight < first_touched, closes, 0))")
    )
    unbounded_meters = materialize(
        boundary_counts.filter(f"days < {_CONTEXT_BOUNDARY_DAYS}").drop("days"),
        "unclosed-meters",
    )
    return recent_states.union(
        read_day_states(unbounded_meters, str(FIRST_PERIOD), "since - 1")
    )


def _compute_day_states(partial_days: DataFrame, last_merged_batch: int) -> DataFrame:
    """Flag the days ``touched`` after ``last_merged_batch``, without reading any array column.

    ``closes`` is 1 for context boundary days: untouched days that are guaranteed to have a value.
    """
    days = partial_days.groupBy(
        *_SLOT_DAY_KEY, *ADDRESS_COLUMNS, "since", "first_touched"
    ).agg(
        *to_aliased_columns(
            touched=f"max(batch) > {last_merged_batch}",
            valued="max(valued_slots) > sum(read_slots - valued_slots)",
        )
    )
    return derive(days, closes="int(valued AND NOT touched)")


def _select_touched_days_with_context(day_states: DataFrame) -> DataFrame:
    """Return the key, period and bucket of the touched days and of the context days they require."""
    running_counts = derive(day_states, passed=f"sum(closes) OVER ({METER_DAY_WINDOW})")
    distances = derive(
        running_counts,
        after=f"passed - closes - lag(if(touched, passed, NULL)) IGNORE NULLS OVER ({METER_DAY_WINDOW})",
        before=f"lead(if(touched, passed, NULL)) IGNORE NULLS OVER ({METER_DAY_WINDOW}) - passed",
    )
    return distances.filter(
        f"touched OR least(after, before) < {_CONTEXT_BOUNDARY_DAYS}"
    ).select(*_SLOT_DAY_KEY, *ADDRESS_COLUMNS)


def _get_affected_profiles(
    partial_days: DataFrame, last_merged_batch: int
) -> DataFrame:
    """Return the ``old`` and ``new`` profiles of each day whose loads, neighbouring values or grid end changed."""

    def build_inputs_sql(version: str) -> str:
        day_end = f"midnight + size({version}.loads) - 1"
        return f"({version}.loads, {version}.before, {version}.after, least({version}.grid_end, {day_end}))"

    days = _build_day_versions(
        partial_days, old=f"batch <= {last_merged_batch}", new="true"
    )
    days_with_neighbours = _apply_to_version(
        _apply_to_version(days, "old", with_neighbours), "new", with_neighbours
    )
    affected_days = days_with_neighbours.filter(
        f"NOT {build_inputs_sql('old')} <=> {build_inputs_sql('new')}"
    )
    profiles = _apply_to_version(
        _apply_to_version(affected_days, "old", _with_profile), "new", _with_profile
    )
    return profiles.selectExpr(
        *_SLOT_DAY_KEY, "old.profile AS old", "new.profile AS new"
    )


def _merged(partial_days: DataFrame) -> DataFrame:
    return _build_day_versions(partial_days, day="true").select(*_SLOT_DAY_KEY, "day.*")


def _build_day_versions(partial_days: DataFrame, **conditions: str) -> DataFrame:
    """Group by meter and date, building one struct column per condition from the matching partial records."""

    def build_version_sql(condition: str) -> str:
        filter_clause = f"FILTER (WHERE {condition})"
        aggregates_sql = f"""struct(
            collect_list(struct(seqs, loads)) {filter_clause} AS parts, max(size(loads)) AS slots, max(batch) AS batch,
            min(first_slot) {filter_clause} AS first_slot, max(last_slot) {filter_clause} AS last_slot)"""
        merged_day_sql = (
            "struct(won.loads, won.seqs, day.first_slot, day.last_slot, day.batch)"
        )
        return let(
            "day", aggregates_sql, let("won", _FIRST_ARRIVALS_SQL, merged_day_sql)
        )

    grouped_days = partial_days.repartition("unique_id").groupBy(*_SLOT_DAY_KEY)
    return grouped_days.agg(
        *to_aliased_columns(
            **{
                name: build_version_sql(condition)
                for name, condition in conditions.items()
            }
        )
    )


def _apply_to_version(
    days: DataFrame, version: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Flatten the struct column ``version``, apply ``transform``, and rebuild the struct with any added columns."""
    other_columns = days.drop(version).columns
    result = transform(days.select(*other_columns, f"{version}.*").drop("seqs"))
    return result.selectExpr(
        *other_columns,
        f"struct({', '.join(result.drop(*other_columns).columns)}) AS {version}",
    )


def _with_profile(days_with_neighbours: DataFrame) -> DataFrame:
    return derive(
        with_interpolation(days_with_neighbours),
        profile=f"if({IS_COMPLETE}, filled, NULL)",
    )
