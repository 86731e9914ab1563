"""Batch-by-batch tables, the incremental daily table, and the streams with stops and restarts."""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadprint.operators.daily import DaySettings, daily_features
from loadprint.operators.grid import dedup_keep_first
from loadprint.plans import cleaning_sql, daily_sql, grid_sql, ingest_sql
from loadprint.sources import batches
from loadprint.sources.batches import BatchTable, KeyedTable
from loadprint.sources.layouts import EXPORT, HOME, filter_quarantined_rows
from loadprint.sources.scans import scan_dataset
from loadprint.storage import create_small_dataframe
from loadprint.streaming import footprint, jobs
from loadprint.streaming.daily_table import DailyFeatureTable
from tests.support import (
    MONDAY,
    READINGS_SCHEMA,
    assert_same_rows,
    column,
    counting_rows,
    run_sql,
)

SIX_HOURLY = DaySettings(360)


def create_batch_df(spark, *rows):
    """Readings from (seq, meter, slot, value), with four slots a day."""
    timed = [
        (seq, meter, MONDAY + timedelta(hours=6 * slot), y)
        for seq, meter, slot, y in rows
    ]
    return create_small_dataframe(spark, timed, READINGS_SCHEMA)


def collect_outcomes(table):
    return {
        (row.unique_id, row.date.day): row.outcome
        for row in table.read_with_outcomes().collect()
    }


def test_a_repeated_batch_is_skipped_and_a_half_written_one_is_not_read(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path))
    table.append(0, spark.range(2))
    table.append(0, spark.range(50))
    (tmp_path / "000000000001-00-dead").mkdir()
    (tmp_path / "000000000001-00-dead" / "part-0.parquet").write_bytes(b"PAR1")
    assert (table.last_batch(), table.rows().count(), len(table.unused_folders())) == (
        0,
        2,
        1,
    )

    table.append(1, spark.range(2, 3))
    assert column(BatchTable(spark, str(tmp_path)).rows(), "batch", "id") == [0, 0, 1]
    with pytest.raises(ValueError, match="checkpoint reset"):
        table.append(0, spark.range(1))


def test_a_keyed_table_replaces_and_removes_rows_across_merged_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "FOLDERS_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    columns = "key string, value int, removed boolean"
    table.upsert(
        0,
        create_small_dataframe(
            spark, [("a", 1, False), ("b", 1, False), ("c", 1, False)], columns
        ),
    )
    table.upsert(
        1, create_small_dataframe(spark, [("a", 2, False), ("b", None, True)], columns)
    )
    assert sorted(table.read().collect()) == [("a", 2, 1), ("c", 1, 0)]

    table.upsert(
        2, create_small_dataframe(spark, [("b", 3, False), ("c", None, True)], columns)
    )
    assert sorted(table.read().collect()) == [("a", 2, 1), ("b", 3, 2)]

    table.upsert(3, create_small_dataframe(spark, [], columns))
    assert sorted(table.read().collect()) == [("a", 2, 1), ("b", 3, 2)]
    assert (table.rows().count(), len(table.unused_folders())) == (3, 6)


def test_a_late_reading_changes_days_other_than_its_own(spark, tmp_path):
    table = DailyFeatureTable(spark, str(tmp_path), SIX_HOURLY)
    first = {
        "far end": {0: 1, 1: 2, 2: 3, 40: 9},
        "grid grows": {0: 1, 1: 2, 2: 3},
        "next day": {3: 8, 5: 1, 6: 2, 7: 3},
        "loses a value": {0: 1, 1: 2, 2: 3, 3: 4},
        "repeated": {0: 1, 1: 2, 2: 3, 3: 4},
    }
    table.merge(
        create_batch_df(
            spark,
            *[
                (50, meter, *reading)
                for meter in first
                for reading in first[meter].items()
            ],
        )
    )
    late = create_batch_df(
        spark,
        (90, "far end", 20, 50),
        (91, "grid grows", 30, None),
        (1, "next day", 3, 0),
        (2, "loses a value", 0, None),
        (92, "repeated", 1, 99),
    )
    table.merge(late)
    assert collect_outcomes(table) == {
        ("far end", 1): "updated",
        ("grid grows", 1): "inserted",
        ("next day", 2): "updated",
        ("repeated", 1): "kept",
    }

    before = table.read().toArrow()
    table.merge(late)
    assert set(collect_outcomes(table).values()) == {"kept"}
    assert_same_rows(table.read(), before)


def test_merging_in_any_order_equals_a_rebuild_even_after_a_stop(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "FOLDERS_PER_MERGE", 3)
    draw = random.Random(4)
    days = [
        (f"m{meter}", day)
        for meter in range(150)
        for day in range(30)
        if draw.random() < 0.6
    ]
    rows = [
        (seq, meter, 4 * day + draw.randrange(4), draw.choice([None, *range(6)]))
        for seq, (meter, day) in enumerate(draw.choices(days, k=12_000))
    ]
    draw.shuffle(rows)
    table = DailyFeatureTable(spark, str(tmp_path), SIX_HOURLY)
    table.merge(create_batch_df(spark, *rows[900:]))

    def stop(*arguments):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", stop)
        table.merge(create_batch_df(spark, *rows[600:900]))
    for late in (rows[300:600], rows[:300]):
        DailyFeatureTable(spark, str(tmp_path), SIX_HOURLY).merge(
            create_batch_df(spark, *late)
        )

    assert_same_rows(
        table.read(), daily_features(create_batch_df(spark, *rows), SIX_HOURLY)
    )


def test_context_is_found_across_gaps_of_years(spark, tmp_path):
    years = 4 * 365 * 3
    first = [(slot, meter, slot, slot) for meter in "ab" for slot in range(3)]
    first += [(9, "b", 9 * years + slot, 1) for slot in (1, 2, 3)]
    late = [(20, "a", years, 7e4), (21, "b", 9 * years - 1, 5)]
    table = DailyFeatureTable(spark, str(tmp_path), SIX_HOURLY)
    for rows in (first, late):
        table.merge(create_batch_df(spark, *rows))
    assert sorted(column(table.read_with_outcomes(), "outcome")) == [
        "inserted",
        "inserted",
        "updated",
    ]
    assert_same_rows(
        table.read(), daily_features(create_batch_df(spark, *first, *late), SIX_HOURLY)
    )


def create_fleet_readings_df(spark, first_slot, end_slot, meters=100):
    return spark.range(first_slot * meters, end_slot * meters).selectExpr(
        "id AS seq",
        f"concat('m', id % {meters}) AS unique_id",
        f"TIMESTAMP_NTZ '{MONDAY}' + id div {meters} * INTERVAL 6 HOURS AS ts",
        "double(id % 7) AS y",
    )


def test_a_merge_reads_and_shuffles_only_a_small_part_of_the_history(spark, tmp_path):
    table = DailyFeatureTable(spark, str(tmp_path), SIX_HOURLY)
    stored_days = 100 * 1000
    table.merge(create_fleet_readings_df(spark, 0, 4000))
    with counting_rows(spark) as one_reading:
        table.merge(create_batch_df(spark, (-1, "m7", 3900, 50)))
    assert column(
        table.read_with_outcomes().filter("outcome != 'kept'"), "unique_id"
    ) == ["m7"]
    assert (
        0 < one_reading["read"] < 0.02 * stored_days
        and one_reading["shuffled"] < 0.005 * stored_days
    )

    with counting_rows(spark) as daily_upload:
        table.merge(create_fleet_readings_df(spark, 4000, 4004))
    assert table.read().count() == stored_days + 100
    assert (
        daily_upload["read"] < 0.3 * stored_days
        and daily_upload["shuffled"] < 0.2 * stored_days
    )


def test_a_repeated_reading_is_looked_up_in_a_small_part_of_the_history(
    spark, tmp_path
):
    stream = jobs.FirstReadingsStream(spark, str(tmp_path), HOME)
    stream._store(create_fleet_readings_df(spark, 0, 4000), 0)
    with counting_rows(spark) as rows:
        stream._store(create_batch_df(spark, (-1, "m7", 2000, 50)), 1)
    assert stream.read().selectExpr("count(*)", "max(y)").first() == (400_000, 50)
    assert 0 < rows["read"] < 0.02 * 400_000 and rows["shuffled"] < 100


def test_a_large_batch_is_shuffled_once_and_without_the_history(
    spark, tmp_path, nothing_fits_a_broadcast
):
    stream = jobs.FirstReadingsStream(spark, str(tmp_path), HOME)
    stream._store(create_fleet_readings_df(spark, 0, 1000), 0)
    with counting_rows(spark) as rows:
        stream._store(
            create_fleet_readings_df(spark, 1000, 1400).union(
                create_fleet_readings_df(spark, 0, 1)
            ),
            1,
        )
    assert stream._table().rows().count() == stream.read().count() == 140_000
    assert 40_000 < rows["shuffled"] < 2 * 40_000


def test_stored_days_that_hash_like_a_delivered_one_stay_as_they_are(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(footprint, "_BITMAP_WORDS", 1)
    stream = jobs.FirstReadingsStream(spark, str(tmp_path), HOME)
    first = create_fleet_readings_df(spark, 0, 40)
    late = create_batch_df(
        spark,
        *[(-1 - meter, f"m{meter}", 5, None) for meter in range(100)],
        (9999, "m1", 6, 50),
    )
    for batch, rows in enumerate([first, late]):
        stream._store(rows, batch)
    assert_same_rows(stream.read(), dedup_keep_first(first.union(late)))
    assert stream._table().rows().filter("batch = 1").count() == 100


def test_a_day_that_never_had_an_alert_stores_no_row(spark, tmp_path):
    stream = jobs.ConstantDayStream(spark, f"{tmp_path}/output", HOME)
    first = [
        (0, "frozen", 0, 1),
        (1, "thawing", 0, 1),
        (2, "ordinary", 0, 1),
        (3, "ordinary", 1, 2),
    ]
    for number, rows in enumerate(
        [first, [(4, "thawing", 1, 2), (5, "ordinary", 2, 3)], [(6, "thawing", 2, 3)]]
    ):
        create_batch_df(spark, *rows).write.parquet(f"{tmp_path}/landing/{number}")
        stream.start(
            jobs.read_landing_stream(spark, f"{tmp_path}/landing", HOME)
        ).awaitTermination()
    stored = sorted(
        stream._table.rows().select("unique_id", "batch", "removed").collect()
    )
    assert stored == [("frozen", 0, False), ("thawing", 0, False), ("thawing", 1, True)]


def test_new_settings_describe_the_stored_days_anew(spark, tmp_path):
    first, second = (
        [(slot, meter, slot, slot**2) for slot in range(4)] for meter in "ab"
    )
    DailyFeatureTable(spark, str(tmp_path), SIX_HOURLY).merge(
        create_batch_df(spark, *first)
    )
    table = DailyFeatureTable(
        spark, str(tmp_path), DaySettings(360, business_hours=(0, 6))
    )
    table.merge(create_batch_df(spark, *second))
    assert_same_rows(
        table.read(),
        daily_features(create_batch_df(spark, *first, *second), table.settings),
    )


STREAMS = {
    jobs.FirstReadingsStream: (HOME, grid_sql.FIRST_READINGS),
    jobs.QualityStream: (HOME, cleaning_sql.QUALITY_VERDICTS),
    jobs.ConstantDayStream: (HOME, cleaning_sql.CONSTANT_DAYS),
    jobs.DailyFeatureStream: (HOME, daily_sql.DAILY_FEATURES),
    jobs.IngestStream: (
        EXPORT,
        f"SELECT seq, file_name, unique_id, ts, y FROM ({ingest_sql.EXPORT_READINGS}) JOIN export_lines USING (seq)",
    ),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_in_random_order_survives_a_crash_before_its_checkpoint(
    spark, tiny_dir, tmp_path, job
):
    layout, sql = STREAMS[job]
    raw = pq.read_table(f"{tiny_dir}/{layout.table}.parquet")
    order = random.Random(0).sample(range(raw.num_rows), raw.num_rows)
    (tmp_path / "landing").mkdir()
    for number, rows in enumerate([order[:100], order[100:3000], order[3000:]]):
        pq.write_table(
            raw.take(pa.array(rows)), tmp_path / "landing" / f"{number}.parquet"
        )

    class Crashing(job):
        def _store(self, rows, batch):
            super()._store(rows, batch)
            if batch == 1:
                raise InterruptedError("stored, but not checkpointed")

    def run(kind):
        stream = kind(spark, f"{tmp_path}/output", layout)
        stream.start(
            jobs.read_landing_stream(
                spark, f"{tmp_path}/landing", layout, files_per_batch=1
            )
        ).awaitTermination()
        return stream

    with pytest.raises(StreamingQueryException, match="not checkpointed"):
        run(Crashing)
    restarted = run(job)

    assert_same_rows(restarted.read(), run_sql(tiny_dir, sql))
    if job is jobs.IngestStream:
        assert_same_rows(
            restarted.read_quarantine(),
            filter_quarantined_rows(
                layout.decode(scan_dataset(spark, tiny_dir, layout))
            ),
        )
