"""Tests that jobs return the same rows when shuffle output is dropped between stages, simulating executor loss."""

import threading
from contextlib import contextmanager

import pytest

from loadprint.operators.series import series_scale
from loadprint.plans import cleaning, cleaning_sql, daily, daily_sql, series_sql
from loadprint.sources.layouts import HOME
from loadprint.sources.scans import read_readings
from tests.support import assert_same_rows, run_sql


@contextmanager
def losing_shuffle_output(spark):
    """Unregister each new shuffle's map output once, as soon as it completes. Yield the affected shuffle IDs."""
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = jvm_sc.env().mapOutputTracker()
    first_shuffle_id = jvm_sc.newShuffleId()
    lost_shuffle_ids = set()
    stop_event = threading.Event()

    def drop_completed_shuffles():
        while not stop_event.wait(0.005):
            for shuffle_id in (
                set(
                    range(
                        first_shuffle_id,
                        max(lost_shuffle_ids, default=first_shuffle_id) + 8,
                    )
                )
                - lost_shuffle_ids
            ):
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    lost_shuffle_ids.add(shuffle_id)

    thread = threading.Thread(target=drop_completed_shuffles)
    thread.start()
    try:
        yield lost_shuffle_ids
    finally:
        stop_event.set()
        thread.join()


def scale_in_small_blocks(spark, data_dir):
    return series_scale(read_readings(spark, data_dir, HOME), block_size=500)


JOBS = {
    daily.daily_features_job_coded: daily_sql.CODED_FEATURE_TABLE,
    cleaning.clean_readings_job: cleaning_sql.CLEAN_READINGS,
    scale_in_small_blocks: series_sql.SERIES_SCALE,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_lost_shuffle_output_is_recomputed(spark, tiny_dir, job):
    with losing_shuffle_output(spark) as lost_shuffle_ids:
        actual = job(spark, tiny_dir).toArrow()
    assert lost_shuffle_ids
    assert_same_rows(actual, run_sql(tiny_dir, JOBS[job]))
