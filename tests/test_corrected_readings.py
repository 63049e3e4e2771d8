"""Tests for deduplicating resent readings with bounded task sizes. All meters are synthetic."""

import pytest
from pyspark.sql import functions as F

from meterflow.analytics.anomalies import detect_stuck_meters
from meterflow.sources.readings import deduplicate_readings
from tests.builders import time_at, make_hourly_readings, make_reading, readings
from tests.comparison import assert_rows_equal


def test_deduplication_bounds_partition_size_under_meter_and_time_skew(
    spark, monkeypatch
):
    monkeypatch.setattr("meterflow.session.ROWS_PER_TASK", 500)
    monkeypatch.setattr("meterflow.sources.readings.BUSY_METER_READINGS", 250)
    same_meter_rows = [
        make_reading(time_at(minute), 1.0, meter=-1) for minute in range(1_440)
    ]
    same_time_rows = [make_reading(time_at(0), 1.0, meter=-2)] * 3_000
    readings_df = make_hourly_readings(spark, 1_000, 24).unionByName(
        readings(spark, same_meter_rows + same_time_rows)
    )
    partition_sizes = [
        size
        for _, size in deduplicate_readings(readings_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 24_000 + 1_440 + 1
    assert max(partition_sizes) < 1_000


def test_stuck_meter_detection_shuffles_readings_once(spark, shuffled_rows):
    assert (
        shuffled_rows(detect_stuck_meters(make_hourly_readings(spark, 100, 48)))
        < 1.2 * 4_800
    )


@pytest.mark.parametrize("busy_from", [0, 10, 1_000])
def test_stuck_runs_span_hours_and_days_for_high_and_low_volume_meters(
    spark, monkeypatch, busy_from
):
    monkeypatch.setattr("meterflow.sources.readings.BUSY_METER_READINGS", busy_from)
    times = [time_at(20 * step, hours=23) for step in range(14)]
    rows = [make_reading(time, 2.0) for time in times] * 2
    rows += [
        make_reading(times[7], 1.0, received=time_at(days=3)),
        make_reading(times[2], None),
    ]
    rows += [make_reading(time, 0.0, meter=2) for time in times[:6]]
    assert_rows_equal(
        detect_stuck_meters(readings(spark, rows)),
        [
            (1, times[0], times[6], 7, 2.0),
            (1, times[8], times[13], 6, 2.0),
            (2, times[0], times[5], 6, 0.0),
        ],
    )
