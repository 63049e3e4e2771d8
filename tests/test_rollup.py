"""Test the consumption rollup's shuffle volume and counts. All meters and cities are synthetic."""

import pytest

from meterflow.analytics.usage import roll_up_usage
from tests.builders import START, time_at, make_hourly_readings, make_reading, readings
from tests.comparison import assert_rows_equal


def test_rollup_levels_do_not_multiply_shuffled_rows(spark, shuffled_rows):
    assert (
        shuffled_rows(roll_up_usage(make_hourly_readings(spark, 200, 48))) < 1.3 * 9_600
    )


@pytest.mark.parametrize("busy_from", [0, 2, 1_000])
def test_rollup_counts_distinct_meters_at_every_level(spark, monkeypatch, busy_from):
    monkeypatch.setattr("meterflow.sources.readings.BUSY_METER_READINGS", busy_from)
    rows = [
        make_reading(time_at(0), 1.0),
        make_reading(time_at(30), 2.0),
        make_reading(time_at(60), 3.0),
    ]
    rows += [
        make_reading(time_at(90), 9.0),
        make_reading(time_at(90), 4.0, city=None, received=time_at(95)),
    ]
    rows += [make_reading(time_at(0), 6.0, meter=2)]
    day = START.date()
    assert_rows_equal(
        roll_up_usage(readings(spark, rows)),
        [
            ("city_hour", "Daule", day, 0, 3, 2, 9.0, 3.0),
            ("city_hour", "Daule", day, 1, 1, 1, 3.0, 3.0),
            ("city_hour", None, day, 1, 1, 1, 4.0, 4.0),
            ("city_day", "Daule", day, None, 4, 2, 12.0, 3.0),
            ("city_day", None, day, None, 1, 1, 4.0, 4.0),
            ("city", "Daule", None, None, 4, 2, 12.0, 3.0),
            ("city", None, None, None, 1, 1, 4.0, 4.0),
            ("day", None, day, None, 5, 2, 16.0, 3.2),
            ("all", None, None, None, 5, 2, 16.0, 3.2),
        ],
    )
