"""Test report tie-breaking and boundary conditions against hand-computed results."""

import math
from datetime import date

from pyspark.sql import functions as F

from meterflow.analytics import (
    anomalies,
    charts,
    reporting,
    thresholds,
    transport,
    usage,
)
from meterflow.analytics.sites import Sites
from meterflow.sources.feed import parse_lines
from tests.builders import (
    time_at,
    feed,
    line,
    payload,
    make_reading,
    readings,
    record,
    table,
)
from tests.comparison import assert_rows_equal

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def make_hourly_rows(values, meter: int = 1) -> list[dict]:
    """Build one reading per hour from the start time, skipping hours whose value is None."""
    return [
        make_reading(time_at(hours=h), kwh, meter)
        for h, kwh in enumerate(values)
        if kwh is not None
    ]


def test_latest_update_per_window_preserves_nulls(spark):
    lines = [
        line(time_at(0), "A", 2),
        line(time_at(0), "A", 5),
        line(time_at(1), "A", 7),
        line(time_at(0), "A", 5),
    ]
    lines += [
        line(time_at(0), "A", 1, lat="NaN"),
        line(time_at(0), "A", "NaN"),
        line(time_at(0), "a", 3),
    ]
    assert_rows_equal(
        charts.get_latest_per_window(feed(spark, lines)),
        [
            (time_at(0), "A", 5, 1.0, None, -79.5, 4, 2.0, 1.0, 5.0),
            (time_at(1), "A", 3, 7.0, -1.5, -79.5, 1, 7.0, 7.0, 7.0),
            (time_at(0), "a", 7, 3.0, -1.5, -79.5, 1, 3.0, 3.0, 3.0),
        ],
    )


def test_displayed_average_rounds_half_up(spark):
    lines = [
        line(time_at(0), "A", 3.01),
        line(time_at(1), "A", 3.02),
        line(time_at(0), "B", 3.01499998),
    ]
    cities_df = table(spark, "cities", [(name, 0.0, 1.0, 0.0, 1.0) for name in "AB"])
    averages_df = charts.compute_city_averages(feed(spark, lines), cities_df).select(
        "city", "shown"
    )
    assert_rows_equal(averages_df, [("A", "3.02 kWh"), ("B", "3.01 kWh")])


def test_downsample_keeps_endpoints_and_earliest_extremes_without_duplicates(spark):
    values = {0: 5, 1: 9, 2: 9, 3: 1, 4: 6, 5: 1, 14: 5, 15: 7}
    lines = [
        line(time_at(4), "A", 99),
        *(line(time_at(minute), "A", kwh) for minute, kwh in values.items()),
    ]
    assert_rows_equal(
        charts.downsample(feed(spark, lines)),
        [
            ("A", time_at(m), time_at(m // 15 * 15), float(values[m]))
            for m in (0, 1, 3, 14, 15)
        ],
    )


def test_replayed_line_does_not_change_settling_time(spark):
    arrivals = [(10, 2), (40, 3), (45, 3), (600, 2), (601, 3)]
    rows = [
        (second, time_at(seconds=second), line(time_at(0), "A", kwh))
        for second, kwh in arrivals
    ]
    settling_df = transport.compute_settling_time(
        parse_lines(table(spark, "feed_messages", rows))
    )
    assert_rows_equal(settling_df, [("A", 1, 2.0, 10.0, 40.0, 40.0, 3)])


def test_daily_usage_deduplicates_readings_and_resets_running_total_monthly(spark):
    rows = [
        make_reading(time_at(0), 9.0),
        make_reading(time_at(0), 2.0, received=time_at(5)),
        make_reading(time_at(1), 2.0),
    ]
    rows += [
        make_reading(time_at(2), -1.0),
        make_reading(time_at(2), -3.0),
        make_reading(time_at(3), math.nan),
    ]
    rows += [make_reading(time_at(days=1), 4.0)] * 2 + [
        make_reading(time_at(days=-3), 7.0)
    ]
    assert_rows_equal(
        usage.compute_meter_daily_usage(readings(spark, rows)),
        [
            (1, date(2025, 2, 28), 1, 7.0, 7.0, time_at(days=-3), 7.0),
            (1, MONDAY, 3, 3.0, 2.0, time_at(0), 3.0),
            (1, TUESDAY, 1, 4.0, 4.0, time_at(days=1), 7.0),
        ],
    )


def test_rollup_distinguishes_null_city_from_subtotal(spark):
    rows = [
        make_reading(time_at(0), 1.0, city="A"),
        make_reading(time_at(0), 1.0, city=None),
    ]
    rows += [
        make_reading(time_at(60), 2.0, city="A"),
        make_reading(time_at(0), 6.0, meter=2, city=None),
    ]
    assert_rows_equal(
        usage.roll_up_usage(readings(spark, rows)),
        [
            ("city_hour", "A", MONDAY, 0, 1, 1, 1.0, 1.0),
            ("city_hour", "A", MONDAY, 1, 1, 1, 2.0, 2.0),
            ("city_hour", None, MONDAY, 0, 1, 1, 6.0, 6.0),
            ("city_day", "A", MONDAY, None, 2, 1, 3.0, 1.5),
            ("city_day", None, MONDAY, None, 1, 1, 6.0, 6.0),
            ("city", "A", None, None, 2, 1, 3.0, 1.5),
            ("city", None, None, None, 1, 1, 6.0, 6.0),
            ("day", None, MONDAY, None, 3, 2, 9.0, 3.0),
            ("all", None, None, None, 3, 2, 9.0, 3.0),
        ],
    )


def test_peak_hour_ties_ignore_floating_point_error(spark):
    rows = [
        make_reading(time_at(0), 0.3),
        make_reading(time_at(60), 0.1),
        make_reading(time_at(61), 0.2),
    ]
    rows.append(make_reading(time_at(days=1), 0.0))
    assert_rows_equal(
        usage.compute_daily_peak_load(readings(spark, rows)).drop("city"),
        [
            (MONDAY, 2, 0.6, time_at(0), 0.3, 1 / 12),
            (TUESDAY, 1, 0.0, time_at(days=1), 0.0, None),
        ],
    )


def test_top_meters_break_ties_by_id_and_compute_share_over_all_meters(spark):
    rows = [
        make_reading(time_at(0), 0.3, meter=2),
        make_reading(time_at(0), 0.1, meter=3),
    ]
    rows += [
        make_reading(time_at(1), 0.2, meter=3),
        make_reading(time_at(0), 0.4, meter=9),
        make_reading(time_at(days=1), -1.0),
    ]
    assert_rows_equal(
        usage.top_meters(readings(spark, rows), count=2).drop("city"),
        [
            (MONDAY, 1, 9, 0.4, 0.4),
            (MONDAY, 2, 2, 0.3, 0.3),
            (TUESDAY, 1, 1, -1.0, None),
        ],
    )


def test_load_profile_uses_meter_registry_and_utc_weekend_boundary(spark):
    meters_df = table(
        spark, "meters", [(meter, None, "home", 0.0, 1.0, 60) for meter in (1, 2)]
    )
    rows = [make_reading(time_at(0), 1.0)] * 2 + [
        make_reading(time_at(59), 2.0, 2),
        make_reading(time_at(days=1), 8.0, 2),
    ]
    rows += [
        make_reading(time_at(seconds=-1), 5.0),
        make_reading(time_at(0), 99.0, meter=3),
    ]
    assert_rows_equal(
        usage.compute_load_profile(readings(spark, rows), meters_df),
        [
            (None, "home", False, 0, 4, 2, 3.0, 1.5),
            (None, "home", True, 23, 1, 1, 5.0, 5.0),
        ],
    )


def test_week_over_week_requires_exact_hour_in_previous_day_or_week(spark):
    values = {0: 2.0, 25: 5.0, 144: 0.0, 168: 3.0}
    rows = [
        make_reading(time_at(hours=hour), kwh, city=None)
        for hour, kwh in values.items()
    ]
    unmatched_rows = [
        (None, time_at(hours=hour), values[hour], *[None] * 4) for hour in (0, 25, 144)
    ]
    matched_row = (None, time_at(hours=168), 3.0, 0.0, 2.0, None, 1.5)
    assert_rows_equal(
        usage.compare_week_over_week(readings(spark, rows)),
        [*unmatched_rows, matched_row],
    )


def test_stored_and_live_ids_match_as_exact_strings(spark):
    live_payloads = [
        payload(time_at(5), 3, meter=7),
        payload(time_at(9), 5, meter="7"),
        payload(time_at(5), 2, meter="07"),
    ]
    records_df = table(
        spark,
        "topic_records",
        map(record, [*live_payloads, payload(time_at(5), "2", meter=8)]),
    )
    assert_rows_equal(
        usage.summarise_meter_history(
            readings(spark, [make_reading(time_at(0), 1.0, meter=7)]), records_df
        ),
        [
            ("7", 1, 2, time_at(0), time_at(9), 3.0),
            ("07", 0, 1, time_at(5), time_at(5), 2.0),
        ],
    )


def test_rolling_baseline_requires_12_of_previous_24_clock_hours(spark):
    rows = make_hourly_rows([1.0] * 12 + [None] * 12 + [2.0], meter=1)
    rows += make_hourly_rows([1.0] * 12 + [None] * 13 + [2.0], meter=2)
    rows += make_hourly_rows([1.0] * 12 + [1.0000005], meter=3)
    rows += make_hourly_rows([1.0, 3.0] * 6 + [2.0, 5.1], meter=4) + make_hourly_rows(
        [1.0, 3.0] * 6 + [2.0, 5.0], 5
    )
    assert_rows_equal(
        anomalies.detect_rolling_baseline_spikes(readings(spark, rows)),
        [
            (1, time_at(hours=24), 2.0, 12, 1.0, 1.0),
            (4, time_at(hours=13), 5.1, 13, 2.0, 5.0),
        ],
    )


def test_outliers_must_exceed_six_mads_in_either_direction(spark):
    rows = make_hourly_rows(
        [3.5, 4.0, 9.0, 9.0, 10.0, 10.0, 10.0, 11.0, 11.0, 16.0, 17.0]
    )
    rows += [rows[-1], *make_hourly_rows([2.0, 2.0, 2.0, 99.0], meter=2)]
    assert_rows_equal(
        anomalies.robust_outliers(readings(spark, rows)),
        [(1, time_at(0), 3.5, 10.0, 1.0, -6.5)]
        + [(1, time_at(hours=10), 17.0, 10.0, 1.0, 7.0)] * 2,
    )


def test_level_shift_requires_three_days_per_side_and_breaks_ties_by_earliest_date(
    spark,
):
    levels = {
        1: [1, 1, 1, 1, 5, 5, 5],
        2: [2] * 7,
        3: [1, 9, 9, 9, 9, 9],
        4: [1, 1, 1, 5, 5],
    }
    rows = [
        make_reading(time_at(days=2 * step), float(kwh), meter)
        for meter, values in levels.items()
        for step, kwh in enumerate(values)
    ]
    assert_rows_equal(
        anomalies.detect_level_shifts(readings(spark, rows)),
        [
            (1, 7, date(2025, 3, 11), 1.0, 5.0),
            (2, 7, date(2025, 3, 9), 2.0, 2.0),
            (3, 6, date(2025, 3, 9), 19 / 3, 9.0),
        ],
    )


def test_stuck_meter_runs_ignore_gaps_and_duplicates(spark):
    rows = make_hourly_rows(
        [1.0, 0.0, 0.0, math.nan, 0.0, *[None] * 60, 0.0, 0.0, 0.0, 1.0]
    )
    rows += make_hourly_rows([2.0] * 5, meter=2) * 2
    stuck_df = anomalies.detect_stuck_meters(readings(spark, rows))
    assert_rows_equal(stuck_df, [(1, time_at(hours=1), time_at(hours=67), 6, 0.0)])


def test_episode_spans_midnight_but_ends_on_missing_or_at_threshold_minute(spark):
    rows = [
        make_reading(time_at(minute), kwh)
        for minute, kwh in {-1: 3.0, 0: 3.0, 1: 2.0, 2: 3.0}.items()
    ]
    sweep_df = thresholds.sweep_thresholds(
        readings(spark, [*rows, make_reading(time_at(4), 3.0)]), [1.0, 2.0, 3.0]
    )
    expected = [(1.0, 5, 5, 1.0, 2), (2.0, 5, 4, 0.8, 3), (3.0, 5, 0, 0.0, 0)]
    assert_rows_equal(sweep_df.drop("city"), expected)


def test_interpolates_only_gaps_of_up_to_six_hours(spark):
    rows = make_hourly_rows([0.0, *[None] * 6, 14.0, *[None] * 7, 1.0])
    filled_rows = [
        (1, time_at(hours=hour), 2.0 * hour, 0 < hour < 7) for hour in range(8)
    ]
    series_df = reporting.fill_hourly_gaps(readings(spark, rows))
    assert_rows_equal(series_df, [*filled_rows, (1, time_at(hours=15), 1.0, False)])


def test_offset_gaps_are_detected_per_topic_partition(spark):
    rows = [record(None, offset, time_at(offset)) for offset in (12, 5, 6, 8)]
    rows += [record(None, 7, partition=1), record(None, 10, topic="consumo_loja")]
    gaps_df = transport.offset_gaps(table(spark, "topic_records", rows)).drop("topic")
    assert_rows_equal(
        gaps_df,
        [(0, 7, 7, 1, time_at(6), time_at(8)), (0, 9, 11, 3, time_at(8), time_at(12))],
    )


def test_topic_health_flags_lag_over_one_minute_as_delayed_and_padded_city_as_misrouted(
    spark,
):
    payloads = [
        payload(time_at(0), 1, "DAULE"),
        payload(time_at(0), 1, "Daule "),
        payload(time_at(9), 1, None),
    ]
    rows = [record(payloads[n], appended=time_at(1, seconds=n / 2)) for n in range(3)]
    health_df = transport.compute_topic_health(
        table(spark, "topic_records", [*rows, record(None)])
    )
    assert_rows_equal(
        health_df.drop("topic"),
        [
            (time_at(1), 3, sum(map(len, payloads)), 1, 1, 1, 60.5),
            (time_at(0), 1, 0, 1, 0, 0, None),
        ],
    )


def test_late_readings_are_dropped_by_global_watermark_from_earlier_minutes(spark):
    rows = [
        record(payload(time_at(10), 1), topic="a"),
        record(payload(time_at(0), 1), topic="b"),
    ]
    rows += [
        record(payload(time_at(minute), 1), appended=time_at(1), topic="b")
        for minute in (8, 9, 10)
    ]
    losses_df = transport.evaluate_lateness_tradeoff(
        table(spark, "topic_records", rows), [0, 1, 2]
    )
    expected = [("b", 0, 4, 2, 0.5), ("b", 1, 4, 1, 0.25), ("b", 2, 4, 0, 0.0)]
    assert_rows_equal(
        losses_df,
        expected
        + [("a", allowed_lateness, 1, 0, 0.0) for allowed_lateness in range(3)],
    )


def test_sites_are_clustered_transitively_per_meter(spark):
    # 0.0002 degrees is 22 m, so meter 2's reading would link meter 1's two sites if IDs were ignored.
    rows = [
        make_reading(time_at(step), 1.0 + step, lat=1 + step * 0.0002)
        for step in (0, 1, 2, 4)
    ]
    rows += [
        make_reading(None, None, lat=1.0008),
        make_reading(time_at(0), 9.0, meter=2, lat=1.0006),
    ]
    rows += [
        make_reading(time_at(0), 7.0, lat=0.0, lon=0.0),
        make_reading(time_at(0), 8.0, meter=None, lat=1.0),
    ]
    sites = Sites(readings(spark, rows))
    assert_rows_equal(
        sites.summary(),
        [
            (1, 1, 2, 3, 1.0002, -79.5, 2.0, time_at(0), time_at(2)),
            (1, 2, 2, 2, 1.0008, -79.5, 5.0, time_at(4), time_at(4)),
            (2, 1, 1, 1, 1.0006, -79.5, 9.0, time_at(0), time_at(0)),
        ],
    )
    assert_rows_equal(
        sites.readings().select(F.col("consumption_kwh").cast("int"), "site_no"),
        [(1, 1), (2, 1), (3, 1), (5, 2), (None, 2), (9, 1), (7, None), (8, None)],
    )
