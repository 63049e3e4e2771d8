"""Tests for analytics on small hand-computed cases and inputs large enough to need sketches."""

import statistics
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from meterflow.analytics import (
    alerts,
    charts,
    correlation,
    estimates,
    maps,
    reporting,
    thresholds,
    transport,
)
from tests.builders import (
    START,
    time_at,
    feed,
    line,
    make_reading,
    readings,
    table,
    as_utc,
)
from tests.comparison import assert_rows_equal, to_sorted_rows


def cities(spark, *names: str):
    return table(spark, "cities", [(name, 0.0, 1.0, 0.0, 1.0) for name in names])


@pytest.fixture
def short_feed(spark):
    updates = [(0, "Daule", 2), (0, "Daule", 3), (1, "Samborondon", 6)]
    updates += [(1, "Loja", 9), (2, "Daule", 7)]
    return feed(
        spark, [line(time_at(minute), city, kwh) for minute, city, kwh in updates]
    )


def test_displayed_average_includes_all_revisions(spark, short_feed):
    assert_rows_equal(
        charts.compute_city_averages(short_feed, cities(spark, "Daule", "Quiet")),
        [("Daule", 3, 4.0, 2, 5.0, "4.00 kWh"), ("Quiet", 0, 0.0, 0, 0.0, "0.00 kWh")],
    )


def test_chart_by_position_misaligns_values_and_labels(short_feed):
    has_value = F.isnotnull("samborondon_kwh")
    assert_rows_equal(
        charts.build_chart_by_time(short_feed).filter(has_value),
        [(time_at(1), None, 6.0)],
    )
    assert_rows_equal(
        charts.chart_by_position(short_feed).filter(has_value),
        [(1, str(time_at(0)), 2.0, 6.0)],
    )


def test_alerts_are_strictly_above_the_threshold_in_any_city(short_feed):
    expected_texts = [
        "Alerta: Samborondon - Consumo: 6.00 kWh",
        "Alerta: Loja - Consumo: 9.00 kWh",
        "Alerta: Daule - Consumo: 7.00 kWh",
    ]
    assert_rows_equal(
        alerts.alerts(short_feed).select("alert_text"), zip(expected_texts)
    )


def test_alert_is_retracted_by_first_update_after_last_occurrence(spark):
    revisions_df = feed(spark, [line(time_at(0), "A", kwh) for kwh in (4, 2, 5, 3, 1)])
    assert_rows_equal(
        alerts.find_retracted_alerts(revisions_df),
        [(time_at(0), "A", 2, 1, 5.0, 4, 1.0)],
    )


def test_blackout_requires_three_consecutive_minutes_of_mostly_low_readings(spark):
    mostly_low = [0.0, 0.1, 0.12, 3.78]
    half_low = [0.0, 0.0, 2.0, 2.0]
    kwh_by_minute = {
        -2: mostly_low,
        -1: mostly_low,
        0: mostly_low,
        1: half_low,
        2: mostly_low,
        3: mostly_low,
        5: mostly_low,
    }
    rows = [
        make_reading(time_at(minute), kwh)
        for minute, values in kwh_by_minute.items()
        for kwh in values
    ]
    assert_rows_equal(
        alerts.detect_blackouts(readings(spark, rows)),
        [("Daule", time_at(-2), time_at(1), 3, 12, 1.0)],
    )


def test_late_reading_is_not_a_clock_fault(spark):
    event_time_by_meter = {1: time_at(days=-3), 2: time_at(2), 3: time_at(days=-9_000)}
    rows = [
        make_reading(time, 1.0, meter, received=START)
        for meter, time in event_time_by_meter.items()
    ]
    assert_rows_equal(
        transport.detect_clock_faults(readings(spark, rows)),
        [(2, 1, 1, 0, 120.0, START), (3, 1, 0, 1, None, START)],
    )


def test_marker_sample_is_independent_of_row_order(spark):
    markers_df = feed(spark, [line(time_at(minute), "A", 1) for minute in range(50)])
    sample = to_sorted_rows(maps.sample_markers(markers_df, per_city=10))
    assert len(sample) == 10
    shuffled_df = markers_df.repartition(5).sortWithinPartitions(F.rand(1))
    assert_rows_equal(maps.sample_markers(shuffled_df, per_city=10), sample)


def test_reporting_gap_must_exceed_three_intervals(spark):
    readings_df = readings(
        spark,
        [make_reading(time_at(minute), None) for minute in (0, 180, 390, 390, 400)],
    )
    meters_df = table(spark, "meters", [(1, "A", "home", 1.0, 1.0, 60)])
    assert_rows_equal(
        reporting.find_reporting_gaps(readings_df, meters_df),
        [(1, time_at(180), time_at(390), 210.0, 3)],
    )


def test_completeness_caps_each_meter_at_its_expected_readings(spark):
    meters_df = table(
        spark, "meters", [(meter, None, "home", 1.0, 1.0, 720) for meter in (1, 2)]
    )
    readings_df = readings(
        spark, [make_reading(time_at(minute), 1.0) for minute in range(9)]
    )
    day = date(2025, 3, 3)
    assert_rows_equal(
        reporting.compute_completeness(readings_df, meters_df, day, day),
        [(None, day, 2, 1, 4, 2, 0.5)],
    )


@pytest.mark.parametrize("tail_length", [4, 1_000])
def test_calibration_matches_reference_sigma_clipping(spark, monkeypatch, tail_length):
    monkeypatch.setattr(thresholds, "TAIL_LENGTH", tail_length)
    rng = Random(3)
    kwh_by_city = {
        "stairs": [rng.random() for _ in range(200)]
        + [10.0**power for power in range(1, 8)],
        None: [1.0] * 200 + [9.0] * 6,
        "flat": [2.0] * 5,
    }
    expected = []
    for city, values in kwh_by_city.items():
        inliers, iterations = values, 0
        while (
            max(inliers)
            - (threshold := statistics.fmean(inliers) + 3 * statistics.pstdev(inliers))
            > 1e-6
        ):
            inliers, iterations = [
                value for value in inliers if value - threshold <= 1e-6
            ], iterations + 1
        expected.append(
            (
                city,
                len(values),
                len(inliers),
                statistics.fmean(inliers),
                threshold,
                iterations,
            )
        )

    rows = [
        make_reading(time_at(minute), kwh, city=city)
        for city, values in kwh_by_city.items()
        for minute, kwh in enumerate(values)
    ]
    assert_rows_equal(thresholds.calibrate(readings(spark, rows)), expected)


def test_blockwise_correlations_match_reference(spark, monkeypatch):
    monkeypatch.setattr(correlation, "CITIES_PER_BLOCK", 2)
    monkeypatch.setattr(correlation, "HOURS_PER_BLOCK", 16)
    rng = Random(5)
    series = {
        city: {h: rng.random() for h in rng.sample(range(60), 45)} for city in "ABCDÉ"
    }
    series["flat"] = dict.fromkeys(range(60), 0.3)
    series["high"] = {hour: 1e4 + rng.random() / 10 for hour in range(60)}
    series["apart"] = {hour: rng.random() for hour in range(100, 160)}

    expected = []
    for city_a in series:
        for city_b in series:
            shared_hours = sorted(series[city_a].keys() & series[city_b].keys())
            if city_a < city_b and len(shared_hours) >= 24:
                values = (
                    [series[city][hour] for hour in shared_hours]
                    for city in (city_a, city_b)
                )
                coefficient = (
                    None
                    if "flat" in (city_a, city_b)
                    else statistics.correlation(*values)
                )
                expected.append((city_a, city_b, len(shared_hours), coefficient))

    rows = [
        make_reading(time_at(hours=hour), kwh, city=city)
        for city, kwh_by_hour in series.items()
        for hour, kwh in kwh_by_hour.items()
    ]
    correlations_df = correlation.compute_city_correlations(
        readings(spark, rows), cities(spark, *series)
    )
    assert_rows_equal(correlations_df, expected)


@pytest.fixture
def large_city(spark):
    """Return one hour of readings in which 200,000 meters each report their own ID as kWh."""
    return spark.range(200_000).select(
        F.col("id").alias("meter_id"),
        F.lit(as_utc(START)).alias("event_time"),
        F.col("id").cast("double").alias("consumption_kwh"),
        F.lit("Daule").alias("city"),
    )


def test_active_meter_estimate_is_within_tolerance_and_ignores_duplicates(large_city):
    baseline = estimates.estimate_active_meters(large_city.coalesce(1)).first()
    with_duplicates = estimates.estimate_active_meters(
        large_city.union(large_city).repartition(7)
    ).first()
    assert (
        baseline.approx_meters
        == with_duplicates.approx_meters
        == pytest.approx(200_000, rel=0.05)
    )


def test_approximate_quantiles_of_large_group_are_within_tolerance(large_city):
    row = estimates.estimate_consumption_quantiles(large_city.repartition(7)).first()
    quantiles = [row.p50_kwh, row.p90_kwh, row.p99_kwh]
    assert quantiles == pytest.approx([100_000, 180_000, 198_000], abs=200)
