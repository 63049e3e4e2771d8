"""Approximate aggregates from bounded-size sketches that merge without shuffling raw readings."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.defaults import ALERT_KWH
from meterflow.functions.times import HOUR, period_start, utc_date
from meterflow.operators.joins import join_on
from meterflow.operators.ranking import top_n_per_group
from meterflow.sources.readings import filter_valid_with_meter_id, filter_valid_readings

# A theta sketch keeps the 2**13 smallest hashes: exact up to 8,192 meters, about 1.1% error beyond.
# It depends only on the set of IDs, so duplicates and row order do not affect the estimate.
SKETCH_BITS = 13

# The quantile rank error is at most 1 / QUANTILE_ACCURACY of a group's row count.
QUANTILE_ACCURACY = 5_000


def build_meter_sketch() -> Column:
    return F.theta_sketch_agg("meter_id", SKETCH_BITS)


def merge_sketches(sketch_col: str) -> Column:
    return F.theta_union_agg(sketch_col, SKETCH_BITS)


def estimate_active_meters(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct meters reporting per city and hour."""
    return (
        readings.dropna(subset=["meter_id", "event_time"])
        .groupBy("city", period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.theta_sketch_estimate(build_meter_sketch()).alias("approx_meters"),
        )
    )


def estimate_consumption_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate consumption percentiles per city and day; each result is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("consumption_kwh", fractions, QUANTILE_ACCURACY)
    return (
        filter_valid_readings(readings)
        .groupBy("city", utc_date("event_time").alias("reading_date"))
        .agg(
            F.count("*").alias("n_readings"),
            F.max("consumption_kwh").alias("max_kwh"),
            *(
                quantiles[index].alias(f"p{percentile}_kwh")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequently_spiking_meters(
    readings: DataFrame, min_share: float = 0.02, threshold: float = ALERT_KWH
) -> DataFrame:
    """Find meters with more than ``min_share`` of their city's readings above the threshold.

    Per-meter counts are partially aggregated before the shuffle, so they are exact and cost no more
    than a sketch. At most ``1 / min_share`` meters can qualify, so only those join the city total.
    """
    spike_counts = (
        _filter_high_readings(readings, threshold)
        .groupBy("city", "meter_id")
        .agg(F.count("*").alias("approx_spikes"))
    )
    top_meters = top_n_per_group(
        spike_counts, ["city"], [F.desc("approx_spikes")], math.ceil(1 / min_share)
    )
    city_totals = spike_counts.groupBy("city").agg(
        F.sum("approx_spikes").alias("city_spikes")
    )
    return (
        join_on(top_meters, city_totals, ["city"])
        .filter(F.col("approx_spikes") / F.col("city_spikes") > min_share)
        .select("city", "meter_id", "city_spikes", "approx_spikes")
    )


def summarise_daily_spikes(
    readings: DataFrame, threshold: float = ALERT_KWH
) -> DataFrame:
    """Return the spike count and a sketch of the spiking meter IDs per city and day."""
    return (
        _filter_high_readings(readings, threshold)
        .groupBy("city", utc_date("event_time").alias("reading_date"))
        .agg(F.count("*").alias("n_spikes"), build_meter_sketch().alias("meters"))
    )


def estimate_rolling_spiking_meters(
    daily_summaries: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count spikes and estimate distinct spiking meters over the trailing ``window_days`` days."""
    return (
        daily_summaries.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("city", F.date_add("reading_date", "age").alias("reading_date"))
        .agg(
            F.min("age").alias("least_age"),
            F.sum("n_spikes").alias("n_spikes"),
            F.theta_sketch_estimate(merge_sketches("meters")).alias("approx_meters"),
        )
        .filter(F.col("least_age") == 0)
        .drop("least_age")
    )


def _filter_high_readings(readings: DataFrame, threshold: float) -> DataFrame:
    return filter_valid_with_meter_id(readings).filter(
        F.col("consumption_kwh") > threshold
    )
