"""Reporting gap detection, completeness metrics and gap filling for meter readings."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.analytics.windows import compute_hourly_means
from meterflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    utc_midnight,
    period_index,
    add_seconds,
    seconds_between,
    utc_date,
)
from meterflow.operators.joins import join_lookup, join_on
from meterflow.operators.ordered import CHUNK_COLUMN, chunk_with_lookback, with_previous
from meterflow.sources.readings import filter_valid_with_meter_id

_PERIODS_PER_CHUNK = 1_024


def find_event_gaps(
    readings: DataFrame, meters: DataFrame, threshold_seconds: Column
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a meter's consecutive event times.

    ``threshold_seconds`` may reference the columns of ``meters``, which are returned along with
    ``gap_start`` and ``gap_end``. A qualifying gap cannot fit inside a period of that length, so
    each period is pre-aggregated to its first and last event time before any shuffle or sort.
    """
    event_times = readings.select("meter_id", "event_time").dropna()
    periods = (
        join_lookup(event_times, meters, ["meter_id"])
        .groupBy(
            *meters.columns,
            period_index("event_time", threshold_seconds).alias("period"),
        )
        .agg(
            F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_time")
        )
        .withColumn(CHUNK_COLUMN, F.floor(F.col("period") / _PERIODS_PER_CHUNK))
    )
    return (
        with_previous(periods, ["meter_id"], "gap_end", "last_time")
        .withColumn("gap_start", F.col("previous.last_time"))
        .filter(seconds_between("gap_start", "gap_end") > threshold_seconds)
        .select(*meters.columns, "gap_start", "gap_end")
    )


def find_reporting_gaps(
    readings: DataFrame, meters: DataFrame, max_intervals: int = 3
) -> DataFrame:
    """Find gaps longer than ``max_intervals`` times a registered meter's reporting interval."""
    interval = F.col("interval_minutes").cast("long")
    scheduled_meters = meters.filter(interval > 0).select(
        "meter_id", "interval_minutes"
    )
    gap_minutes = seconds_between("gap_start", "gap_end") / MINUTE
    return find_event_gaps(
        readings, scheduled_meters, interval * max_intervals * MINUTE
    ).select(
        "meter_id",
        "gap_start",
        "gap_end",
        gap_minutes.alias("gap_minutes"),
        (F.round(gap_minutes / interval).cast("long") - 1).alias("n_missed"),
    )


def compute_completeness(
    readings: DataFrame, meters: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compare expected and received reading counts per registered city and day.

    The date range is inclusive. Each meter's count is capped at its expected daily count, so a
    meter that over-reports cannot offset one that under-reports.
    """
    daily_quotas = meters.filter(
        F.col("interval_minutes").between(1, DAY // MINUTE)
    ).select(
        "meter_id",
        "city",
        F.floor(DAY // MINUTE / F.col("interval_minutes")).alias("quota"),
    )
    event_time = F.col("event_time")
    daily_counts = (
        filter_valid_with_meter_id(readings)
        .filter(
            (event_time >= utc_midnight(start_date))
            & (event_time < utc_midnight(end_date + timedelta(days=1)))
        )
        .groupBy("meter_id", utc_date(event_time).alias("reading_date"))
        .agg(F.count_distinct(event_time).alias("n_times"))
    )
    received = (
        daily_counts.join(daily_quotas, "meter_id")
        .groupBy("city", "reading_date")
        .agg(
            F.count("*").alias("n_heard"),
            F.sum(F.least("n_times", "quota")).alias("n_received"),
        )
    )
    expected = (
        daily_quotas.groupBy("city")
        .agg(F.count("*").alias("n_meters"), F.sum("quota").alias("n_expected"))
        .withColumn(
            "reading_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
    )
    return join_on(expected, received, ["city", "reading_date"], "left").select(
        "city",
        "reading_date",
        "n_meters",
        (F.col("n_meters") - F.zeroifnull("n_heard")).alias("n_silent"),
        "n_expected",
        F.zeroifnull("n_received").alias("n_received"),
        (F.zeroifnull("n_received") / F.col("n_expected")).alias("completeness"),
    )


def fill_hourly_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return hourly means per meter, linearly interpolating gaps of up to ``max_gap_hours``."""
    hourly_means = compute_hourly_means(
        filter_valid_with_meter_id(readings), "meter_id"
    ).withColumn("hour", period_index("hour_start", HOUR))
    meter_window = Window.partitionBy("meter_id", CHUNK_COLUMN).orderBy("hour")
    kwh = F.col("avg_consumption")
    step = F.col("step")
    hours_back = F.col("hours_back")
    hours_to_fill = F.when(step <= max_gap_hours + 1, step - 1).otherwise(0)
    interpolated_kwh = kwh + (F.col("kwh_before") - kwh) * hours_back / step
    return (
        chunk_with_lookback(
            hourly_means, "hour", max_gap_hours + 1, length=100 * (max_gap_hours + 1)
        )
        .withColumns(
            {
                "step": F.col("hour") - F.lag("hour").over(meter_window),
                "kwh_before": F.lag(kwh).over(meter_window),
            }
        )
        .filter(~F.col("borrowed"))
        .withColumn("hours_back", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .select(
            "meter_id",
            add_seconds("hour_start", -hours_back * HOUR).alias("hour_start"),
            F.when(hours_back > 0, interpolated_kwh)
            .otherwise(kwh)
            .alias("consumption_kwh"),
            (hours_back > 0).alias("estimated"),
        )
    )
