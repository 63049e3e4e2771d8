"""Consumption alert generation, grouping and attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.analytics.windows import is_mean_above, compute_minute_means
from meterflow.defaults import ALERT_KWH
from meterflow.functions.numbers import (
    round_for_comparison,
    finite_or_null,
    format_kwh,
    pooled_mean,
)
from meterflow.functions.times import MINUTE, period_start, add_seconds
from meterflow.operators.joins import join_lookup, join_on
from meterflow.operators.ordered import join_as_of
from meterflow.operators.ranking import top_n_per_group
from meterflow.operators.runs import find_runs, within
from meterflow.session import materialize
from meterflow.sources.feed import WINDOW_KEY, get_latest_updates, filter_updates
from meterflow.sources.readings import filter_valid_with_meter_id


def is_alerting(kwh: Column, threshold: float, rounded: bool = False) -> Column:
    """Return whether ``kwh`` exceeds the threshold, rounding to six decimals if ``rounded``."""
    return (round_for_comparison(kwh) if rounded else kwh) > threshold


def alerts(
    feed: DataFrame, threshold: float = ALERT_KWH, rounded: bool = False
) -> DataFrame:
    """Return an alert with display text per update above the threshold, including revisions."""
    formatted_kwh = format_kwh("written.consumption_kwh")
    alert_text = F.concat(
        F.lit("Alerta: "), "city", F.lit(" - Consumo: "), formatted_kwh
    )
    return (
        filter_updates(feed)
        .filter(is_alerting(F.col("consumption_kwh"), threshold, rounded))
        .select(
            "message_id",
            "city",
            "window_start",
            "consumption_kwh",
            alert_text.alias("alert_text"),
        )
    )


def find_alert_episodes(feed: DataFrame, threshold: float = ALERT_KWH) -> DataFrame:
    """Merge each city's consecutive alerting minutes; a low or missing minute ends an episode."""
    kwh = F.col("consumption_kwh")
    window_start = F.col("window_start")
    alert_windows = (
        get_latest_updates(feed)
        .filter(kwh > threshold)
        .select(
            "city",
            window_start.alias("first_time"),
            window_start.alias("last_time"),
            F.lit(1).alias("n_windows"),
            kwh.alias("total_kwh"),
            F.struct((-kwh).alias("minus_kwh"), window_start.alias("time")).alias(
                "peak"
            ),
        )
    )
    agg_exprs = [
        F.sum("n_windows").alias("n_windows"),
        F.sum("total_kwh").alias("total_kwh"),
        F.min("peak").alias("peak"),
    ]
    return find_runs(alert_windows, ["city"], within(MINUTE), agg_exprs).select(
        "city",
        F.col("first_time").alias("episode_start"),
        add_seconds("last_time", MINUTE).alias("episode_end"),
        "n_windows",
        (F.col("total_kwh") / F.col("n_windows")).alias("avg_kwh"),
        (-F.col("peak.minus_kwh")).alias("peak_kwh"),
        F.col("peak.time").alias("peak_time"),
    )


def detect_blackouts(
    readings: DataFrame,
    near_zero_kwh: float = 0.12,
    min_share: float = 0.75,
    min_minutes: int = 3,
) -> DataFrame:
    """Find runs of consecutive minutes in which most of a city's readings were near zero.

    The feed only contains windows above the spike threshold, so the dashboard cannot distinguish
    a blackout from a city with no spikes.
    """
    is_near_zero = F.col("consumption_kwh") <= near_zero_kwh
    minute_stats = compute_minute_means(
        readings,
        F.count("*").alias("n_readings"),
        F.avg(is_near_zero.cast("int")).alias("share"),
    )
    blackout_windows = minute_stats.filter(F.col("share") >= min_share).withColumns(
        {
            "first_time": F.col("window_start"),
            "last_time": F.col("window_start"),
            "n_minutes": F.lit(1),
        }
    )
    agg_exprs = [
        F.sum("n_minutes").alias("n_minutes"),
        F.sum("n_readings").alias("n_readings"),
        pooled_mean("avg_consumption", "n_readings").alias("avg_consumption"),
    ]
    has_min_duration = F.col("n_minutes") >= min_minutes
    return find_runs(
        blackout_windows, ["city"], within(MINUTE), agg_exprs, keep=has_min_duration
    ).select(
        "city",
        F.col("first_time").alias("blackout_start"),
        add_seconds("last_time", MINUTE).alias("blackout_end"),
        "n_minutes",
        "n_readings",
        "avg_consumption",
    )


def find_retracted_alerts(feed: DataFrame, threshold: float = ALERT_KWH) -> DataFrame:
    """Find alerted windows that ended at or below the threshold, and the update clearing each."""
    updates = filter_updates(feed).select(*WINDOW_KEY, "message_id", "consumption_kwh")
    is_alert = F.col("consumption_kwh") > threshold
    alert_id = F.when(is_alert, F.col("message_id"))
    retracted_windows = materialize(
        updates.groupBy(*WINDOW_KEY)
        .agg(
            F.count(alert_id).alias("n_alerts"),
            F.min(alert_id).alias("first_alert_id"),
            F.max(alert_id).alias("last_alert_id"),
            F.max("consumption_kwh").alias("peak_kwh"),
            F.max_by("consumption_kwh", "message_id").alias("final_kwh"),
        )
        .filter((F.col("n_alerts") > 0) & (F.col("final_kwh") <= threshold))
    )
    return (
        join_lookup(updates.filter(~is_alert), retracted_windows, WINDOW_KEY)
        .filter(F.col("message_id") > F.col("last_alert_id"))
        .groupBy(*retracted_windows.columns)
        .agg(F.min("message_id").alias("cleared_id"))
        .select(
            *WINDOW_KEY,
            "n_alerts",
            "first_alert_id",
            "peak_kwh",
            "cleared_id",
            "final_kwh",
        )
    )


def find_alerts_by_city_threshold(
    readings: DataFrame,
    threshold_changes: DataFrame,
    default_threshold: float = ALERT_KWH,
) -> DataFrame:
    """Find minutes whose mean exceeds the city's threshold as of that time, or else the default."""
    minute_means = join_as_of(
        compute_minute_means(readings),
        threshold_changes,
        keys=["city"],
        time="window_start",
        valid_from="valid_from",
        values=["change_id", "threshold_kwh"],
    )
    return (
        minute_means.withColumn(
            "threshold_kwh",
            F.coalesce(finite_or_null("threshold_kwh"), F.lit(default_threshold)),
        )
        .filter(is_mean_above(F.col("threshold_kwh")))
        .select(*WINDOW_KEY, "avg_consumption", "threshold_kwh", "change_id")
    )


def spike_contributors(
    readings: DataFrame, threshold: float = ALERT_KWH, count: int = 3
) -> DataFrame:
    """Return the top meters by consumption in each alerting minute and their share of its total."""
    minute_stats = compute_minute_means(
        readings, F.sum("consumption_kwh").alias("total_kwh")
    )
    meter_totals = (
        filter_valid_with_meter_id(readings)
        .groupBy(
            period_start("event_time", MINUTE).alias("window_start"), "city", "meter_id"
        )
        .agg(F.sum("consumption_kwh").alias("meter_kwh"))
    )
    top_meters = top_n_per_group(
        meter_totals,
        WINDOW_KEY,
        [round_for_comparison("meter_kwh").desc(), "meter_id"],
        count,
    )
    return join_on(
        top_meters, minute_stats.filter(is_mean_above(threshold)), WINDOW_KEY
    ).select(
        *WINDOW_KEY,
        "place",
        "meter_id",
        "meter_kwh",
        F.try_divide("meter_kwh", "total_kwh").alias("share"),
        "avg_consumption",
    )
