"""Event-time window aggregations per city, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.defaults import LATENESS, SPIKE_KWH, WINDOW_SIZE
from meterflow.functions.numbers import (
    round_for_comparison,
    finite_or_null,
    pooled_mean,
)
from meterflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    duration_micros,
    format_time,
    period_start,
)
from meterflow.sources.readings import filter_valid_readings

# Maps each mean column to its source column and the column counting the values averaged.
MEAN_COLUMNS = {
    "avg_consumption": ("consumption_kwh", "n_values"),
    "avg_lat": ("lat", "n_lats"),
    "avg_lon": ("lon", "n_lons"),
}

# The lateness exceeds the span from year 0 to 9999; the time shift moves year 0 past 1970.
_UNBOUNDED_LATENESS = "4000000 days"
_LEAD_MICROS = 800_000 * DAY * 10**6


def compute_window_means(
    readings: DataFrame, window_size: str = WINDOW_SIZE, keys: Sequence[str] = ("city",)
) -> DataFrame:
    """Average consumption and position over tumbling windows (start inclusive, end exclusive).

    Readings with a null event time are dropped. Each mean ignores null and non-finite values in
    its own column.
    """
    aggregates = {"n_readings": F.count("*")}
    for mean_col, (source_col, count_col) in MEAN_COLUMNS.items():
        aggregates |= {
            count_col: F.count(finite_or_null(source_col)),
            mean_col: F.avg(finite_or_null(source_col)),
        }
    return (
        readings.groupBy(F.window("event_time", window_size), *keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            *aggregates,
        )
    )


def compute_watermarked_means(
    readings: DataFrame,
    window_size: str = WINDOW_SIZE,
    keys: Sequence[str] = ("city",),
    lateness: str | None = LATENESS,
    ticks: DataFrame | None = None,
) -> DataFrame:
    """Apply ``compute_window_means`` to a stream, closing each window ``lateness`` after its end.

    If ``lateness`` is None, windows never close, but the query can be resumed with a lateness set.
    Rows in ``ticks`` are heartbeats: their ``event_time`` advances the watermark, but they are not
    counted as readings.

    Spark's watermark starts at the Unix epoch and would immediately drop any earlier reading. To
    avoid this, timestamps are shifted far forward by a whole number of windows for the aggregation
    and shifted back afterwards. Spark's progress reports show the shifted timestamps.
    """
    shift_micros = F.lit(_LEAD_MICROS) - F.lit(_LEAD_MICROS) % duration_micros(
        window_size
    )

    def shift_timestamp(time_col: str, micros: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(time_col) + micros)

    events = readings.withColumn("tick", F.lit(None).cast("timestamp"))
    if ticks is not None:
        events = events.unionByName(ticks.withColumn("tick", F.col("event_time")), True)
    shifted_readings = (
        events.withColumns(
            {
                time_col: shift_timestamp(time_col, shift_micros)
                for time_col in ("event_time", "tick")
            }
        ).withWatermark("event_time", lateness or _UNBOUNDED_LATENESS)
        # Referencing event_time prevents filter pushdown past the watermark, which needs the ticks.
        .filter(~F.col("tick").eqNullSafe(F.col("event_time")))
    )
    restored_bounds = {
        bound: shift_timestamp(bound, -shift_micros)
        for bound in ("window_start", "window_end")
    }
    return compute_window_means(shifted_readings, window_size, keys).withColumns(
        restored_bounds
    )


def pool_windows(windows: DataFrame, *others: Column) -> DataFrame:
    """Merge ``compute_window_means`` rows per window and city, adding any extra aggregates."""
    count_cols = ["n_readings", *(count_col for _, count_col in MEAN_COLUMNS.values())]
    return windows.groupBy("window_start", "window_end", "city").agg(
        *(F.sum(count_col).alias(count_col) for count_col in count_cols),
        *(
            pooled_mean(mean_col, count_col).alias(mean_col)
            for mean_col, (_, count_col) in MEAN_COLUMNS.items()
        ),
        *others,
    )


def is_mean_above(threshold: Column | float) -> Column:
    """Return whether a window's mean consumption is strictly above the threshold."""
    return round_for_comparison("avg_consumption") > threshold


def spikes(windows: DataFrame, threshold: float = SPIKE_KWH) -> DataFrame:
    """Return windows above the threshold, which applies to means, not individual readings."""
    return windows.filter(is_mean_above(threshold))


def window_stats(readings: DataFrame, window_size: str = WINDOW_SIZE) -> DataFrame:
    """Return the bounds, counts and means for each city and window."""
    return compute_window_means(readings, window_size).select(
        "window_start",
        "window_end",
        format_time("window_start").alias("start_text"),
        "city",
        "n_readings",
        "n_values",
        *MEAN_COLUMNS,
    )


def compute_minute_means(readings: DataFrame, *others: Column) -> DataFrame:
    """Compute mean consumption and any extra aggregates of valid readings per city and minute."""
    return (
        filter_valid_readings(readings)
        .groupBy(period_start("event_time", MINUTE).alias("window_start"), "city")
        .agg(F.avg("consumption_kwh").alias("avg_consumption"), *others)
    )


def compute_hourly_means(readings: DataFrame, key: str, *others: Column) -> DataFrame:
    """Compute mean consumption and any extra aggregates of valid readings per key and hour."""
    return (
        filter_valid_readings(readings)
        .groupBy(key, period_start("event_time", HOUR).alias("hour_start"))
        .agg(F.avg("consumption_kwh").alias("avg_consumption"), *others)
    )
