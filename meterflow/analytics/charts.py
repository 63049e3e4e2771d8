"""Dashboard chart series and averages, derived from the parsed feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.defaults import CHARTED_CITIES
from meterflow.functions.numbers import format_mean_kwh
from meterflow.functions.times import MINUTE, period_start
from meterflow.operators.ordered import (
    CHUNK_COLUMN,
    chunk_by_day,
    chunk_by_quantile,
    with_running_aggregate,
    with_decayed_sum,
    with_position,
)
from meterflow.session import materialize_to_parquet, materialize
from meterflow.sources.feed import WINDOW_KEY, get_latest_updates, filter_updates

ARRIVAL_ORDER = ["message_id"]


def chunk_by_arrival(feed: DataFrame) -> DataFrame:
    """Chunk a materialized or cached feed for running aggregates in arrival order."""
    return chunk_by_quantile(feed, F.col("message_id"))


def _prepare_feed(feed: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the feed, chunked by arrival order.

    Running aggregates scan their input more than once, so a feed that is not already chunked is
    parsed once and materialized with only the required columns.
    """
    if CHUNK_COLUMN in feed.columns:
        return feed.select("message_id", *columns, CHUNK_COLUMN)
    return chunk_by_arrival(materialize_to_parquet(feed.select("message_id", *columns)))


def build_time_axis(feed: DataFrame) -> DataFrame:
    """Return one label per non-null feed line, regardless of content, numbered in arrival order."""
    return with_position(
        _prepare_feed(feed.filter(F.isnotnull("line")), "label"), [], ARRIVAL_ORDER
    )


def city_series(feed: DataFrame, cities: Sequence[str] = CHARTED_CITIES) -> DataFrame:
    """Return feed lines exactly matching one of ``cities``, numbered per city in arrival order."""
    city_feed = feed.filter(F.col("city").isin(list(cities)))
    chunked_feed = _prepare_feed(city_feed, "city", "window_start", "consumption_kwh")
    return with_position(chunked_feed, ["city"], ARRIVAL_ORDER).select(
        "message_id", "city", "position", "window_start", "consumption_kwh"
    )


def build_chart_by_time(
    feed: DataFrame, cities: Sequence[str] = CHARTED_CITIES
) -> DataFrame:
    """Pivot the latest values to one column per city and one row per window start."""
    latest_updates = get_latest_updates(feed.filter(F.col("city").isin(list(cities))))
    return _pivot_by_city(latest_updates, "window_start", cities)


def chart_by_position(
    feed: DataFrame, cities: Sequence[str] = CHARTED_CITIES
) -> DataFrame:
    """Align axis labels and series values by index, as a line chart renders them.

    The axis grows with every feed line but a series only with its own city's lines, so a value is
    usually paired with another message's label. ``build_chart_by_time`` avoids this misalignment.
    """
    chunked_feed = _prepare_feed(
        feed.filter(F.isnotnull("line")), "label", "city", "consumption_kwh"
    )
    series_filters = {
        f"series_{index}": F.col("city") == city for index, city in enumerate(cities)
    }
    indicators = {
        name: matches_city.cast("long") for name, matches_city in series_filters.items()
    }
    running_counts = with_running_aggregate(
        chunked_feed,
        [],
        ARRIVAL_ORDER,
        F.sum,
        {"axis": F.lit(1).cast("long"), **indicators},
    )

    # Explode each line into a label row at its axis position and a value row at its series position.
    series_position = F.coalesce(
        *(
            F.when(matches_city, F.col(name))
            for name, matches_city in series_filters.items()
        )
    )
    positions = F.posexplode(F.array_compact(F.array("axis", series_position))).alias(
        "role", "position"
    )
    is_label = F.col("role") == 0
    points = running_counts.select(
        "label", "city", "consumption_kwh", positions
    ).withColumns(
        {
            "label": F.when(is_label, F.col("label")),
            "city": F.when(~is_label, F.col("city")),
        }
    )
    return _pivot_by_city(points, "position", cities, F.max("label").alias("label"))


def _pivot_by_city(
    points: DataFrame, axis_col: str, cities: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    def build_city_column(city: str) -> Column:
        city_kwh = F.when(F.col("city") == city, F.col("consumption_kwh"))
        return F.max(city_kwh).alias(f"{city.lower()}_kwh")

    return points.groupBy(axis_col).agg(*extra_aggs, *map(build_city_column, cities))


def get_latest_per_window(feed: DataFrame) -> DataFrame:
    """Return each window's latest update, with its update count and first, min and max values."""
    latest_cols = ("message_id", "consumption_kwh", "lat", "lon")
    return (
        filter_updates(feed)
        .groupBy(*WINDOW_KEY)
        .agg(
            *(F.max_by(name, "message_id").alias(name) for name in latest_cols),
            F.count("*").alias("n_updates"),
            F.min_by("consumption_kwh", "message_id").alias("first_kwh"),
            F.min("consumption_kwh").alias("min_kwh"),
            F.max("consumption_kwh").alias("max_kwh"),
        )
    )


def compute_city_averages(feed: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute two averages for each city in ``cities``, both 0 if it has no updates.

    ``avg_updates`` is the displayed value. It includes every revision, so it depends on how often
    windows were emitted. ``avg_windows`` uses only the latest value of each window.
    """
    window_stats = (
        filter_updates(feed)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("n_updates"),
            F.sum("consumption_kwh").alias("total_kwh"),
            F.max_by("consumption_kwh", "message_id").alias("current_kwh"),
        )
    )
    averages = window_stats.groupBy("city").agg(
        F.sum("n_updates").alias("n_updates"),
        (F.sum("total_kwh") / F.sum("n_updates")).alias("avg_updates"),
        F.count("*").alias("n_windows"),
        F.avg("current_kwh").alias("avg_windows"),
    )
    return (
        cities.select("city")
        .join(averages, "city", "left")
        .fillna(0)
        .withColumn("shown", format_mean_kwh("avg_updates"))
    )


def running_average(feed: DataFrame) -> DataFrame:
    """Compute the running average displayed for a city after each of its updates."""
    sum_inputs = {
        "n_updates": F.lit(1).cast("long"),
        "total_kwh": F.col("consumption_kwh"),
    }
    updates = _prepare_feed(filter_updates(feed), "city", "consumption_kwh")
    return with_running_aggregate(
        updates, ["city"], ARRIVAL_ORDER, F.sum, sum_inputs
    ).select(
        "message_id",
        "city",
        "consumption_kwh",
        "n_updates",
        (F.col("total_kwh") / F.col("n_updates")).alias("running_avg"),
    )


def smooth_series(feed: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Exponentially smooth each city's latest window values, starting from its first value.

    ``alpha`` is the newest value's weight. Missing minutes neither reset nor decay the average.
    """
    points = materialize(get_latest_updates(feed).drop("message_id"))
    numbered = with_position(
        chunk_by_day(points, "window_start"), ["city"], ["window_start"]
    )
    weighted_kwh = F.col("consumption_kwh") * F.when(
        F.col("position") == 1, 1.0
    ).otherwise(alpha)
    return with_decayed_sum(
        numbered, ["city"], weighted_kwh, 1 - alpha, "smoothed_kwh"
    ).select("city", "window_start", "consumption_kwh", "smoothed_kwh")


def downsample(feed: DataFrame, bucket_seconds: int = 15 * MINUTE) -> DataFrame:
    """Downsample each city's series to the first, last, min and max point of every bucket.

    The rendered chart is unchanged when a bucket is one pixel wide (Jugel et al., "M4", 2014).
    """
    kwh = F.col("consumption_kwh")
    point = F.struct("window_start", kwh)
    extremes = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct(kwh, "window_start")),
        F.min_by(point, F.struct(-kwh, "window_start")),
    )
    return (
        get_latest_updates(feed)
        .groupBy(
            "city", period_start("window_start", bucket_seconds).alias("bucket_start")
        )
        .agg(F.array_distinct(extremes).alias("points"))
        .select("city", "bucket_start", F.inline("points"))
        .select("city", "window_start", "bucket_start", "consumption_kwh")
    )
