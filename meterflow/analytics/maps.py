"""Dashboard map data: markers, marker samples and heatmap tiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.defaults import ALERT_KWH
from meterflow.functions.geo import is_usable_position, map_tile
from meterflow.functions.numbers import is_finite, pooled_mean
from meterflow.operators.columns import evaluate_once
from meterflow.operators.ranking import top_n_per_group
from meterflow.sources.feed import is_update

MARKER_COLUMNS = ("message_id", "city", "window_start", "consumption_kwh", "lat", "lon")


def is_marker() -> Column:
    """Return whether a parsed feed line is an update with non-null coordinates."""
    return is_update() & F.col("lat").isNotNull() & F.col("lon").isNotNull()


def markers(feed: DataFrame) -> DataFrame:
    """Return a marker with popup labels for each update that has coordinates."""
    return (
        evaluate_once(feed, "window_start", "consumption_kwh", "lat", "lon")
        .filter(is_marker())
        .select(
            *MARKER_COLUMNS,
            F.concat(F.lit("Timestamp: "), "label").alias("time_label"),
            F.concat(
                F.lit("Consumption: "),
                F.col("consumption_kwh").cast("string"),
                F.lit(" kWh"),
            ).alias("consumption_label"),
        )
    )


def sample_markers(feed: DataFrame, per_city: int = 100, seed: int = 0) -> DataFrame:
    """Return a uniform sample of each city's markers, with the city's total marker count.

    Selects the markers with the smallest ID hashes, so row order and partitioning have no effect.
    """
    candidates = markers(feed).select(*MARKER_COLUMNS)
    hash_order = [F.xxhash64(F.lit(seed), "message_id"), "message_id"]
    marker_counts = candidates.groupBy("city").agg(F.count("*").alias("n_markers"))
    return (
        top_n_per_group(candidates, ["city"], hash_order, per_city)
        .join(marker_counts, "city")
        .select(*MARKER_COLUMNS, "n_markers")
    )


def build_heatmap(
    readings: DataFrame,
    min_zoom: int = 11,
    max_zoom: int = 16,
    high_kwh: float = ALERT_KWH,
) -> DataFrame:
    """Compute counts and means per Web Mercator tile at each zoom level.

    Readings are aggregated once at ``max_zoom``, then rolled up to the coarser zoom levels.
    """
    mean_cols = {
        "avg_consumption": "consumption_kwh",
        "avg_lat": "lat",
        "avg_lon": "lon",
    }
    max_zoom_tiles = (
        readings.filter(is_finite("consumption_kwh") & is_usable_position())
        .withColumns(map_tile(max_zoom))
        .groupBy("tile_x", "tile_y")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.col("consumption_kwh") > high_kwh).alias("n_high"),
            *(
                F.avg(source_col).alias(mean_col)
                for mean_col, source_col in mean_cols.items()
            ),
        )
    )
    scale_factor = F.pow(F.lit(2), max_zoom - F.col("zoom"))
    return (
        max_zoom_tiles.withColumn(
            "zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom)))
        )
        .withColumns(
            {axis: F.floor(F.col(axis) / scale_factor) for axis in ("tile_x", "tile_y")}
        )
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_high").alias("n_high"),
            *(
                pooled_mean(mean_col, "n_readings").alias(mean_col)
                for mean_col in mean_cols
            ),
        )
    )
