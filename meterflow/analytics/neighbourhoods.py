"""Spatial analytics on registered meter positions: neighbour comparisons, hotspots and outages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.analytics.reporting import find_event_gaps
from meterflow.analytics.windows import is_mean_above
from meterflow.defaults import ALERT_KWH
from meterflow.functions.geo import is_usable_position
from meterflow.functions.numbers import safe_divide
from meterflow.functions.times import HOUR, seconds_between
from meterflow.operators.joins import with_group_totals
from meterflow.operators.link_rules import SpatialLinkRule, SpatiotemporalLinkRule
from meterflow.operators.proximity import aggregate_neighbours, with_cluster
from meterflow.session import materialize
from meterflow.sources.readings import filter_valid_with_meter_id

NEIGHBOUR_RADIUS_M = 200.0


def compare_with_neighbours(
    readings: DataFrame, meters: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Compare each meter's mean consumption with the mean of the other meters within the radius."""
    points = materialize(_compute_means_with_positions(readings, meters))
    neighbours_kwh = F.try_divide("total", "n_neighbours")
    return points.join(
        aggregate_neighbours(points, SpatialLinkRule(radius_m), "avg_consumption"), "id"
    ).select(
        "meter_id",
        "avg_consumption",
        "n_neighbours",
        neighbours_kwh.alias("neighbours_kwh"),
        safe_divide("avg_consumption", neighbours_kwh).alias("ratio"),
    )


def detect_hotspots(
    readings: DataFrame,
    meters: DataFrame,
    threshold: float = ALERT_KWH,
    radius_m: float = NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """Cluster meters whose mean exceeds the threshold into connected components by proximity."""
    high_usage_meters = materialize(
        _compute_means_with_positions(readings, meters).filter(is_mean_above(threshold))
    )
    agg_exprs = [F.min("meter_id").alias("hotspot_id"), F.count("*").alias("n_meters")]
    return _with_cluster_summary(
        high_usage_meters, SpatialLinkRule(radius_m), *agg_exprs
    ).select("meter_id", "avg_consumption", "hotspot_id", "n_meters")


def detect_outages(
    readings: DataFrame,
    meters: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    gap_threshold_hours: int = 3,
    max_gap_hours: int = 48,
) -> DataFrame:
    """Cluster overlapping reporting gaps at nearby meters to separate outages from meter faults."""
    meter_positions = meters.filter(is_usable_position()).select(
        "meter_id", "lat", "lon"
    )
    gaps = materialize(
        find_event_gaps(readings, meter_positions, F.lit(gap_threshold_hours * HOUR))
        .filter(seconds_between("gap_start", "gap_end") <= max_gap_hours * HOUR)
        .withColumn("id", F.monotonically_increasing_id())
    )
    earliest_gap = F.min(F.struct("gap_start", "meter_id"))
    agg_exprs = {
        "outage_start": earliest_gap["gap_start"],
        "outage_meter_id": earliest_gap["meter_id"],
        "outage_end": F.max("gap_end"),
        "n_meters": F.count_distinct("meter_id"),
    }
    rule = SpatiotemporalLinkRule(
        radius_m, "gap_start", "gap_end", max_gap_hours * HOUR
    )
    clustered = _with_cluster_summary(
        gaps, rule, *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return clustered.select("meter_id", "gap_start", "gap_end", *agg_exprs)


def _compute_means_with_positions(readings: DataFrame, meters: DataFrame) -> DataFrame:
    return (
        filter_valid_with_meter_id(readings)
        .groupBy("meter_id")
        .agg(F.avg("consumption_kwh").alias("avg_consumption"))
        .join(
            meters.filter(is_usable_position()).select("meter_id", "lat", "lon"),
            "meter_id",
        )
        .withColumn("id", F.col("meter_id"))
    )


def _with_cluster_summary(
    points: DataFrame, rule: SpatialLinkRule, *agg_exprs: Column
) -> DataFrame:
    """Cluster points into connected components and add each cluster's aggregates to its rows."""
    return with_group_totals(with_cluster(points, rule), ["cluster"], *agg_exprs)
