"""Spatial clustering of readings to distinguish devices that share a meter id.

A site is a connected component of one meter id's readings, where nearby positions are linked.
Readings are aggregated by position first, so a stationary device is a single point to cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.geo import is_usable_position
from meterflow.functions.numbers import finite_or_null, pooled_mean
from meterflow.operators.joins import join_lookup, with_group_totals
from meterflow.operators.link_rules import SpatialLinkRule
from meterflow.operators.ordered import chunk_by_quantile, with_position
from meterflow.operators.proximity import with_cluster
from meterflow.session import materialize_to_parquet

SITE_STEP_M = 25.0

_POINT = ["meter_id", "lat", "lon"]


class Sites:
    """Clusters readings that have a meter id and a usable position into sites."""

    def __init__(self, readings: DataFrame, link_distance_m: float = SITE_STEP_M):
        self._readings = readings
        kwh = finite_or_null("consumption_kwh")
        points = materialize_to_parquet(
            readings.filter(_has_site())
            .groupBy(*_POINT)
            .agg(
                F.count("*").alias("n_readings"),
                F.count(kwh).alias("n_values"),
                F.avg(kwh).alias("avg_consumption"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
            .withColumn("id", F.monotonically_increasing_id())
        )
        self._points = materialize_to_parquet(
            with_cluster(points, SpatialLinkRule(link_distance_m, within=("meter_id",)))
        )
        sites = materialize_to_parquet(
            self._points.groupBy("meter_id", "cluster").agg(
                F.min(F.struct("lat", "lon")).alias("least"),
                F.sum("n_readings").alias("n_readings"),
                pooled_mean("lat", "n_readings").alias("avg_lat"),
                pooled_mean("lon", "n_readings").alias("avg_lon"),
                pooled_mean("avg_consumption", "n_values").alias("avg_consumption"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
        )
        chunked_sites = chunk_by_quantile(sites, F.col("least.lat"))
        numbered_sites = with_position(chunked_sites, ["meter_id"], ["least"])
        self._sites = materialize_to_parquet(
            numbered_sites.withColumnRenamed("position", "site_no")
        )

    def summary(self) -> DataFrame:
        """Return one row per site, numbered from 1 within each meter id by minimum (lat, lon)."""
        return with_group_totals(
            self._sites, ["meter_id"], F.count("*").alias("n_sites")
        ).select(
            "meter_id",
            "site_no",
            "n_sites",
            "n_readings",
            "avg_lat",
            "avg_lon",
            "avg_consumption",
            "first_time",
            "last_time",
        )

    def readings(self) -> DataFrame:
        """Return every reading with its ``site_no``, which is null if it belongs to no site.

        Only readings of multi-site meter ids are joined on position, against a lookup that
        excludes each id's first site. All other readings bypass that join to avoid a shuffle.
        """
        additional_sites = self._sites.filter(F.col("site_no") > 1)
        numbered_points = join_lookup(
            self._points, additional_sites.select("cluster", "site_no"), ["cluster"]
        )
        site_lookup = materialize_to_parquet(numbered_points.select(*_POINT, "site_no"))

        shared_ids = additional_sites.filter(F.col("site_no") == 2).select(
            "meter_id", F.lit(True).alias("_shared")
        )
        flagged_readings = join_lookup(self._readings, shared_ids, ["meter_id"], "left")
        shared_id_readings = join_lookup(
            flagged_readings.filter(F.isnotnull("_shared")), site_lookup, _POINT, "left"
        )
        return (
            shared_id_readings.unionByName(
                flagged_readings.filter(F.isnull("_shared")), allowMissingColumns=True
            )
            .withColumn("site_no", F.when(_has_site(), F.coalesce("site_no", F.lit(1))))
            .drop("_shared")
        )


def _has_site() -> Column:
    return F.isnotnull("meter_id") & is_usable_position()
