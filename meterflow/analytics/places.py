"""Validate reading locations against declared cities and registered meter positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.geo import distance_m, is_usable_position
from meterflow.functions.names import fold_name
from meterflow.functions.numbers import finite_or_null
from meterflow.operators.boxes import with_containing_boxes
from meterflow.operators.geometric_median import compute_geometric_medians
from meterflow.operators.joins import join_lookup
from meterflow.operators.medians import compute_group_medians


def resolve_canonical_names(spellings: DataFrame, cities: DataFrame) -> DataFrame:
    """Map each distinct ``spelling`` to its canonical ``city`` by normalized name, or to null."""
    canonical_names = (
        cities.withColumn("folded", fold_name("city"))
        .groupBy("folded")
        .agg(F.min("city").alias("city"))
    )
    normalized_spellings = spellings.withColumn("folded", fold_name("spelling"))
    return normalized_spellings.join(canonical_names, "folded", "left").drop("folded")


def match_city_spellings(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Map each reported city spelling to its canonical name, with reading and meter counts."""
    spellings = (
        readings.filter(F.col("city").isNotNull())
        .groupBy(F.col("city").alias("spelling"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("meter_id").alias("n_meters"),
        )
    )
    return resolve_canonical_names(spellings, cities).select(
        "spelling",
        "city",
        F.col("spelling").eqNullSafe(F.col("city")).alias("is_proper"),
        "n_readings",
        "n_meters",
    )


def locate_readings(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Count readings by containing bounding box: their declared city's, another city's, or none."""
    positions = readings.select(
        F.col("city").alias("declared_city"),
        "meter_id",
        finite_or_null("lat").alias("lat"),
        finite_or_null("lon").alias("lon"),
    )
    is_in_declared_city = F.array_contains("holders", F.col("declared_city"))
    status = (
        F.when(F.isnull("lat") | F.isnull("lon"), "no_position")
        .when(is_in_declared_city, "inside")
        .when(F.size("holders") > 0, "elsewhere")
        .otherwise("outside")
    )
    located_city = F.when(is_in_declared_city, F.col("declared_city")).otherwise(
        F.array_min("holders")
    )
    return (
        with_containing_boxes(positions, cities, name="city", result="holders")
        .groupBy(
            "declared_city", status.alias("status"), located_city.alias("located_city")
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("meter_id").alias("n_meters"),
        )
    )


def find_displaced_meters(
    readings: DataFrame, meters: DataFrame, threshold_m: float = 500
) -> DataFrame:
    """Find meters whose median reported position is over ``threshold_m`` from the registered one."""
    median_positions = compute_group_medians(
        readings.filter(is_usable_position() & F.col("meter_id").isNotNull()),
        ["meter_id"],
        {"median_lat": "lat", "median_lon": "lon"},
    ).withColumnRenamed("n_rows", "n_positions")
    return (
        median_positions.join(meters.filter(is_usable_position()), "meter_id")
        .withColumn("distance_m", distance_m("median_lat", "median_lon", "lat", "lon"))
        .filter(F.col("distance_m") > threshold_m)
        .select(*median_positions.columns, "distance_m")
    )


def compute_city_centres(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute each listed city's geometric median, which is more robust to outliers than a mean."""
    positions = readings.filter(is_usable_position()).select("city", "lat", "lon")
    return compute_geometric_medians(
        join_lookup(positions, cities.select("city"), ["city"]), "city"
    )
