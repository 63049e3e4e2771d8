"""Geospatial queries on meters and their readings."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import maps, neighbourhoods, places
from meterflow.analytics.sites import Sites
from meterflow.plans.views import DISTANCE_M_SQL, READINGS_CTE, VALID_POSITION_SQL
from meterflow.session import make_unique_path
from meterflow.sources.readings import read_readings
from meterflow.sources.tables import read_table

MATCH_CITY_SPELLINGS_SQL = """
WITH spellings AS (
  SELECT city AS spelling, count(*) AS n_readings, count(DISTINCT meter_id) AS n_meters
  FROM meter_readings WHERE city IS NOT NULL GROUP BY city
)
SELECT spelling, min(city) AS city, coalesce(min(city) = spelling, false) AS is_proper,
       n_readings, n_meters
FROM spellings LEFT JOIN cities
  ON strip_accents(lower(trim(split_part(spelling, ',', 1), ' ')))
   = strip_accents(lower(trim(split_part(city, ',', 1), ' ')))
GROUP BY spelling, n_readings, n_meters
"""


def match_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling reported by meters to its canonical name."""
    cities = read_table(spark, data_dir, "cities")
    return places.match_city_spellings(read_readings(spark, data_dir), cities)


LOCATE_READINGS_SQL = f"""
WITH {READINGS_CTE},
held AS (
  SELECT *, (SELECT list(city ORDER BY city) FROM cities
             WHERE lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max) AS holders
  FROM readings
)
SELECT city AS declared_city,
       CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
            WHEN list_contains(holders, city) THEN 'inside'
            WHEN len(holders) > 0 THEN 'elsewhere' ELSE 'outside' END AS status,
       if(list_contains(holders, city), city, holders[1]) AS located_city,
       count(*) AS n_readings, count(DISTINCT meter_id) AS n_meters
FROM held GROUP BY ALL
"""


def locate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by declared city and the city whose bounding box contains them."""
    cities = read_table(spark, data_dir, "cities")
    return places.locate_readings(read_readings(spark, data_dir), cities)


CONSUMPTION_HEATMAP_SQL = f"""
WITH {READINGS_CTE},
zoomed AS (
  SELECT *, unnest(range(11, 17))::INT AS zoom
  FROM readings WHERE consumption_kwh IS NOT NULL AND {VALID_POSITION_SQL}
)
SELECT zoom, floor(2 ^ zoom * (lon + 180) / 360)::BIGINT AS tile_x,
       floor(2 ^ zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::BIGINT AS tile_y,
       count(*) AS n_readings, count(*) FILTER (consumption_kwh > 3) AS n_high,
       avg(consumption_kwh) AS avg_consumption, avg(lat) AS avg_lat, avg(lon) AS avg_lon
FROM zoomed GROUP BY ALL
"""


def consumption_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into map tiles at zoom levels 11 to 16."""
    return maps.build_heatmap(read_readings(spark, data_dir))


DISPLACED_METERS_SQL = f"""
WITH {READINGS_CTE},
a AS (
  SELECT meter_id, count(*) AS n_positions, median(lat) AS lat, median(lon) AS lon
  FROM readings WHERE {VALID_POSITION_SQL} GROUP BY meter_id
),
b AS MATERIALIZED (FROM meters WHERE {VALID_POSITION_SQL})
SELECT meter_id, n_positions, a.lat AS median_lat, a.lon AS median_lon, {DISTANCE_M_SQL} AS distance_m
FROM a JOIN b USING (meter_id) WHERE distance_m > 500
"""


def displaced_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters whose median reported position is over 500 m from their registered position."""
    meters = read_table(spark, data_dir, "meters")
    return places.find_displaced_meters(read_readings(spark, data_dir), meters)


def robust_city_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's marker position as the geometric median of its readings."""
    cities = read_table(spark, data_dir, "cities")
    return places.compute_city_centres(read_readings(spark, data_dir), cities)


_PLACED_METERS = f"""{READINGS_CTE},
registered AS (SELECT meter_id, lat, lon FROM meters WHERE {VALID_POSITION_SQL}),
placed AS MATERIALIZED (
  SELECT registered.*, avg(consumption_kwh) AS avg_consumption
  FROM registered JOIN attributed USING (meter_id) GROUP BY ALL
)"""

NEIGHBOUR_COMPARISON_SQL = f"""
WITH {_PLACED_METERS}
SELECT a.meter_id, a.avg_consumption, count(b.meter_id) AS n_neighbours,
       avg(b.avg_consumption) AS neighbours_kwh,
       if(neighbours_kwh > 1e-6, a.avg_consumption / neighbours_kwh, NULL) AS ratio
FROM placed a LEFT JOIN placed b ON a.meter_id != b.meter_id AND {DISTANCE_M_SQL} <= 200
GROUP BY a.meter_id, a.avg_consumption
"""


def neighbour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's mean consumption with that of its neighbours within 200 m."""
    meters = read_table(spark, data_dir, "meters")
    return neighbourhoods.compare_with_neighbours(
        read_readings(spark, data_dir), meters
    )


CONSUMPTION_HOTSPOTS_SQL = f"""
WITH RECURSIVE {_PLACED_METERS},
hot AS (FROM placed WHERE round(avg_consumption, 6) > 3),
links AS MATERIALIZED (
  SELECT a.meter_id AS source, b.meter_id AS target FROM hot a JOIN hot b ON {DISTANCE_M_SQL} <= 200
),
reach AS (
  SELECT meter_id, meter_id AS reached FROM hot
  UNION
  SELECT meter_id, target FROM reach JOIN links ON reached = source
)
SELECT meter_id, avg_consumption, min(reached) AS hotspot_id, count(*) AS n_meters
FROM hot JOIN reach USING (meter_id) GROUP BY ALL
"""


def consumption_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby high-consumption meters into hotspots (connected components)."""
    meters = read_table(spark, data_dir, "meters")
    return neighbourhoods.detect_hotspots(read_readings(spark, data_dir), meters)


OUTAGE_CLUSTERS_SQL = f"""
WITH RECURSIVE {_PLACED_METERS},
silences AS (
  SELECT registered.*, event_time AS gap_end,
         lag(event_time) OVER (PARTITION BY meter_id ORDER BY event_time) AS gap_start
  FROM registered JOIN readings USING (meter_id) WHERE event_time IS NOT NULL
  QUALIFY gap_end > gap_start + INTERVAL 3 HOUR AND gap_end <= gap_start + INTERVAL 48 HOUR
),
gaps AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY gap_start, meter_id) AS id FROM silences
),
links AS MATERIALIZED (
  SELECT a.id AS source, b.id AS target
  FROM gaps a JOIN gaps b ON a.gap_start < b.gap_end AND b.gap_start < a.gap_end
  WHERE {DISTANCE_M_SQL} <= 200
),
reach AS (
  SELECT id, id AS reached FROM gaps
  UNION
  SELECT id, target FROM reach JOIN links ON reached = source
)
SELECT own.meter_id, own.gap_start, own.gap_end, min(other.gap_start) AS outage_start,
       arg_min(other.meter_id, other.id) AS outage_meter_id, max(other.gap_end) AS outage_end,
       count(DISTINCT other.meter_id) AS n_meters
FROM gaps own JOIN reach USING (id) JOIN gaps other ON other.id = reached GROUP BY ALL
"""


def outage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster overlapping reporting gaps at nearby meters into area outages."""
    meters = read_table(spark, data_dir, "meters")
    return neighbourhoods.detect_outages(read_readings(spark, data_dir), meters)


SPLIT_SHARED_METER_IDS_SQL = f"""
WITH RECURSIVE {READINGS_CTE},
placed AS (FROM readings WHERE meter_id IS NOT NULL AND {VALID_POSITION_SQL}),
points AS MATERIALIZED (
  SELECT meter_id, lat, lon, row_number() OVER (ORDER BY meter_id, lat, lon) AS point
  FROM placed GROUP BY meter_id, lat, lon
),
links AS MATERIALIZED (
  SELECT a.point AS source, b.point AS target
  FROM points a JOIN points b ON a.meter_id = b.meter_id AND {DISTANCE_M_SQL} <= 25
),
labels(point, site) USING KEY (point) AS (
  SELECT point, point FROM points
  UNION ALL
  SELECT target, min(changed.site)
  FROM labels changed JOIN links ON changed.point = source
  JOIN recurring.labels known ON known.point = target AND changed.site < known.site
  GROUP BY target
)
SELECT meter_id, row_number() OVER (PARTITION BY meter_id ORDER BY site) AS site_no,
       count(*) OVER (PARTITION BY meter_id) AS n_sites, count(*) AS n_readings,
       avg(lat) AS avg_lat, avg(lon) AS avg_lon, avg(consumption_kwh) AS avg_consumption,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM placed JOIN points USING (meter_id, lat, lon) JOIN labels USING (point) GROUP BY meter_id, site
"""


def split_shared_meter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings labelled with their source site and return a summary per meter ID and site."""
    sites = Sites(read_readings(spark, data_dir))
    sites.readings().write.parquet(make_unique_path(spark, "sited-readings"))
    return sites.summary()
