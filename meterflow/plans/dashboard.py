"""Dashboard queries derived from the feed."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import charts, maps
from meterflow.jobs.archive import export_snapshot
from meterflow.plans.views import FEED_CTE
from meterflow.session import make_unique_path
from meterflow.sources.feed import read_feed
from meterflow.sources.tables import read_table, stream_table
from meterflow.streaming.dashboard import CityAverages, CurrentWindows, Dashboard
from meterflow.streaming.replay import split_in_half, replay

PARSE_FEED_SQL = f"""
WITH {FEED_CTE}
SELECT message_id, label, window_start, city, consumption_kwh, lat, lon FROM parsed
"""


def parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed messages into typed columns, with nulls for missing or malformed fields."""
    return read_feed(spark, data_dir).select(
        "message_id", "label", "window_start", "city", "consumption_kwh", "lat", "lon"
    )


DASHBOARD_REFRESH_SQL = f"""
WITH {FEED_CTE},
shown AS (SELECT city FROM updates UNION SELECT unnest(['Daule', 'Samborondon']))
SELECT city, city IN ('Daule', 'Samborondon') AS charted, count(message_id) AS n_updates,
       count(*) FILTER (lat IS NOT NULL AND lon IS NOT NULL) AS n_markers,
       count(*) FILTER (consumption_kwh > 3) AS n_alerts,
       arg_max(window_start, message_id) AS last_time,
       arg_max(consumption_kwh, message_id) AS last_kwh,
       if(charted, coalesce(avg(consumption_kwh), 0), NULL) AS avg_consumption
FROM shown LEFT JOIN updates USING (city) GROUP BY city
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into all dashboard tables and return the per-city summary."""
    job = Dashboard(spark, make_unique_path(spark, "dashboard"))
    return job.run(stream_table(spark, data_dir, "feed_messages")).result()


CITY_SERIES_SQL = f"""
WITH {FEED_CTE}
SELECT message_id, city, row_number() OVER (PARTITION BY city ORDER BY message_id) AS position,
       window_start, consumption_kwh
FROM parsed WHERE city IN ('Daule', 'Samborondon')
"""


def city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charted city's series, numbered in arrival order."""
    return charts.city_series(read_feed(spark, data_dir))


CHART_BY_TIME_SQL = f"""
WITH {FEED_CTE}
SELECT window_start, max(consumption_kwh) FILTER (city = 'Daule') AS daule_kwh,
       max(consumption_kwh) FILTER (city = 'Samborondon') AS samborondon_kwh
FROM latest WHERE city IN ('Daule', 'Samborondon') GROUP BY window_start
"""


def chart_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest value per window into one column per charted city."""
    return charts.build_chart_by_time(read_feed(spark, data_dir))


CHART_BY_POSITION_SQL = f"""
WITH {FEED_CTE},
axis AS (
  SELECT row_number() OVER (ORDER BY message_id) AS position, label
  FROM parsed WHERE line IS NOT NULL
),
series AS ({CITY_SERIES_SQL})
SELECT position, label, max(consumption_kwh) FILTER (city = 'Daule') AS daule_kwh,
       max(consumption_kwh) FILTER (city = 'Samborondon') AS samborondon_kwh
FROM axis LEFT JOIN series USING (position) GROUP BY ALL
"""


def chart_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart by joining axis labels to city series on arrival index."""
    return charts.chart_by_position(read_feed(spark, data_dir))


MARKER_POINTS_SQL = f"""
WITH {FEED_CTE}
SELECT message_id, city, window_start, consumption_kwh, lat, lon,
       'Timestamp: ' || label AS time_label
FROM updates WHERE lat IS NOT NULL AND lon IS NOT NULL
"""


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map marker with popup text for every update that has coordinates."""
    return maps.markers(read_feed(spark, data_dir))


def sample_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a uniform, deterministic sample of up to 100 markers per city to limit browser load."""
    return maps.sample_markers(read_feed(spark, data_dir))


CITY_AVERAGE_SQL = f"""
WITH {FEED_CTE},
by_update AS (SELECT city, count(*) AS n, avg(consumption_kwh) AS kwh FROM updates GROUP BY city),
by_window AS (SELECT city, count(*) AS n, avg(consumption_kwh) AS kwh FROM latest GROUP BY city)
SELECT city, coalesce(by_update.n, 0) AS n_updates, coalesce(by_update.kwh, 0) AS avg_updates,
       coalesce(by_window.n, 0) AS n_windows, coalesce(by_window.kwh, 0) AS avg_windows,
       round(avg_updates, 12)::VARCHAR::DECIMAL(38, 2) || ' kWh' AS shown
FROM cities LEFT JOIN by_update USING (city) LEFT JOIN by_window USING (city)
"""


def city_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed city's displayed average and its average over deduplicated windows."""
    return charts.compute_city_averages(
        read_feed(spark, data_dir), read_table(spark, data_dir, "cities")
    )


STREAM_CITY_AVERAGE_SQL = f"""
WITH {FEED_CTE}
SELECT city, count(*) AS n_updates, avg(consumption_kwh) AS avg_consumption
FROM updates GROUP BY city
"""


def stream_city_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each city's displayed average from the streaming feed."""
    job = CityAverages(spark, make_unique_path(spark, "averages"))
    return job.run(stream_table(spark, data_dir, "feed_messages")).result()


RUNNING_AVERAGE_SQL = f"""
WITH {FEED_CTE}
SELECT message_id, city, consumption_kwh, count(*) OVER so_far AS n_updates,
       avg(consumption_kwh) OVER so_far AS running_avg
FROM updates WINDOW so_far AS (PARTITION BY city ORDER BY message_id)
"""


def running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's running average, as displayed after each update."""
    return charts.running_average(read_feed(spark, data_dir))


LATEST_PER_WINDOW_SQL = f"""
WITH {FEED_CTE}
SELECT window_start, city, message_id, consumption_kwh, lat, lon,
       count(*) OVER revisions AS n_updates,
       arg_min(consumption_kwh, message_id) OVER revisions AS first_kwh,
       min(consumption_kwh) OVER revisions AS min_kwh,
       max(consumption_kwh) OVER revisions AS max_kwh
FROM updates WINDOW revisions AS (PARTITION BY window_start, city)
QUALIFY message_id = max(message_id) OVER revisions
"""


def latest_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update per city and window, with statistics across its revisions."""
    return charts.get_latest_per_window(read_feed(spark, data_dir))


STREAM_WINDOW_UPSERT_SQL = f"""
WITH {FEED_CTE}
SELECT window_start, city, message_id, consumption_kwh, lat, lon, consumption_kwh > 3 AS alerting
FROM latest
"""


def stream_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in two batches, upsert the latest row per window and return the table."""
    messages = read_table(spark, data_dir, "feed_messages")
    job = CurrentWindows(spark, make_unique_path(spark, "upsert"))
    replay(job, messages, split_in_half(messages, "message_id"))
    return job.result()


SMOOTHED_CITY_SERIES_SQL = f"""
WITH {FEED_CTE}
SELECT city, window_start, consumption_kwh,
       list_reduce(list(consumption_kwh) OVER (PARTITION BY city ORDER BY window_start),
                   lambda smoothed, kwh: 0.2::DOUBLE * kwh + 0.8::DOUBLE * smoothed) AS smoothed_kwh
FROM latest
"""


def smoothed_city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each city's series with an exponentially weighted moving average."""
    return charts.smooth_series(read_feed(spark, data_dir))


DOWNSAMPLE_CHART_SQL = f"""
WITH {FEED_CTE},
points AS (
  SELECT city, window_start, time_bucket(INTERVAL 15 MINUTE, window_start) AS bucket_start,
         consumption_kwh
  FROM latest
)
FROM points WINDOW bucket AS (PARTITION BY city, bucket_start)
QUALIFY 1 IN (row_number() OVER (bucket ORDER BY window_start),
              row_number() OVER (bucket ORDER BY window_start DESC),
              row_number() OVER (bucket ORDER BY consumption_kwh, window_start),
              row_number() OVER (bucket ORDER BY consumption_kwh DESC, window_start))
"""


def downsample_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each city's series for plotting, preserving peaks and troughs."""
    return charts.downsample(read_feed(spark, data_dir))


EXPORT_FEED_SNAPSHOT_SQL = f"""
WITH {FEED_CTE}
SELECT window_start, city,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN concat_ws(', ', label, city,
         fields[3]::DECIMAL(38, 6), fields[4]::DECIMAL(38, 6), fields[5]::DECIMAL(38, 6))
       END AS line
FROM latest WHERE consumption_kwh > 0.1
"""


def export_feed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one line per window with its latest value, for late-joining subscribers."""
    return export_snapshot(
        read_feed(spark, data_dir), make_unique_path(spark, "snapshot")
    )
