"""Queries for alerts, spike detection and threshold calibration."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import alerts, lateness, thresholds
from meterflow.plans.views import (
    DELIVERED_BY_SECOND_CTE,
    FEED_CTE,
    READINGS_CTE,
    RECORDS_CTE,
)
from meterflow.session import make_unique_path
from meterflow.sources.feed import read_feed
from meterflow.sources.payloads import parse_timestamped_readings
from meterflow.sources.readings import read_readings
from meterflow.sources.tables import read_table, stream_table
from meterflow.sources.topics import read_records, stream_records
from meterflow.streaming.spikes import RelativeSpikes, SpikeSessions
from meterflow.streaming.throttle import AlertThrottle

CONSUMPTION_ALERTS_SQL = f"""
WITH {FEED_CTE}
SELECT message_id, city, window_start, consumption_kwh,
       'Alerta: ' || city || ' - Consumo: ' || fields[3]::DECIMAL(38, 2) || ' kWh' AS alert_text
FROM updates WHERE consumption_kwh > 3
"""


def consumption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert with display text for every feed update above 3 kWh."""
    return alerts.alerts(read_feed(spark, data_dir))


STREAM_ALERT_THROTTLE_SQL = f"""
WITH RECURSIVE {FEED_CTE},
candidates AS MATERIALIZED (
  SELECT message_id, city, window_start, consumption_kwh,
         row_number() OVER (PARTITION BY city ORDER BY message_id) AS position
  FROM updates WHERE consumption_kwh > 3
),
sent AS (
  SELECT *, 0::BIGINT AS n_suppressed FROM candidates WHERE position = 1
  UNION ALL
  SELECT due.*, due.position - sent.position - 1
  FROM sent JOIN candidates due
    ON due.city = sent.city AND due.position > sent.position
   AND due.window_start >= sent.window_start + INTERVAL 10 MINUTE
  QUALIFY due.position = min(due.position) OVER (PARTITION BY due.city)
)
SELECT * EXCLUDE (position) FROM sent
"""


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle the alert stream to at most one alert per city every ten minutes."""
    job = AlertThrottle(spark, make_unique_path(spark, "throttle"))
    return job.run(stream_table(spark, data_dir, "feed_messages")).result()


ALERT_EPISODES_SQL = f"""
WITH {FEED_CTE},
marked AS (
  SELECT *, (window_start - lag(window_start) OVER (PARTITION BY city ORDER BY window_start)
             <= INTERVAL 1 MINUTE) IS NOT TRUE AS starts
  FROM latest WHERE consumption_kwh > 3
),
numbered AS (
  SELECT *, count_if(starts) OVER (PARTITION BY city ORDER BY window_start) AS episode FROM marked
)
SELECT city, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 1 MINUTE AS episode_end, count(*) AS n_windows,
       avg(consumption_kwh) AS avg_kwh, max(consumption_kwh) AS peak_kwh,
       first(window_start ORDER BY consumption_kwh DESC, window_start) AS peak_time
FROM numbered GROUP BY city, episode
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each city's consecutive alerting windows into episodes with duration and peak."""
    return alerts.find_alert_episodes(read_feed(spark, data_dir))


CITY_BLACKOUTS_SQL = f"""
WITH {RECORDS_CTE},
dark AS (
  SELECT city, window_start, count(*) AS n, sum(consumption_kwh) AS kwh,
         window_start - to_minutes(row_number() OVER (PARTITION BY city ORDER BY window_start))
           AS stretch
  FROM timed WHERE consumption_kwh IS NOT NULL GROUP BY city, window_start
  HAVING count(*) FILTER (consumption_kwh <= 0.12) >= 0.75 * count(*)
)
SELECT city, min(window_start) AS blackout_start,
       max(window_start) + INTERVAL 1 MINUTE AS blackout_end, count(*) AS n_minutes,
       sum(n)::BIGINT AS n_readings, sum(kwh) / sum(n) AS avg_consumption
FROM dark GROUP BY city, stretch HAVING n_minutes >= 3
"""


def city_blackouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of near-zero citywide consumption, which do not appear in the feed."""
    readings = parse_timestamped_readings(
        read_records(spark, data_dir), "city", "consumption_kwh"
    )
    return alerts.detect_blackouts(readings)


RETRACTED_ALERTS_SQL = f"""
WITH {FEED_CTE},
marked AS (
  SELECT *, max(message_id) FILTER (consumption_kwh > 3)
              OVER (PARTITION BY window_start, city) AS last_alert_id
  FROM updates
)
SELECT window_start, city, count(*) FILTER (consumption_kwh > 3) AS n_alerts,
       min(message_id) FILTER (consumption_kwh > 3) AS first_alert_id,
       max(consumption_kwh) AS peak_kwh,
       min(message_id) FILTER (message_id > last_alert_id) AS cleared_id,
       arg_max(consumption_kwh, message_id) AS final_kwh
FROM marked GROUP BY ALL HAVING n_alerts > 0 AND final_kwh <= 3
"""


def retracted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts invalidated by later revisions of the same window."""
    return alerts.find_retracted_alerts(read_feed(spark, data_dir))


UNRETRACTED_SPIKES_SQL = f"""
WITH {DELIVERED_BY_SECOND_CTE},
finals AS (
  SELECT window_start, city, avg(consumption_kwh) AS final_kwh
  FROM delivered WHERE NOT late GROUP BY ALL
)
SELECT window_start, city, count(*) AS n_pushed, make_timestamp(max(period) * 1000000) AS pushed_at,
       arg_max(avg_consumption, delivery) AS stale_kwh, final_kwh
FROM pushed JOIN finals USING (window_start, city) WHERE round(final_kwh, 6) <= 0.1 GROUP BY ALL
"""


def unretracted_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published spikes that later readings invalidated without subscribers being notified."""
    return lateness.find_unretracted_spikes(read_records(spark, data_dir))


ALERTS_BY_CITY_THRESHOLD_SQL = f"""
WITH {READINGS_CTE},
changes AS (
  SELECT * REPLACE (make_timestamp(epoch_us(valid_from)) AS valid_from) FROM alert_thresholds
  QUALIFY change_id = max(change_id) OVER (PARTITION BY city, valid_from)
),
in_force AS (
  SELECT window_start, minutes.city, avg_consumption,
         if(isfinite(threshold_kwh), threshold_kwh, 3) AS threshold_kwh, change_id
  FROM minutes ASOF LEFT JOIN changes ON minutes.city = changes.city AND window_start >= valid_from
)
FROM in_force WHERE round(avg_consumption, 6) > threshold_kwh
"""


def alerts_by_city_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-minute windows that exceeded the city's threshold in effect at the time."""
    threshold_changes = read_table(spark, data_dir, "alert_thresholds")
    return alerts.find_alerts_by_city_threshold(
        read_readings(spark, data_dir), threshold_changes
    )


SPIKE_CONTRIBUTORS_SQL = f"""
WITH {READINGS_CTE},
by_meter AS (
  SELECT date_trunc('minute', event_time) AS window_start, city, meter_id,
         sum(consumption_kwh) AS meter_kwh
  FROM attributed GROUP BY ALL
)
SELECT m.window_start, m.city,
       (row_number() OVER (PARTITION BY m.window_start, m.city
                           ORDER BY round(meter_kwh, 6) DESC, meter_id))::INT AS place,
       meter_id, meter_kwh, meter_kwh / total_kwh AS share, avg_consumption
FROM minutes m JOIN by_meter b
  ON m.window_start = b.window_start AND m.city IS NOT DISTINCT FROM b.city
WHERE round(avg_consumption, 6) > 3 QUALIFY place <= 3
"""


def spike_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three meters by consumption for each city and alerting window."""
    return alerts.spike_contributors(read_readings(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {READINGS_CTE},
tried AS (
  SELECT m.city, round(m.avg_consumption, 6) AS kwh,
         round(earlier.avg_consumption, 6) AS kwh_before,
         unnest([0.1, 1, 2, 3, 4, 5, 6, 7, 8]::DOUBLE[]) AS threshold_kwh
  FROM minutes m LEFT JOIN minutes earlier
    ON m.city IS NOT DISTINCT FROM earlier.city
   AND m.window_start = earlier.window_start + INTERVAL 1 MINUTE
)
SELECT city, threshold_kwh, count(*) AS n_windows, count(*) FILTER (kwh > threshold_kwh) AS n_above,
       n_above / n_windows AS share_above,
       count(*) FILTER (kwh > threshold_kwh AND (kwh_before > threshold_kwh) IS NOT TRUE)
         AS n_episodes
FROM tried GROUP BY city, threshold_kwh
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows and episodes that each candidate threshold would flag per city."""
    return thresholds.sweep_thresholds(read_readings(spark, data_dir))


CALIBRATE_THRESHOLDS_SQL = f"""
WITH RECURSIVE {READINGS_CTE},
windows AS MATERIALIZED (SELECT city, avg_consumption AS kwh FROM minutes),
steps AS (
  SELECT city, 0 AS step, count(*) AS n_kept, avg(kwh) AS mean_kwh, max(kwh) AS max_kwh,
         avg(kwh) + 3 * stddev_pop(kwh) AS threshold_kwh
  FROM windows GROUP BY city
  UNION ALL
  SELECT steps.city, step + 1, count(*), avg(kwh), max(kwh), avg(kwh) + 3 * stddev_pop(kwh)
  FROM steps JOIN windows ON steps.city IS NOT DISTINCT FROM windows.city
  WHERE max_kwh - threshold_kwh > 1e-6 AND kwh - threshold_kwh <= 1e-6
  GROUP BY steps.city, step
)
SELECT city, max(n_kept) AS n_windows, min(n_kept) AS n_kept, arg_max(mean_kwh, step) AS mean_kwh,
       arg_max(threshold_kwh, step) AS threshold_kwh, max(step) AS n_rounds
FROM steps GROUP BY city
"""


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate a spike threshold per city by sigma clipping until convergence."""
    return thresholds.calibrate(read_readings(spark, data_dir))


STREAM_SPIKE_SESSIONS_SQL = f"""
WITH {RECORDS_CTE},
marked AS (
  SELECT *, (event_time - lag(event_time) OVER (PARTITION BY meter_id ORDER BY event_time)
             <= INTERVAL 5 MINUTE) IS NOT TRUE AS starts
  FROM timed WHERE meter_id IS NOT NULL AND consumption_kwh > 3
),
numbered AS (
  SELECT *, count_if(starts) OVER (PARTITION BY meter_id ORDER BY event_time) AS spell FROM marked
)
SELECT meter_id, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS n_readings, avg(consumption_kwh) AS avg_consumption,
       max(consumption_kwh) AS max_kwh
FROM numbered GROUP BY meter_id, spell
"""


def stream_spike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each meter's high-consumption readings from the live topics."""
    job = SpikeSessions(spark, make_unique_path(spark, "sessions"))
    return job.run(stream_records(spark, data_dir)).result()


STREAM_RELATIVE_SPIKES_SQL = f"""
WITH {RECORDS_CTE}
SELECT topic, partition_id, record_offset, meter_id, city, window_start, consumption_kwh,
       avg(consumption_kwh) OVER (PARTITION BY city, window_start) AS avg_consumption
FROM timed WHERE city IS NOT NULL
QUALIFY consumption_kwh > 3 AND consumption_kwh - 2 * avg_consumption > 1e-5
"""


def stream_relative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high readings in the stream that exceed twice their city's mean for that minute."""
    job = RelativeSpikes(spark, make_unique_path(spark, "relative"))
    return job.run(stream_records(spark, data_dir)).result()
