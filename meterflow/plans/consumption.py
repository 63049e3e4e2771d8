"""Reports on consumption by meter, city and time."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import correlation, estimates, usage
from meterflow.jobs.loads import SpikeSummaries
from meterflow.plans.views import READINGS_CTE, RECORDS_CTE
from meterflow.session import make_unique_path
from meterflow.sources.readings import read_readings
from meterflow.sources.tables import read_table, stream_table
from meterflow.sources.topics import read_records
from meterflow.streaming.meters import PremisesLoad

METER_DAILY_USAGE_SQL = f"""
WITH {READINGS_CTE},
days AS (
  SELECT meter_id, event_time::DATE AS reading_date, count(*) AS n_readings,
         sum(consumption_kwh) AS total_kwh, max(consumption_kwh) AS peak_kwh,
         first(event_time ORDER BY consumption_kwh DESC, event_time) AS peak_time
  FROM corrected GROUP BY ALL
)
SELECT *, sum(total_kwh) OVER (PARTITION BY meter_id, date_trunc('month', reading_date)
                               ORDER BY reading_date) AS month_to_date_kwh
FROM days
"""


def meter_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's daily consumption, daily peak and month-to-date total."""
    return usage.compute_meter_daily_usage(read_readings(spark, data_dir))


CONSUMPTION_ROLLUP_SQL = f"""
WITH {READINGS_CTE},
dated AS (
  SELECT *, event_time::DATE AS reading_date, hour(event_time)::INT AS hour_of_day FROM corrected
)
SELECT CASE grouping(city, reading_date, hour_of_day)
         WHEN 0 THEN 'city_hour' WHEN 1 THEN 'city_day' WHEN 3 THEN 'city' WHEN 5 THEN 'day'
         ELSE 'all' END AS level,
       city, reading_date, hour_of_day, count(*) AS n_readings,
       count(DISTINCT meter_id) AS n_meters, sum(consumption_kwh) AS total_kwh,
       avg(consumption_kwh) AS avg_consumption
FROM dated GROUP BY GROUPING SETS (ROLLUP (city, reading_date, hour_of_day), reading_date)
HAVING count(*) > 0
"""


def consumption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up consumption and active meters by city, day and hour, including a grand total."""
    return usage.roll_up_usage(read_readings(spark, data_dir))


DAILY_PEAK_LOAD_SQL = f"""
WITH {READINGS_CTE},
hours AS (
  SELECT city, date_trunc('hour', event_time) AS hour_start, sum(consumption_kwh) AS kwh
  FROM corrected GROUP BY ALL
)
SELECT city, hour_start::DATE AS reading_date, count(*) AS n_hours, sum(kwh) AS total_kwh,
       first(hour_start ORDER BY round(kwh, 6) DESC, hour_start) AS peak_hour,
       first(kwh ORDER BY round(kwh, 6) DESC, hour_start) AS peak_kwh,
       if(peak_kwh > 1e-6, total_kwh / (24 * peak_kwh), NULL) AS load_factor
FROM hours GROUP BY city, reading_date
"""


def daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak hour and load factor per city and day."""
    return usage.compute_daily_peak_load(read_readings(spark, data_dir))


TOP_METERS_SQL = f"""
WITH {READINGS_CTE},
by_meter AS (
  SELECT city, event_time::DATE AS reading_date, meter_id, sum(consumption_kwh) AS total_kwh
  FROM corrected GROUP BY ALL
)
SELECT city, reading_date,
       (row_number() OVER (city_day ORDER BY round(total_kwh, 6) DESC, meter_id))::INT AS place,
       meter_id, total_kwh,
       if(sum(total_kwh) OVER city_day > 1e-6, total_kwh / sum(total_kwh) OVER city_day, NULL)
         AS share
FROM by_meter WINDOW city_day AS (PARTITION BY city, reading_date) QUALIFY place <= 10
"""


def top_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten meters by consumption per city and day."""
    return usage.top_meters(read_readings(spark, data_dir))


LOAD_PROFILE_SQL = f"""
WITH {READINGS_CTE}
SELECT meters.city, premises, isodow(event_time) >= 6 AS weekend,
       hour(event_time)::INT AS hour_of_day, count(*) AS n_readings,
       count(DISTINCT meter_id) AS n_meters, avg(consumption_kwh) AS avg_consumption,
       median(consumption_kwh) AS median_kwh
FROM attributed JOIN meters USING (meter_id) GROUP BY ALL
"""


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly weekday and weekend load profiles by city and premises type."""
    return usage.compute_load_profile(
        read_readings(spark, data_dir), read_table(spark, data_dir, "meters")
    )


STREAM_PREMISES_LOAD_SQL = f"""
WITH {READINGS_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, meters.meter_id IS NOT NULL AS registered,
       meters.city, premises, count(*) AS n_readings,
       count(*) FILTER (consumption_kwh > 3) AS n_high, avg(consumption_kwh) AS avg_consumption
FROM measured LEFT JOIN meters ON measured.meter_id = meters.meter_id GROUP BY ALL
"""


def stream_premises_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming readings into hourly consumption by city and premises type."""
    job = PremisesLoad(
        spark,
        make_unique_path(spark, "premises"),
        read_table(spark, data_dir, "meters"),
    )
    return job.run(stream_table(spark, data_dir, "meter_readings")).result()


_CITY_HOURS = f"""{READINGS_CTE},
hours AS (
  SELECT city, date_trunc('hour', event_time) AS hour_start, avg(consumption_kwh) AS kwh
  FROM measured GROUP BY ALL
)"""

WEEK_OVER_WEEK_SQL = f"""
WITH {_CITY_HOURS}
SELECT h.city, h.hour_start, h.kwh AS avg_consumption,
       d.kwh AS day_before_kwh, w.kwh AS week_before_kwh,
       if(d.kwh > 1e-6, h.kwh / d.kwh, NULL) AS day_ratio,
       if(w.kwh > 1e-6, h.kwh / w.kwh, NULL) AS week_ratio
FROM hours h
LEFT JOIN hours d
  ON d.city IS NOT DISTINCT FROM h.city AND d.hour_start = h.hour_start - INTERVAL 1 DAY
LEFT JOIN hours w
  ON w.city IS NOT DISTINCT FROM h.city AND w.hour_start = h.hour_start - INTERVAL 7 DAY
"""


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's hourly consumption with the same hour a day and a week earlier."""
    return usage.compare_week_over_week(read_readings(spark, data_dir))


CITY_CORRELATION_SQL = f"""
WITH {_CITY_HOURS},
listed AS (FROM hours SEMI JOIN cities USING (city))
SELECT a.city AS city_a, b.city AS city_b, count(*) AS n_hours,
       if(max(a.kwh) - min(a.kwh) > 1e-6 AND max(b.kwh) - min(b.kwh) > 1e-6,
          corr(a.kwh, b.kwh), NULL) AS correlation
FROM listed a JOIN listed b ON a.hour_start = b.hour_start AND a.city < b.city
GROUP BY ALL HAVING n_hours >= 24
"""


def city_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly consumption for each pair of cities."""
    cities = read_table(spark, data_dir, "cities")
    return correlation.compute_city_correlations(read_readings(spark, data_dir), cities)


MERGE_HISTORY_AND_LIVE_SQL = f"""
WITH {READINGS_CTE}, {RECORDS_CTE},
together AS (
  SELECT meter_id::VARCHAR AS meter_id, event_time, consumption_kwh, false AS live FROM attributed
  UNION ALL
  SELECT meter_id, event_time, consumption_kwh, true
  FROM timed WHERE meter_id IS NOT NULL AND consumption_kwh IS NOT NULL
)
SELECT meter_id, count(*) FILTER (NOT live) AS n_stored, count(*) FILTER (live) AS n_live,
       min(event_time) AS first_time, max(event_time) AS last_time,
       avg(consumption_kwh) AS avg_consumption
FROM together GROUP BY meter_id
"""


def merge_history_and_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each meter's history across the stored readings and the live topics."""
    return usage.summarise_meter_history(
        read_readings(spark, data_dir), read_records(spark, data_dir)
    )


EXACT_ACTIVE_METERS_SQL = f"""
WITH {READINGS_CTE}
SELECT city, date_trunc('hour', event_time) AS hour_start, count(*) AS n_readings,
       count(DISTINCT meter_id) AS approx_meters
FROM readings WHERE meter_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active meters per city and hour."""
    return estimates.estimate_active_meters(read_readings(spark, data_dir))


EXACT_ROLLING_SPIKING_METERS_SQL = f"""
WITH {READINGS_CTE},
spikes AS (
  SELECT city, event_time::DATE AS day, meter_id FROM attributed WHERE consumption_kwh > 3
),
days AS (SELECT DISTINCT city, day AS reading_date FROM spikes)
SELECT days.city, reading_date, count(*) AS n_spikes, count(DISTINCT meter_id) AS approx_meters
FROM days JOIN spikes
  ON days.city IS NOT DISTINCT FROM spikes.city AND day BETWEEN reading_date - 6 AND reading_date
GROUP BY ALL
"""


def approx_rolling_spiking_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's rolling 7-day count of spiking meters from stored daily sketches."""
    summaries = SpikeSummaries(spark, make_unique_path(spark, "spike-summaries"))
    summaries.load(read_readings(spark, data_dir), 1)
    return estimates.estimate_rolling_spiking_meters(summaries.read())


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of consumption per city and day."""
    return estimates.estimate_consumption_quantiles(read_readings(spark, data_dir))


APPROX_FREQUENT_SPIKERS_SQL = f"""
WITH {READINGS_CTE}
SELECT city, meter_id, (sum(count(*)) OVER (PARTITION BY city))::BIGINT AS city_spikes,
       count(*) AS approx_spikes
FROM attributed WHERE consumption_kwh > 3 GROUP BY city, meter_id
QUALIFY 50 * approx_spikes > city_spikes
"""


def approx_frequent_spikers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that account for more than 2% of their city's high readings."""
    return estimates.find_frequently_spiking_meters(read_readings(spark, data_dir))
