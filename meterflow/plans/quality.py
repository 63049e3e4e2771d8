"""Data quality checks for meters, topics and the feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import anomalies, reporting, transport
from meterflow.plans.views import FEED_CTE, READINGS_CTE, RECORDS_CTE
from meterflow.session import make_unique_path
from meterflow.sources.feed import read_feed
from meterflow.sources.readings import read_readings
from meterflow.sources.tables import read_table
from meterflow.sources.topics import read_records, stream_records
from meterflow.streaming.meters import MeterStatus

_METER_HOURS = f"""{READINGS_CTE},
hours AS (
  SELECT meter_id, date_trunc('hour', event_time) AS hour_start, avg(consumption_kwh) AS kwh
  FROM attributed GROUP BY ALL
)"""

ROLLING_BASELINE_SPIKES_SQL = f"""
WITH {_METER_HOURS}
SELECT meter_id, hour_start, kwh AS avg_consumption, count(*) OVER baseline AS n_baseline,
       avg(kwh) OVER baseline AS baseline_kwh,
       baseline_kwh + 3 * stddev_samp(kwh) OVER baseline AS limit_kwh
FROM hours
WINDOW baseline AS (PARTITION BY meter_id ORDER BY hour_start
                    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY n_baseline >= 12 AND kwh - limit_kwh > 1e-6
"""


def rolling_baseline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a meter's consumption spiked above its rolling 24-hour baseline."""
    return anomalies.detect_rolling_baseline_spikes(read_readings(spark, data_dir))


ROBUST_OUTLIERS_SQL = f"""
WITH {READINGS_CTE},
centred AS (
  SELECT meter_id, event_time, consumption_kwh,
         median(consumption_kwh) OVER (PARTITION BY meter_id) AS median_kwh
  FROM attributed
)
SELECT *, median(abs(consumption_kwh - median_kwh)) OVER (PARTITION BY meter_id) AS mad_kwh,
       (consumption_kwh - median_kwh) / mad_kwh AS score
FROM centred QUALIFY mad_kwh > 1e-6 AND abs(consumption_kwh - median_kwh) - 6 * mad_kwh > 1e-6
"""


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers per meter by median absolute deviation, which is robust to extreme values."""
    return anomalies.robust_outliers(read_readings(spark, data_dir))


METER_LEVEL_SHIFTS_SQL = f"""
WITH {READINGS_CTE},
days AS (
  SELECT meter_id, event_time::DATE AS day, avg(consumption_kwh) AS kwh FROM attributed GROUP BY ALL
),
sides AS (
  SELECT meter_id, split.day AS shift_date,
         if(days.day < split.day, days.kwh, NULL) AS earlier,
         if(days.day >= split.day, days.kwh, NULL) AS later
  FROM days JOIN days split USING (meter_id)
)
SELECT meter_id, count(*) AS n_days, shift_date, avg(earlier) AS before_kwh, avg(later) AS after_kwh
FROM sides GROUP BY meter_id, shift_date HAVING count(earlier) >= 3 AND count(later) >= 3
QUALIFY row_number() OVER (
  PARTITION BY meter_id
  ORDER BY round(count(earlier) * var_pop(earlier) + count(later) * var_pop(later), 6),
           shift_date) = 1
"""


def meter_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each meter's daily mean consumption."""
    return anomalies.detect_level_shifts(read_readings(spark, data_dir))


STUCK_METERS_SQL = f"""
WITH {READINGS_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY event_time)
            - row_number() OVER (PARTITION BY meter_id, consumption_kwh ORDER BY event_time) AS run
  FROM corrected
)
SELECT meter_id, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS n_readings, consumption_kwh
FROM numbered GROUP BY meter_id, consumption_kwh, run HAVING n_readings >= 6
"""


def stuck_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive readings in which a meter reported the same value."""
    return anomalies.detect_stuck_meters(read_readings(spark, data_dir))


REPORTING_GAPS_SQL = f"""
WITH {READINGS_CTE}
SELECT meter_id, lag(event_time) OVER (PARTITION BY meter_id ORDER BY event_time) AS gap_start,
       event_time AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 AS gap_minutes,
       floor(gap_minutes / interval_minutes + 0.5)::BIGINT - 1 AS n_missed
FROM readings JOIN meters USING (meter_id) WHERE interval_minutes > 0 AND event_time IS NOT NULL
QUALIFY gap_minutes > 3::BIGINT * interval_minutes
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between readings that far exceed a registered meter's reporting interval."""
    meters = read_table(spark, data_dir, "meters")
    return reporting.find_reporting_gaps(read_readings(spark, data_dir), meters)


REPORTING_COMPLETENESS_SQL = f"""
WITH {READINGS_CTE},
expected AS (
  SELECT meter_id, city, 1440 // interval_minutes AS quota,
         DATE '2025-03-03' + unnest(range(14))::INT AS reading_date
  FROM meters WHERE interval_minutes BETWEEN 1 AND 1440
),
counts AS (
  SELECT meter_id, event_time::DATE AS reading_date, count(DISTINCT event_time) AS n
  FROM attributed GROUP BY ALL
)
SELECT city, reading_date, count(*) AS n_meters, count(*) - count(n) AS n_silent,
       sum(quota)::BIGINT AS n_expected, sum(least(coalesce(n, 0), quota))::BIGINT AS n_received,
       n_received / n_expected AS completeness
FROM expected LEFT JOIN counts USING (meter_id, reading_date) GROUP BY city, reading_date
"""


def reporting_completeness(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 3),
    last: date = date(2025, 3, 16),
) -> DataFrame:
    """Compare received with expected readings per city and day, and count non-reporting meters."""
    meters = read_table(spark, data_dir, "meters")
    return reporting.compute_completeness(
        read_readings(spark, data_dir), meters, first, last
    )


FILL_HOURLY_GAPS_SQL = f"""
WITH {_METER_HOURS},
steps AS (
  SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER in_order) AS step,
         lead(kwh) OVER in_order AS next_kwh
  FROM hours WINDOW in_order AS (PARTITION BY meter_id ORDER BY hour_start)
),
missing AS (SELECT *, unnest(range(1, step)) AS ahead FROM steps WHERE step <= 7)
SELECT meter_id, hour_start, kwh AS consumption_kwh, false AS estimated FROM hours
UNION ALL
SELECT meter_id, hour_start + to_hours(ahead), kwh + (next_kwh - kwh) * ahead / step, true
FROM missing
"""


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each meter to an hourly series, filling short gaps by linear interpolation."""
    return reporting.fill_hourly_gaps(read_readings(spark, data_dir))


STREAM_METER_STATUS_SQL = f"""
WITH {RECORDS_CTE}
SELECT meter_id, count(*) AS n_readings, max(event_time) AS last_time,
       first(consumption_kwh ORDER BY event_time DESC, consumption_kwh DESC) AS last_kwh,
       max(appended_at) AS last_heard,
       last_heard + INTERVAL 10 MINUTE < (SELECT max(appended_at) FROM records) AS silent
FROM timed WHERE meter_id IS NOT NULL AND consumption_kwh IS NOT NULL GROUP BY meter_id
"""


def stream_meter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's latest streamed reading and flag meters inactive for over ten minutes."""
    job = MeterStatus(spark, make_unique_path(spark, "status"))
    return job.run(stream_records(spark, data_dir)).result()


OFFSET_GAPS_SQL = """
SELECT topic, partition_id, lag(record_offset) OVER log + 1 AS first_missing,
       record_offset - 1 AS last_missing, record_offset - first_missing AS n_missing,
       make_timestamp(epoch_us(lag(appended_at) OVER log)) AS before_at,
       make_timestamp(epoch_us(appended_at)) AS after_at
FROM topic_records WINDOW log AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY n_missing > 0
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges of lost records, which the monitor silently skips."""
    return transport.offset_gaps(read_table(spark, data_dir, "topic_records"))


TOPIC_HEALTH_SQL = f"""
WITH {RECORDS_CTE},
delays AS (SELECT *, (epoch_us(appended_at) - epoch_us(event_time)) / 1e6 AS delay FROM records)
SELECT topic, date_trunc('minute', appended_at) AS minute_start, count(*) AS n_records,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes,
       count(*) FILTER (event_time IS NULL OR consumption_kwh IS NULL OR city IS NULL)
         AS n_unusable,
       count(*) FILTER (topic != 'consumo_' || lower(city)) AS n_misrouted,
       count(*) FILTER (delay > 60) AS n_delayed, max(delay) AS max_delay_seconds
FROM delays GROUP BY ALL
"""


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput, invalid payloads, misrouted readings and latency per topic and minute."""
    return transport.compute_topic_health(read_records(spark, data_dir))


LATENESS_TRADEOFF_SQL = f"""
WITH {RECORDS_CTE},
clocked AS (
  SELECT topic, window_start, max(event_time) OVER (
           ORDER BY date_trunc('minute', appended_at)
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS clock
  FROM timed
),
tried AS (SELECT *, unnest([0, 1, 2, 5, 15, 60]) AS allowance_minutes FROM clocked)
SELECT topic, allowance_minutes, count(*) AS n_readings,
       count(*) FILTER (window_start + to_minutes(1 + allowance_minutes) <= clock) AS n_lost,
       n_lost / n_readings AS lost_share
FROM tried GROUP BY topic, allowance_minutes
"""


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per topic that would be dropped under different watermark delays."""
    return transport.evaluate_lateness_tradeoff(read_records(spark, data_dir))


METER_CLOCK_FAULTS_SQL = f"""
WITH {READINGS_CTE},
leads AS (
  SELECT *, (epoch_us(event_time) - epoch_us(received_at)) / 1e6 AS seconds,
         seconds > 30 AS ahead, seconds < -30 * 86400 AS was_reset
  FROM readings WHERE meter_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT meter_id, count(*) AS n_readings, count(*) FILTER (ahead) AS n_ahead,
       count(*) FILTER (was_reset) AS n_reset, max(seconds) FILTER (ahead) AS max_ahead_seconds,
       max(received_at) FILTER (ahead OR was_reset) AS last_fault_at
FROM leads GROUP BY meter_id HAVING n_ahead + n_reset > 0
"""


def meter_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect meter clocks that ran ahead or reset, causing the monitor to drop readings as late."""
    return transport.detect_clock_faults(read_readings(spark, data_dir))


FEED_SETTLING_TIME_SQL = f"""
WITH {FEED_CTE},
revisions AS (
  SELECT window_start, city, min(received_at) AS received_at, count(*) - 1 AS repeats
  FROM updates GROUP BY window_start, city, consumption_kwh, lat, lon
),
windows AS (
  SELECT city, count(*) AS n, (epoch_us(min(received_at)) - epoch_us(window_start)) / 1e6 AS shown,
         (epoch_us(max(received_at)) - epoch_us(window_start)) / 1e6 AS settled,
         sum(repeats) AS repeats
  FROM revisions GROUP BY window_start, city
)
SELECT city, count(*) AS n_windows, avg(n) AS updates_per_window, avg(shown) AS avg_first_seconds,
       avg(settled) AS avg_settled_seconds, max(settled) AS max_settled_seconds,
       sum(repeats)::BIGINT AS n_repeats
FROM windows GROUP BY city
"""


def feed_settling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency of windows' first and final dashboard updates, per city."""
    return transport.compute_settling_time(read_feed(spark, data_dir))


RECONCILE_ARCHIVE_FEED_SQL = """
WITH archived AS (SELECT line, count(*) AS n FROM archive_lines GROUP BY line),
received AS (SELECT line, count(*) AS n FROM feed_messages GROUP BY line)
SELECT line, coalesce(archived.n, 0) AS n_archived, coalesce(received.n, 0) AS n_received,
       CASE WHEN n_received = 0 THEN 'not_received' WHEN n_archived = 0 THEN 'not_archived'
            ELSE 'count_differs' END AS status
FROM archived FULL JOIN received USING (line) WHERE line IS NOT NULL AND n_archived != n_received
"""


def reconcile_archive_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that are missing from the archive or the feed, or whose counts differ."""
    archive = read_table(spark, data_dir, "archive_lines")
    return transport.reconcile(archive, read_table(spark, data_dir, "feed_messages"))
