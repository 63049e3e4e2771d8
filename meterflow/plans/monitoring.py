"""Pipelines that publish readings to topics and aggregate them into monitoring windows."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.analytics import windows
from meterflow.defaults import CHARTED_TOPICS
from meterflow.jobs.backfill import backfill
from meterflow.jobs.end_to_end import run_end_to_end
from meterflow.jobs.live import run_live
from meterflow.jobs.publish import publish, read_published
from meterflow.jobs.repair import WindowRepair, find_late_records
from meterflow.plans.views import DELIVERED_CTE, READINGS_CTE, RECORDS_CTE
from meterflow.session import make_unique_path
from meterflow.sinks.mailbox import MessageLogSink
from meterflow.sinks.receivers import ConnectionFactory, to_subscribers, to_text_files
from meterflow.sources.feed import parse_window_columns
from meterflow.sources.payloads import READING_SCHEMA
from meterflow.sources.readings import read_readings
from meterflow.sources.tables import read_table
from meterflow.sources.topics import read_records, stream_records
from meterflow.streaming.curation import CurationJob
from meterflow.streaming.ingest import (
    RECORD_KEY,
    DistinctReadings,
    Ingest,
    SubscriptionJob,
)
from meterflow.streaming.job import drain
from meterflow.streaming.monitor import ClosedWindowJob, MonitorJob, SlidingAverage
from meterflow.streaming.publisher import PublisherJob
from meterflow.streaming.replay import DeliveryReplayer, arrival_period, replay

_WINDOW_MEAN = ("window_start", "city", "n_readings", "avg_consumption")

# Readings as they appear in published message payloads.
_PUBLISHED = f"""{READINGS_CTE},
published AS (
  SELECT event_time, meter_id, city, received_at,
         consumption_kwh::VARCHAR::DECIMAL(38, 2)::DOUBLE AS consumption_kwh,
         lat::VARCHAR::DECIMAL(38, 5)::DOUBLE AS lat, lon::VARCHAR::DECIMAL(38, 5)::DOUBLE AS lon
  FROM readings WHERE regexp_full_match(city, '[A-Za-z0-9._-]+') AND length(city) <= 241
)"""

_CARRIED = """'consumo_' || lower(city) AS topic,
  strftime(event_time, '%Y-%m-%d %H:%M:%S') AS time_text, consumption_kwh, meter_id, lat, lon, city
"""

PUBLISHED_VALUES_SQL = f"WITH {_PUBLISHED} SELECT {_CARRIED} FROM published"


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all readings to topic directories, then read back and decode the messages."""
    base_dir = make_unique_path(spark, "publish")
    publish(
        read_readings(spark, data_dir), f"{base_dir}/topics", f"{base_dir}/set_aside"
    )
    return _decode_messages(read_published(spark, f"{base_dir}/topics"))


STREAM_PUBLISHED_VALUES_SQL = f"""
WITH {_PUBLISHED}
SELECT if(received_at < DATE '2025-03-10', 1, 2) AS run, {_CARRIED} FROM published
"""


def stream_publish_readings(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2025, 3, 10, tzinfo=timezone.utc),
) -> DataFrame:
    """Stream readings to topics across a restart and return each message with its run number."""
    base_dir = make_unique_path(spark, "publisher")
    is_after_stop = (F.col("received_at") >= stopped_at).cast("int")
    replayer = DeliveryReplayer(read_readings(spark, data_dir), is_after_stop)

    def publish_delivery(delivery_id: int) -> PublisherJob:
        replayer.release(delivery_id)
        return PublisherJob(spark, f"{base_dir}/job", f"{base_dir}/topics").run(
            replayer.stream()
        )

    last_batch_before_stop = publish_delivery(0).last_batch_id()
    run_number = F.when(F.col("batch_id") <= last_batch_before_stop, 1).otherwise(2)
    return _decode_messages(publish_delivery(1).result(), run_number.alias("run"))


def _decode_messages(messages: DataFrame, *leading_columns: Column) -> DataFrame:
    """Return each message's payload as a string alongside its parsed fields."""
    return (
        messages.withColumn("payload", F.col("payload").cast("string"))
        .withColumn("message", F.from_json("payload", READING_SCHEMA))
        .select(
            *leading_columns,
            "topic",
            "payload",
            F.col("message.timestamp").alias("time_text"),
            F.col("message.consumption_kWh").alias("consumption_kwh"),
            F.col("message.meter_id").cast("long").alias("meter_id"),
            "message.location.*",
            "message.city",
        )
    )


MONITORED_SPIKES_SQL = f"""
WITH {RECORDS_CTE}
SELECT window_start, city, avg(consumption_kwh) AS avg_consumption,
       avg(lat) AS avg_lat, avg(lon) AS avg_lon
FROM timed GROUP BY ALL HAVING round(avg_consumption, 6) > 0.1
"""


def monitor_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor over all available records and read its spikes back from the archive."""
    monitor = _create_file_feed_monitor(spark).run(stream_records(spark, data_dir))
    return (
        monitor.result()
        .filter("is_spike")
        .select("window_start", "city", *windows.MEAN_COLUMNS, "line")
    )


MONITOR_RESTART_SQL = f"""
WITH {RECORDS_CTE},
runs AS (SELECT *, appended_at >= TIMESTAMP '2025-03-18 00:00:30' AS second_run FROM timed)
SELECT window_start, city, count(*) AS n_readings, avg(consumption_kwh) AS avg_consumption,
       count(DISTINCT second_run) AS n_revisions
FROM runs
WHERE (second_run AND window_start + INTERVAL 2 MINUTE
       <= (SELECT max(event_time) FROM runs WHERE NOT second_run)) IS NOT TRUE
GROUP BY ALL
"""


def monitor_restart(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2025, 3, 18, 0, 0, 30, tzinfo=timezone.utc),
) -> DataFrame:
    """Restart the monitor at the given broker time and return each window's latest revision."""
    records = read_records(spark, data_dir)
    replayer = DeliveryReplayer(
        records, (F.col("appended_at") >= stopped_at).cast("int")
    )
    monitor = _create_file_feed_monitor(spark)
    for delivery_id in replayer.numbers:
        replayer.release(delivery_id)
        monitor.run(replayer.stream())
    return (
        monitor.archive.read()
        .groupBy("window_start", "city")
        .agg(
            F.max_by("n_readings", "batch_id").alias("n_readings"),
            F.max_by("avg_consumption", "batch_id").alias("avg_consumption"),
            F.count("*").alias("n_revisions"),
        )
    )


def live_feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor as a long-running query and return its subscriber's message log.

    The query polls its topics indefinitely, so it is stopped explicitly once they are drained.
    """
    base_dir = make_unique_path(spark, "live")
    subscriber = MessageLogSink(spark, f"{base_dir}/mailbox")
    monitor = MonitorJob(spark, f"{base_dir}/monitor", subscriber)
    query = monitor.start(stream_records(spark, data_dir), every="100 milliseconds")
    try:
        drain(query)
    finally:
        query.stop()
    monitor.await_end(query)
    return subscriber.read().select("message_id", "batch_id", "line")


BROADCAST_VALUES_SQL = f"""
WITH {DELIVERED_CTE}
SELECT subscriber, delivery, window_start, city, avg_consumption, avg_lat, avg_lon
FROM (SELECT 'early' AS subscriber, * FROM pushed WHERE delivery <= 3
      UNION ALL SELECT 'late', * FROM pushed WHERE delivery >= 2)
"""


def broadcast_to_subscribers(
    spark: SparkSession, data_dir: str, early_until: int = 3, late_from: int = 2
) -> DataFrame:
    """Replay the monitor while one subscriber leaves and another joins; return their messages."""
    base_dir = make_unique_path(spark, "broadcast")
    sinks = {
        name: MessageLogSink(spark, f"{base_dir}/{name}") for name in ("early", "late")
    }

    def get_active_subscribers(batch_id: int) -> dict[str, ConnectionFactory]:
        is_active = {"early": batch_id <= early_until, "late": batch_id >= late_from}
        return {
            name: sink.connector(batch_id)
            for name, sink in sinks.items()
            if is_active[name]
        }

    monitor = MonitorJob(
        spark, f"{base_dir}/monitor", to_subscribers(get_active_subscribers)
    )
    replay(monitor, read_records(spark, data_dir), arrival_period())
    early, late = (
        sink.read().withColumn("subscriber", F.lit(n)) for n, sink in sinks.items()
    )
    received = early.union(late).withColumnsRenamed(
        {"batch_id": "delivery", "line": "message"}
    )
    return received.select(
        "subscriber", "delivery", *parse_window_columns("message"), "message"
    )


LIVE_DASHBOARD_SQL = f"""
WITH {DELIVERED_CTE},
sent AS (SELECT *, string_split(city || ', ' || avg_consumption, ', ') AS fields FROM pushed),
received AS (
  SELECT fields[1] AS city, try_cast(fields[2] AS DOUBLE) AS kwh, window_start, delivery FROM sent
)
SELECT city, count(*) AS n_updates, count(*) FILTER (round(kwh, 6) > 3) AS n_alerts,
       avg(kwh) AS avg_consumption, max(window_start) AS last_window,
       arg_max(kwh, (window_start, delivery)) AS last_kwh
FROM received WHERE isfinite(kwh) GROUP BY city
"""


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topics through the monitor and dashboard and return each city's metrics."""
    run_replay = partial(
        replay, rows=read_records(spark, data_dir), delivery=arrival_period()
    )
    return run_live(
        spark, make_unique_path(spark, "live-dashboard"), run_replay
    ).figures()


READINGS_TO_DASHBOARD_SQL = f"""
WITH {_PUBLISHED},
lines AS (
  SELECT date_trunc('minute', event_time) AS window_start, city, avg(consumption_kwh) AS kwh
  FROM published WHERE event_time IS NOT NULL
  GROUP BY ALL HAVING count(lat) > 0 AND count(lon) > 0 AND round(kwh, 6) > 0.1
)
SELECT city, count(*) AS n_lines, count(*) FILTER (round(kwh, 6) > 3) AS n_alerts,
       avg(kwh) AS avg_consumption, max(window_start) AS last_window,
       arg_max(kwh, window_start) AS last_kwh
FROM lines GROUP BY city
"""


def readings_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and monitor readings end to end, then summarise the emitted lines per city."""
    return run_end_to_end(
        read_readings(spark, data_dir), make_unique_path(spark, "end-to-end")
    )


INGEST_READINGS_SQL = f"""
WITH {RECORDS_CTE}
SELECT topic, partition_id, record_offset, event_time, consumption_kwh, meter_id, lat, lon, city,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN city IS NULL THEN 'no_city'
            WHEN consumption_kwh IS NULL THEN 'no_consumption'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
            ELSE 'ok' END AS status
FROM records
"""


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic stream into typed and quarantine tables and return each record's status."""
    job = Ingest(spark, make_unique_path(spark, "ingest"))
    return job.run(stream_records(spark, data_dir)).result()


SUBSCRIBE_CITY_TOPICS_SQL = f"""
WITH {RECORDS_CTE}
SELECT topic, partition_id, record_offset, event_time, consumption_kwh, meter_id, city
FROM timed WHERE topic IN ('consumo_samborondon', 'consumo_daule')
"""


def subscribe_city_topics(
    spark: SparkSession, data_dir: str, topics: tuple[str, ...] = CHARTED_TOPICS
) -> DataFrame:
    """Subscribe to the given topics as a single stream and return its readings."""
    records = stream_records(spark, data_dir, topics)
    job = SubscriptionJob(spark, make_unique_path(spark, "subscription")).run(records)
    return job.result().select(
        *RECORD_KEY, "event_time", "consumption_kwh", "meter_id", "city"
    )


STREAM_DISTINCT_READINGS_SQL = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT event_time, meter_id, consumption_kwh, lat, lon, city FROM timed
"""


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings from all topics, dropping duplicates caused by publisher retries."""
    job = DistinctReadings(spark, make_unique_path(spark, "distinct"))
    deduplicated = job.run(stream_records(spark, data_dir)).result()
    return deduplicated.select(
        "event_time", "meter_id", "consumption_kwh", "lat", "lon", "city"
    )


CURATE_LIVE_READINGS_SQL = f"""
WITH {RECORDS_CTE},
names AS (
  SELECT strip_accents(lower(trim(split_part(city, ',', 1), ' '))) AS folded, min(city) AS proper
  FROM cities GROUP BY folded
),
trusted AS (
  SELECT window_start, proper AS city, consumption_kwh, count(*) AS n
  FROM timed JOIN names ON strip_accents(lower(trim(split_part(timed.city, ',', 1), ' '))) = folded
  WHERE meter_id IS NOT NULL AND consumption_kwh BETWEEN 0 AND 100
    AND event_time <= appended_at + INTERVAL 5 SECOND
  GROUP BY window_start, proper, meter_id, event_time, consumption_kwh
)
SELECT window_start, city, sum(n)::BIGINT AS n_records, count(*) AS n_readings,
       avg(consumption_kwh) AS avg_consumption, round(avg_consumption, 6) > 3 AS alerting
FROM trusted GROUP BY window_start, city
"""


def curate_live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate records, normalise city names, deduplicate and aggregate by city and minute."""
    job = CurationJob(
        spark,
        make_unique_path(spark, "curation"),
        read_table(spark, data_dir, "cities"),
    )
    return job.run(stream_records(spark, data_dir)).result()


WINDOW_STATS_SQL = f"""
WITH {READINGS_CTE}
SELECT date_trunc('minute', event_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       strftime(window_start, '%Y-%m-%d %H:%M:%S') AS start_text, city,
       count(*) AS n_readings, count(consumption_kwh) AS n_values,
       avg(consumption_kwh) AS avg_consumption, avg(lat) AS avg_lat, avg(lon) AS avg_lon
FROM readings WHERE event_time IS NOT NULL GROUP BY window_start, city
"""


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean consumption and position per city and minute from the stored readings."""
    return windows.window_stats(read_readings(spark, data_dir))


BACKFILL_SPIKES_SQL = f"""
SELECT window_start, city, n_readings, avg_consumption, avg_lat, avg_lon
FROM ({WINDOW_STATS_SQL}) WHERE round(avg_consumption, 6) > 0.1
"""


def backfill_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the one-minute windows where a city's mean exceeded the threshold, with position."""
    spikes = backfill(
        read_readings(spark, data_dir), make_unique_path(spark, "backfill")
    )
    return spikes.drop("line", "window_date")


STREAM_WINDOW_REVISIONS_SQL = f"""
WITH {DELIVERED_CTE}
SELECT delivery, window_start, city, n_readings, avg_consumption FROM revisions
"""


def stream_window_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topics in 20-minute micro-batches and return every revision of each window."""
    monitor = MonitorJob(spark, make_unique_path(spark, "revisions"))
    replay(monitor, read_records(spark, data_dir), arrival_period())
    return monitor.archive.read().select(
        F.col("batch_id").alias("delivery"), *_WINDOW_MEAN
    )


STREAM_CLOSED_WINDOWS_SQL = f"""
WITH {DELIVERED_CTE}
SELECT window_start, city, count(*) AS n_readings, avg(consumption_kwh) AS avg_consumption
FROM delivered
WHERE NOT late AND window_start + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM timed)
GROUP BY ALL
"""


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topics in 20-minute micro-batches and return windows closed by the watermark."""
    job = ClosedWindowJob(spark, make_unique_path(spark, "closed"))
    replay(job, read_records(spark, data_dir), arrival_period(), flush=True)
    return job.result().select(*_WINDOW_MEAN)


REPAIR_LATE_WINDOWS_SQL = f"""
WITH {DELIVERED_CTE}
SELECT window_start, city, count(*) FILTER (NOT late) AS n_kept, count(*) FILTER (late) AS n_late,
       avg(consumption_kwh) FILTER (NOT late) AS streamed_avg, avg(consumption_kwh) AS repaired_avg
FROM delivered GROUP BY ALL HAVING n_late > 0
"""


def repair_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monitor, merge the late readings it dropped and return the corrected windows."""
    base_dir = make_unique_path(spark, "repair")
    records = read_records(spark, data_dir)
    monitor = MonitorJob(spark, f"{base_dir}/monitor")
    replay(monitor, records, arrival_period())

    job = WindowRepair(spark, base_dir)
    job.store(monitor.result())
    job.repair(find_late_records(records, arrival_period()))
    return job.repaired()


STREAM_SLIDING_AVERAGE_SQL = f"""
WITH {RECORDS_CTE},
spread AS (
  SELECT window_start - to_minutes(unnest(range(5))) AS window_start, city, consumption_kwh
  FROM timed WHERE consumption_kwh IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, city, count(*) AS n_readings,
       avg(consumption_kwh) AS avg_consumption, max(consumption_kwh) AS max_kwh
FROM spread GROUP BY ALL
"""


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and peak consumption per city over five-minute windows sliding every minute."""
    job = SlidingAverage(spark, make_unique_path(spark, "sliding"))
    return job.run(stream_records(spark, data_dir)).result()


def _create_file_feed_monitor(spark: SparkSession) -> MonitorJob:
    base_dir = make_unique_path(spark, "monitor")
    return MonitorJob(spark, base_dir, receiver=to_text_files(f"{base_dir}/feed"))
