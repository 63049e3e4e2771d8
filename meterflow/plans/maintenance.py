"""Maintenance jobs for long-lived tables: migration, compaction and incremental loads."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.times import utc_midnight
from meterflow.jobs import archive, compaction
from meterflow.jobs.loads import CleanReadings, HourlyStats
from meterflow.plans.views import ARCHIVE_CTE, READINGS_CTE
from meterflow.session import make_unique_path
from meterflow.sources.readings import read_readings
from meterflow.sources.tables import read_table

MIGRATE_ARCHIVE_SQL = f"""
WITH {ARCHIVE_CTE}
SELECT window_start, city, consumption_kwh, lat, lon, count(*) AS n_copies,
       count(*) OVER (PARTITION BY window_start, city) AS n_versions
FROM updates GROUP BY window_start, city, consumption_kwh, lat, lon
"""


def migrate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the text archive to a typed, date-partitioned table, dropping restart duplicates."""
    lines = read_table(spark, data_dir, "archive_lines")
    return archive.migrate_archive(lines, make_unique_path(spark, "migration")).drop(
        "window_date"
    )


COMPACT_ARCHIVE_SQL = """
WITH batched AS (
  SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at, line,
         make_timestamp(epoch_us(received_at) // 300000000 * 300000000) AS batch_start
  FROM feed_messages
)
SELECT *, received_at::DATE AS archive_date, batch_start < max(batch_start) OVER () AS compacted
FROM batched
"""


def compact_archive(
    spark: SparkSession,
    data_dir: str,
    first_cut_off: datetime = datetime(2025, 3, 2, 0, 5, tzinfo=UTC),
) -> DataFrame:
    """Archive the feed in small batches, compact them in two runs and return the archived rows."""
    path = f"{make_unique_path(spark, 'compaction')}/archive"
    compaction.append_batches(read_table(spark, data_dir, "feed_messages"), path)
    compaction.compact(spark, path, before=first_cut_off)
    compaction.compact(spark, path)
    return compaction.read_archive(spark, path)


UPSERT_CORRECTED_READINGS_SQL = f"""
WITH {READINGS_CTE}
SELECT meter_id, event_time, consumption_kwh, lat, lon, city, received_at,
       count(*) OVER same_key AS n_received
FROM readings WHERE meter_id IS NOT NULL AND event_time IS NOT NULL
WINDOW same_key AS (PARTITION BY meter_id, event_time)
QUALIFY row_number() OVER (same_key ORDER BY received_at DESC, consumption_kwh DESC NULLS LAST,
                           city DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
"""


def upsert_corrected_readings(
    spark: SparkSession,
    data_dir: str,
    load_dates: Sequence[date] = (date(2025, 3, 10),),
) -> DataFrame:
    """Upsert readings in arrival order and return the latest row per meter and event time."""
    table = CleanReadings(spark, make_unique_path(spark, "clean-readings"))
    return _load_incrementally(table, read_readings(spark, data_dir), load_dates)


INCREMENTAL_HOURLY_STATS_SQL = f"""
WITH {READINGS_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, city, count(*) AS n_readings,
       avg(consumption_kwh) AS avg_consumption, min(consumption_kwh) AS min_kwh,
       max(consumption_kwh) AS max_kwh,
       max(CASE WHEN received_at < DATE '2025-03-08' THEN 1
                WHEN received_at < DATE '2025-03-13' THEN 2 ELSE 3 END) AS last_load
FROM measured GROUP BY ALL
"""


def incremental_hourly_stats(
    spark: SparkSession,
    data_dir: str,
    load_dates: Sequence[date] = (date(2025, 3, 8), date(2025, 3, 13)),
) -> DataFrame:
    """Load readings incrementally in arrival order and return hourly statistics per city."""
    table = HourlyStats(spark, make_unique_path(spark, "hourly-stats"))
    return _load_incrementally(table, read_readings(spark, data_dir), load_dates)


def _load_incrementally(
    table: CleanReadings | HourlyStats, readings: DataFrame, load_dates: Sequence[date]
) -> DataFrame:
    """Load the new readings received before each date, then the rest. Load IDs start at 1."""
    for load_id, load_date in enumerate(load_dates, start=1):
        is_before_cutoff = F.col("received_at") < utc_midnight(load_date)
        table.load(readings.filter(is_before_cutoff), load_id)
        readings = readings.filter(~is_before_cutoff)
    table.load(readings, len(load_dates) + 1)
    return table.read()
