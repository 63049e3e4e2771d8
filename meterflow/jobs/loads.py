"""Persistent tables updated incrementally from numbered loads of readings.

Each table tracks the loads already applied, so reruns are idempotent. A load reads and rewrites
only the date partitions it affects.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.analytics.estimates import summarise_daily_spikes, merge_sketches
from meterflow.analytics.windows import compute_hourly_means
from meterflow.defaults import ALERT_KWH
from meterflow.functions.numbers import finite_or_null, pooled_mean
from meterflow.functions.times import utc_date
from meterflow.sinks.batch_log import BatchLog
from meterflow.sinks.folders import collect_partition_values
from meterflow.sinks.partitioned_table import PartitionedTable
from meterflow.sources.readings import FLAT_SCHEMA


class CleanReadings:
    """Readings deduplicated by meter and event time, accounting for resends and corrections."""

    KEY = ("meter_id", "event_time")
    # Keep the row that sorts highest by these columns, so results are independent of load order.
    PRECEDENCE = ("received_at", "consumption_kwh", "city", "lat", "lon")

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = f"{FLAT_SCHEMA}, n_received bigint, reading_date date"
        self.table = PartitionedTable(
            spark, f"{output_dir}/readings", schema, "reading_date"
        )
        self.quarantine = BatchLog(spark, f"{output_dir}/quarantine", FLAT_SCHEMA)

    def load(self, readings: DataFrame, number: int) -> None:
        """Upsert one load of readings, quarantining rows with a null meter ID or event time."""
        has_key = F.isnotnull("meter_id") & F.isnotnull("event_time")
        affected_dates = None
        if self.table.exists() and not self.quarantine.has(number):
            # Collect the date partitions to merge in the same pass as the quarantine write.
            dated_df = readings.withColumn(
                "reading_date", F.when(has_key, utc_date("event_time"))
            )
            write_quarantine = partial(self._quarantine_undated, number=number)
            affected_dates = collect_partition_values(
                dated_df, "reading_date", during=write_quarantine
            )
        else:
            self.quarantine.append(readings.filter(~has_key), number)
        numeric_cols = {
            name: finite_or_null(name) for name in ("consumption_kwh", "lat", "lon")
        }
        valid_df = readings.filter(has_key).withColumns(
            {
                **numeric_cols,
                "n_received": F.lit(1),
                "reading_date": utc_date("event_time"),
            }
        )
        self.table.merge(valid_df, self._winners, f"load-{number}", affected_dates)

    def read(self) -> DataFrame:
        return self.table.read().drop("reading_date")

    def _quarantine_undated(self, readings: DataFrame, number: int) -> None:
        self.quarantine.append(readings.filter(F.isnull("reading_date")), number)

    def _winners(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*self.KEY, "reading_date")
            .agg(
                F.max(F.struct(*self.PRECEDENCE)).alias("winner"),
                F.sum("n_received").alias("n_received"),
            )
            .select(*self.KEY, "winner.*", "n_received", "reading_date")
        )


class HourlyStats:
    """Hourly count, mean, minimum and maximum of readings per city, including late arrivals."""

    SCHEMA = (
        "hour_start timestamp, city string, n_readings bigint, avg_consumption double,"
        " min_kwh double, max_kwh double, last_load int, reading_date date"
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = PartitionedTable(
            spark, output_dir, self.SCHEMA, split_by="reading_date"
        )

    def load(self, readings: DataFrame, number: int) -> None:
        hourly_stats = compute_hourly_means(
            readings,
            "city",
            F.count("*").alias("n_readings"),
            F.min("consumption_kwh").alias("min_kwh"),
            F.max("consumption_kwh").alias("max_kwh"),
        ).withColumns(
            {"last_load": F.lit(number), "reading_date": utc_date("hour_start")}
        )
        self.table.merge(hourly_stats, self._pool, f"load-{number}")

    def read(self) -> DataFrame:
        return self.table.read().drop("reading_date")

    @staticmethod
    def _pool(hourly_stats: DataFrame) -> DataFrame:
        return hourly_stats.groupBy("hour_start", "city", "reading_date").agg(
            F.sum("n_readings").alias("n_readings"),
            pooled_mean("avg_consumption", "n_readings").alias("avg_consumption"),
            F.min("min_kwh").alias("min_kwh"),
            F.max("max_kwh").alias("max_kwh"),
            F.max("last_load").alias("last_load"),
        )


class SpikeSummaries:
    """Daily spike counts per city, with a bounded-size sketch of the meters that spiked."""

    SCHEMA = "city string, n_spikes bigint, meters binary, reading_date date"

    def __init__(
        self, spark: SparkSession, output_dir: str, threshold: float = ALERT_KWH
    ):
        self.threshold = threshold
        self.table = PartitionedTable(
            spark, output_dir, self.SCHEMA, split_by="reading_date"
        )

    def load(self, readings: DataFrame, number: int) -> None:
        summaries = summarise_daily_spikes(readings, self.threshold)
        self.table.merge(summaries, self._pool, f"load-{number}")

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _pool(summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("city", "reading_date").agg(
            F.sum("n_spikes").alias("n_spikes"),
            merge_sketches("meters").alias("meters"),
        )
