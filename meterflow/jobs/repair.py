"""Backfill the monitor's stored windows with the readings it dropped as late."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.analytics.lateness import compute_delivery_clocks, is_window_closed
from meterflow.analytics.windows import pool_windows, compute_window_means
from meterflow.defaults import LATENESS, WINDOW_SIZE
from meterflow.functions.times import utc_date
from meterflow.operators.joins import join_lookup
from meterflow.sinks.batch_log import BatchLog
from meterflow.sinks.partitioned_table import PartitionedTable
from meterflow.sources.payloads import parse_payloads
from meterflow.sources.tables import SCHEMAS
from meterflow.streaming.monitor import WINDOW_SCHEMA, parse_monitored_readings


def find_late_records(
    records: DataFrame,
    delivery: Column,
    size: str = WINDOW_SIZE,
    lateness: str = LATENESS,
) -> DataFrame:
    """Return the records a monitor drops as late if deliveries run as consecutive micro-batches."""
    parsed = parse_payloads(records, ["event_time"]).withColumn("delivery", delivery)
    return (
        join_lookup(parsed, compute_delivery_clocks(parsed), ["delivery"])
        .filter(is_window_closed(F.window("event_time", size)["end"], lateness))
        .select(*records.columns)
    )


class WindowRepair:
    """Maintains a table of the monitor's final windows and a side table of late records.

    Alongside the corrected aggregates, each window stores ``streamed_avg``, the mean that
    subscribers saw, and ``n_late``, the number of readings backfilled since.
    """

    def __init__(self, spark: SparkSession, base_path: str, size: str = WINDOW_SIZE):
        self.size = size
        schema = (
            f"{WINDOW_SCHEMA}, n_late bigint, streamed_avg double, window_date date"
        )
        self.windows = PartitionedTable(
            spark, f"{base_path}/windows", schema, split_by="window_date"
        )
        self.late = BatchLog(spark, f"{base_path}/late", SCHEMAS["topic_records"])

    def store(self, streamed_windows: DataFrame) -> None:
        """Store the windows as emitted by the monitor."""
        audit_columns = {
            "n_late": F.lit(0).cast("long"),
            "streamed_avg": F.col("avg_consumption"),
        }
        self._merge(streamed_windows.withColumns(audit_columns), "monitor")

    def repair(self, late_records: DataFrame, number: int = 0) -> None:
        """Log late records and merge them into their windows. Idempotent per batch ``number``."""
        self.late.append(late_records, number)
        late_windows = compute_window_means(
            parse_monitored_readings(self.late.read_batch(number)), self.size
        )
        audit_columns = {
            "n_late": F.col("n_readings"),
            "streamed_avg": F.lit(None).cast("double"),
        }
        self._merge(late_windows.withColumns(audit_columns), f"repair-{number}")

    def repaired(self) -> DataFrame:
        """Return the windows that had late readings, with their means before and after repair."""
        return (
            self.windows.read()
            .filter(F.col("n_late") > 0)
            .select(
                "window_start",
                "city",
                (F.col("n_readings") - F.col("n_late")).alias("n_kept"),
                "n_late",
                "streamed_avg",
                F.col("avg_consumption").alias("repaired_avg"),
            )
        )

    def _merge(self, windows: DataFrame, load_id: str) -> None:
        self.windows.merge(
            windows.withColumn("window_date", utc_date("window_start")), _pool, load_id
        )


def _pool(windows: DataFrame) -> DataFrame:
    audit_aggs = (
        F.sum("n_late").alias("n_late"),
        F.max("streamed_avg").alias("streamed_avg"),
    )
    return pool_windows(windows, *audit_aggs).withColumn(
        "window_date", utc_date("window_start")
    )
