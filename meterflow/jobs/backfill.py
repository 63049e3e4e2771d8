"""The monitor's work done over stored history, where no reading is late."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.analytics.windows import spikes, compute_window_means
from meterflow.defaults import SPIKE_KWH
from meterflow.functions.times import utc_midnight, utc_date
from meterflow.sinks.partitioned_table import PartitionedTable
from meterflow.sources.feed import format_feed_line

SPIKE_SCHEMA = (
    "window_start timestamp, city string, n_readings bigint, avg_consumption double,"
    " avg_lat double, avg_lon double, line string, window_date date"
)


def get_spike_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, SPIKE_SCHEMA, split_by="window_date")


def backfill(
    readings: DataFrame,
    destination: str,
    threshold: float = SPIKE_KWH,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Store the spikes and feed lines of the UTC dates from ``first`` to ``last``.

    These dates are replaced, also where they no longer have a spike. Other dates stay as they are.
    Returns the whole table.
    """
    if first is not None:
        readings = readings.filter(F.col("event_time") >= utc_midnight(first))
    if last is not None:
        readings = readings.filter(
            F.col("event_time") < utc_midnight(last + timedelta(days=1))
        )
    found = spikes(compute_window_means(readings), threshold).withColumns(
        {"line": format_feed_line(), "window_date": utc_date("window_start")}
    )

    def in_range(day: str) -> bool:
        return (first is None or day >= str(first)) and (
            last is None or day <= str(last)
        )

    table = get_spike_table(readings.sparkSession, destination)
    table.replace(found, scope=in_range)
    return table.read()
