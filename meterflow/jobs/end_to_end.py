"""Run the publisher, monitor and dashboard end to end, coupled only through their messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.defaults import ALERT_KWH
from meterflow.functions.numbers import round_for_comparison
from meterflow.jobs.publish import publish
from meterflow.sources.feed import parse_lines, filter_updates
from meterflow.sources.topics import stream_topics
from meterflow.streaming.monitor import HistoryMonitorJob


def run_end_to_end(
    readings: DataFrame, output_dir: str, alert_kwh: float = ALERT_KWH
) -> DataFrame:
    """Publish the readings, monitor their topics, and aggregate the archived feed lines by city.

    All messages are published before the monitor starts, so none are treated as late.
    """
    spark = readings.sparkSession
    publish(readings, f"{output_dir}/topics", f"{output_dir}/set_aside")
    monitor = HistoryMonitorJob(spark, f"{output_dir}/monitor")
    monitor.run(stream_topics(spark, f"{output_dir}/topics"))
    return (
        filter_updates(parse_lines(monitor.send()))
        .groupBy("city")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(round_for_comparison("consumption_kwh") > alert_kwh).alias(
                "n_alerts"
            ),
            F.avg("consumption_kwh").alias("avg_consumption"),
            F.max("window_start").alias("last_window"),
            F.max_by("consumption_kwh", "window_start").alias("last_kwh"),
        )
    )
