"""Data loss, latency and routing diagnostics for the pipeline from meters to dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.defaults import TOPIC_PREFIX
from meterflow.functions.names import city_topic
from meterflow.functions.times import (
    DAY,
    MINUTE,
    period_start,
    add_seconds,
    seconds_between,
)
from meterflow.operators.ordered import (
    chunk_by_day,
    chunk_by_quantile,
    with_running_aggregate,
    with_previous,
)
from meterflow.session import materialize
from meterflow.sources.feed import WINDOW_KEY, filter_updates
from meterflow.sources.payloads import parse_payloads, parse_timestamped_readings

ALLOWED_LATENESS_MINUTES = (0, 1, 2, 5, 15, 60)


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each topic partition."""
    partition_keys = ["topic", "partition_id"]
    offset = F.col("record_offset")
    previous_offset = F.col("previous.record_offset")
    chunked_records = chunk_by_quantile(
        records.select(*partition_keys, offset, "appended_at"), offset
    )
    return (
        with_previous(chunked_records, partition_keys, "record_offset", "appended_at")
        .filter(offset > previous_offset + 1)
        .select(
            *partition_keys,
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("n_missing"),
            F.col("previous.appended_at").alias("before_at"),
            F.col("appended_at").alias("after_at"),
        )
    )


def compute_topic_health(
    records: DataFrame, prefix: str = TOPIC_PREFIX, max_delay_seconds: float = 60
) -> DataFrame:
    """Report throughput, unusable and misrouted payloads, and delay by topic and arrival minute."""
    delay = seconds_between("event_time", "appended_at")
    is_unusable = (
        F.isnull("event_time") | F.isnull("consumption_kwh") | F.isnull("city")
    )
    return (
        parse_payloads(records, ("event_time", "consumption_kwh", "city"))
        .groupBy("topic", period_start("appended_at", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("n_records"),
            F.sum(F.zeroifnull(F.octet_length("payload"))).alias("n_bytes"),
            F.count_if(is_unusable).alias("n_unusable"),
            F.count_if(F.col("topic") != city_topic(prefix=prefix)).alias(
                "n_misrouted"
            ),
            F.count_if(delay > max_delay_seconds).alias("n_delayed"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def evaluate_lateness_tradeoff(
    records: DataFrame,
    allowed_lateness_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES,
) -> DataFrame:
    """Count the readings per topic that would be dropped as late for each allowed lateness.

    Simulates a monitor that runs one micro-batch per minute. Its watermark is the maximum event
    time received on any topic in earlier minutes, minus the allowed lateness. A reading is dropped
    if its one-minute window ends at or before the watermark.
    """
    arrivals = materialize(
        parse_timestamped_readings(records)
        .groupBy(
            "topic",
            period_start("appended_at", MINUTE).alias("arrival"),
            add_seconds(period_start("event_time", MINUTE), MINUTE).alias("window_end"),
        )
        .agg(F.count("*").alias("n_readings"), F.max("event_time").alias("newest"))
    )
    batch_max_times = arrivals.groupBy("arrival").agg(F.max("newest").alias("clock"))
    running_max_times = with_running_aggregate(
        chunk_by_day(batch_max_times, "arrival"),
        keys=[],
        order=["arrival"],
        aggregate=F.max,
        values={"clock": F.col("clock")},
        include_current=False,
    )

    def count_dropped(lateness_minutes: int) -> Column:
        is_late = seconds_between("window_end", "clock") >= lateness_minutes * MINUTE
        return F.struct(
            F.lit(lateness_minutes).alias("allowance_minutes"),
            F.sum(F.when(is_late, F.col("n_readings")).otherwise(0)).alias("n_lost"),
        )

    return (
        arrivals.join(running_max_times, "arrival")
        .groupBy("topic")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.array(*map(count_dropped, allowed_lateness_minutes)).alias("losses"),
        )
        .select("topic", "n_readings", F.inline("losses"))
        .withColumn("lost_share", F.col("n_lost") / F.col("n_readings"))
        .select("topic", "allowance_minutes", "n_readings", "n_lost", "lost_share")
    )


def detect_clock_faults(
    readings: DataFrame,
    max_ahead_seconds: float = 30,
    max_behind_seconds: float = 30 * DAY,
) -> DataFrame:
    """Find meters whose event times are too far ahead of or behind their arrival times.

    A clock that runs ahead advances the monitor's watermark and makes other meters' readings late.
    A clock that was reset makes the meter's own readings late.
    """
    clock_skew = seconds_between("received_at", "event_time")
    is_ahead = clock_skew > max_ahead_seconds
    is_reset = clock_skew < -max_behind_seconds
    return (
        readings.dropna(subset=["meter_id", "event_time"])
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(is_ahead).alias("n_ahead"),
            F.count_if(is_reset).alias("n_reset"),
            F.max(F.when(is_ahead, clock_skew)).alias("max_ahead_seconds"),
            F.max(F.when(is_ahead | is_reset, F.col("received_at"))).alias(
                "last_fault_at"
            ),
        )
        .filter(F.isnotnull("last_fault_at"))
    )


def compute_settling_time(feed: DataFrame) -> DataFrame:
    """Compute the latency from a window's start to its first and last update, per city.

    Lines that duplicate earlier values, such as replays after a restart, are not updates. They
    are counted in ``n_repeats`` and do not affect the latencies.
    """
    first_seen_latency = F.min(seconds_between("window_start", "received_at"))
    window_stats = (
        filter_updates(feed)
        .groupBy(*WINDOW_KEY, "consumption_kwh", "lat", "lon")
        .agg(first_seen_latency.alias("age"), (F.count("*") - 1).alias("n_repeats"))
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("n_updates"),
            F.sum("n_repeats").alias("n_repeats"),
            F.min("age").alias("first"),
            F.max("age").alias("last"),
        )
    )
    return window_stats.groupBy("city").agg(
        F.count("*").alias("n_windows"),
        F.avg("n_updates").alias("updates_per_window"),
        F.avg("first").alias("avg_first_seconds"),
        F.avg("last").alias("avg_settled_seconds"),
        F.max("last").alias("max_settled_seconds"),
        F.sum("n_repeats").alias("n_repeats"),
    )


def reconcile(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the lines whose counts differ between the archive and the received feed."""
    status = (
        F.when(F.col("n_received") == 0, "not_received")
        .when(F.col("n_archived") == 0, "not_archived")
        .otherwise("count_differs")
    )
    return (
        archive.select("line", F.lit(True).alias("archived"))
        .unionByName(messages.select("line", F.lit(False).alias("archived")))
        .filter(F.col("line").isNotNull())
        .groupBy("line")
        .agg(
            F.count_if("archived").alias("n_archived"),
            F.count_if(~F.col("archived")).alias("n_received"),
        )
        .filter(F.col("n_archived") != F.col("n_received"))
        .withColumn("status", status)
    )
