"""Streaming spike detection: per-meter sessions and spikes relative to a city's per-minute mean.

These jobs never drop late readings. They keep their state in tables rather than in the state
store, and each batch appends only its own increment.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.analytics.windows import compute_minute_means
from meterflow.defaults import ALERT_KWH
from meterflow.functions.numbers import pooled_mean
from meterflow.functions.times import MINUTE, hour_label, period_index, period_start
from meterflow.operators.joins import join_lookup
from meterflow.operators.runs import find_runs, merge_spans, within
from meterflow.session import cached
from meterflow.sinks.batch_log import BatchLog
from meterflow.sinks.merge_log import MergeLog
from meterflow.sources.feed import WINDOW_KEY
from meterflow.sources.payloads import parse_timestamped_readings
from meterflow.sources.readings import filter_valid_with_meter_id, filter_valid_readings
from meterflow.streaming.ingest import RECORD_KEY
from meterflow.streaming.job import StreamJob


class SpikeSessions(StreamJob):
    """Groups each meter's high readings into sessions with no gap longer than ``gap_seconds``.

    Readings within one period of that length always share a session, so they are pre-aggregated
    before the shuffle, reducing a busy meter to a dozen rows per hour. Stored sessions are split
    at hour boundaries; ``result`` merges them.
    """

    SCHEMA = (
        "meter_id string, first_time timestamp, last_time timestamp, n_readings bigint,"
        " avg_consumption double, max_kwh double, hour string"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = ALERT_KWH,
        gap_seconds: int = 5 * MINUTE,
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.gap_seconds = gap_seconds
        self.sessions = MergeLog(
            spark, f"{folder}/sessions", self.SCHEMA, self._merge_by_hour
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        readings_df = filter_valid_with_meter_id(
            parse_timestamped_readings(stream, "meter_id", "consumption_kwh")
        )
        spikes_df = readings_df.filter(F.col("consumption_kwh") > self.threshold)
        return spikes_df.select("meter_id", "event_time", "consumption_kwh")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        period_stats_df = batch_df.groupBy(
            "meter_id",
            hour_label("event_time").alias("hour"),
            period_index("event_time", self.gap_seconds).alias("period"),
        ).agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("n_readings"),
            F.avg("consumption_kwh").alias("avg_consumption"),
            F.max("consumption_kwh").alias("max_kwh"),
        )
        self.sessions.append(period_stats_df, batch_id)

    def result(self) -> DataFrame:
        return find_runs(
            self.sessions.read(),
            ["meter_id"],
            within(self.gap_seconds),
            _session_aggregates(),
        )

    def _merge_by_hour(self, spans_df: DataFrame) -> DataFrame:
        return merge_spans(
            spans_df,
            ["meter_id", "hour"],
            within(self.gap_seconds),
            _session_aggregates(),
        )


def _session_aggregates() -> list[Column]:
    return [
        F.sum("n_readings").alias("n_readings"),
        pooled_mean("avg_consumption", "n_readings").alias("avg_consumption"),
        F.max("max_kwh").alias("max_kwh"),
    ]


class RelativeSpikes(StreamJob):
    """Flags high readings that also exceed ``factor`` times their city's mean for that minute.

    Any later reading can shift a mean and change which readings are flagged. The job stores the
    means and the candidate readings, and ``result`` evaluates against the current means.
    """

    MARGIN_KWH = 1e-5

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = ALERT_KWH,
        factor: float = 2.0,
    ):
        super().__init__(spark, folder)
        self.threshold, self.factor = threshold, factor
        self.candidates = BatchLog(
            spark,
            f"{folder}/candidates",
            "topic string, partition_id bigint, record_offset bigint, meter_id string,"
            " city string, window_start timestamp, consumption_kwh double",
        )
        self.means = MergeLog(
            spark,
            f"{folder}/means",
            "window_start timestamp, city string, n_readings bigint, avg_consumption double",
            _pool_means,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        columns = ("meter_id", "city", "consumption_kwh")
        readings_df = filter_valid_readings(
            parse_timestamped_readings(stream, *columns)
        ).filter(F.isnotnull("city"))
        return readings_df.select(*RECORD_KEY, "event_time", *columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            candidates_df = batch_df.filter(F.col("consumption_kwh") > self.threshold)
            self.candidates.append(
                candidates_df.withColumn(
                    "window_start", period_start("event_time", MINUTE)
                ),
                batch_id,
            )
            self.means.append(
                compute_minute_means(batch_df, F.count("*").alias("n_readings")),
                batch_id,
            )

    def result(self) -> DataFrame:
        means_df = self.means.read().select(*WINDOW_KEY, "avg_consumption")
        excess_kwh = F.col("consumption_kwh") - self.factor * F.col("avg_consumption")
        candidates_df = self.candidates.read().drop("batch_id")
        return join_lookup(candidates_df, means_df, WINDOW_KEY).filter(
            excess_kwh > self.MARGIN_KWH
        )


def _pool_means(means: DataFrame) -> DataFrame:
    return means.groupBy(*WINDOW_KEY).agg(
        F.sum("n_readings").alias("n_readings"),
        pooled_mean("avg_consumption", "n_readings").alias("avg_consumption"),
    )
