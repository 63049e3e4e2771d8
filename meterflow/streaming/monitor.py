"""Monitoring jobs that compute windowed means per city from streaming topic records."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterflow import files
from meterflow.analytics.windows import (
    compute_watermarked_means,
    is_mean_above,
    pool_windows,
    compute_window_means,
)
from meterflow.defaults import LATENESS, SPIKE_KWH, WINDOW_SIZE
from meterflow.functions.times import duration_micros
from meterflow.operators.ranking import latest_per_key
from meterflow.sinks.batch_log import BatchLog
from meterflow.sinks.merge_log import MergeLog
from meterflow.sinks.receivers import Receiver
from meterflow.sources.feed import WINDOW_KEY, format_feed_line
from meterflow.sources.payloads import parse_timestamped_readings
from meterflow.sources.readings import filter_valid_readings
from meterflow.streaming.job import BackfillFirstJob, StatefulJob, StreamJob
from meterflow.streaming.progress import (
    ProgressRecorder,
    observe_readings,
    read_progress,
)

WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, city string, n_readings bigint,"
    " n_values bigint, avg_consumption double, n_lats bigint, avg_lat double,"
    " n_lons bigint, avg_lon double"
)
ARCHIVE_SCHEMA = f"{WINDOW_SCHEMA}, is_spike boolean, line string"

# Timeout for receiving Spark's final progress events after a query terminates.
_REPORT_SECONDS = 60


def parse_monitored_readings(records: DataFrame) -> DataFrame:
    """Parse topic records into readings with the fields needed for window aggregation."""
    return parse_timestamped_readings(records, "city", "consumption_kwh", "lat", "lon")


class WindowJob(BackfillFirstJob, StatefulJob):
    """Maintains window means in the state store until event time is ``lateness`` past their end.

    No window closes during the backfill. Afterwards, a single synthetic event (a tick) advances
    Spark's watermark, so the result does not depend on how many batches the backfill took.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: str = WINDOW_SIZE,
        lateness: str = LATENESS,
    ):
        super().__init__(spark, folder)
        self.size, self.lateness = size, lateness
        self._ticks = f"{folder}/ticks"
        self._reports = f"{folder}/progress"
        self._recorder = None

    def transform(self, stream: DataFrame) -> DataFrame:
        files.make_folder(self.spark, self._ticks)
        ticks = self.spark.readStream.schema("micros bigint").json(self._ticks)
        return compute_watermarked_means(
            observe_readings(parse_monitored_readings(stream)),
            self.size,
            lateness=None if self.in_backlog else self.lateness,
            ticks=ticks.select(F.timestamp_micros("micros").alias("event_time")),
        )

    def progress(self) -> DataFrame:
        """Return per-batch counts of readings and of updates dropped by the watermark."""
        return read_progress(self.spark, self._reports)

    def dropped_as_late(self) -> int:
        """Return the number of window updates dropped by the watermark across all runs."""
        return self.progress().agg(F.sum("n_dropped")).first()[0] or 0

    def await_end(self, query: StreamingQuery) -> None:
        try:
            query.awaitTermination()
        finally:
            if not query.isActive:
                self._recorder.finished.wait(_REPORT_SECONDS)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        self._recorder = ProgressRecorder(self.spark, self._reports)
        self.spark.streams.addListener(self._recorder)
        return super()._launch(writer.queryName(self._recorder.query_name))

    def _end_backlog(self) -> None:
        tick_path = f"{self._ticks}/backlog.json"
        if files.exists(self.spark, self._reports) and not files.exists(
            self.spark, tick_path
        ):
            max_event_micros = self.progress().agg(F.max("newest_micros")).first()[0]
            files.write_text(
                self.spark, tick_path, json.dumps({"micros": max_event_micros})
            )


class MonitorJob(WindowJob):
    """Archives every window revision, then sends feed lines for those above the threshold.

    A window is resent whenever a batch updates it, until it closes. Revisions below the threshold
    are archived too; otherwise a window whose mean fell back would stay flagged as a spike.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        receiver: Receiver | None = None,
        size: str = WINDOW_SIZE,
        lateness: str = LATENESS,
        threshold: float = SPIKE_KWH,
    ):
        super().__init__(spark, folder, size, lateness)
        self.receiver = receiver
        self.threshold = threshold
        self.archive = BatchLog(spark, f"{folder}/archive", ARCHIVE_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return _flag_spikes(super().transform(stream), self.threshold)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.archive.append(batch, batch_id)
        if self.receiver is not None:
            self.receiver(_select_alert_lines(batch), batch_id)

    def result(self) -> DataFrame:
        """Return the latest archived revision of each window."""
        return latest_per_key(self.archive.read(), WINDOW_KEY, "batch_id")

    def sent_lines(self, streaming: bool = False) -> DataFrame:
        """Read all outgoing feed lines from the archive, as a batch or streaming DataFrame."""
        revisions = self.archive.stream() if streaming else self.archive.read()
        return _select_alert_lines(revisions).select("line")


class HistoryMonitorJob(StreamJob):
    """Monitors topics that hold bounded historical data, and sends each window once.

    No data is treated as late, and years of windows would not fit in the state store. Each batch's
    partial means are therefore written to a table, and ``send`` archives the feed lines once the
    topics have been consumed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: str = WINDOW_SIZE,
        threshold: float = SPIKE_KWH,
    ):
        super().__init__(spark, folder)
        self.size, self.threshold = size, threshold
        self.windows = MergeLog(spark, f"{folder}/windows", WINDOW_SCHEMA, pool_windows)
        self.archive = BatchLog(spark, f"{folder}/archive", "line string")

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_monitored_readings(stream).drop(*stream.columns)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.append(compute_window_means(batch, self.size), batch_id)

    def result(self) -> DataFrame:
        return _flag_spikes(self.windows.read(), self.threshold)

    def send(self) -> DataFrame:
        """Archive the lines of all windows above the threshold as a new batch and return it."""
        batch_id = self.archive.last_batch_id() + 1
        self.archive.append(_select_alert_lines(self.result()), batch_id)
        return self.archive.read_batch(batch_id)


def _flag_spikes(windows: DataFrame, threshold: float) -> DataFrame:
    is_spike = F.coalesce(is_mean_above(threshold), F.lit(False))
    return windows.withColumns({"is_spike": is_spike, "line": format_feed_line()})


def _select_alert_lines(revisions: DataFrame) -> DataFrame:
    return revisions.filter(F.col("is_spike") & F.isnotnull("line")).select(
        *WINDOW_KEY, "line"
    )


class ClosedWindowJob(WindowJob):
    """Writes each window once, after the watermark has finalized it."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: str = WINDOW_SIZE,
        lateness: str = LATENESS,
    ):
        super().__init__(spark, folder, size, lateness)
        self.windows = BatchLog(spark, f"{folder}/windows", WINDOW_SCHEMA)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


class SlidingAverage(StreamJob):
    """Maintains a sliding-window mean and maximum for each city.

    It stores one sum and maximum per ``step`` and builds the overlapping windows from those. Each
    reading is therefore processed once, none is dropped as late, and the state store is not used.
    """

    SCHEMA = "step_start timestamp, city string, n_readings bigint, total_kwh double, max_kwh double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: str = "5 minutes",
        step: str = "1 minute",
    ):
        if (
            spark.range(1)
            .select(duration_micros(size) % duration_micros(step))
            .first()[0]
        ):
            raise ValueError("The size of a window must be a whole number of steps.")
        super().__init__(spark, folder)
        self.size, self.step = size, step
        self.steps = MergeLog(spark, f"{folder}/steps", self.SCHEMA, self._pool_steps)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_readings(
            parse_timestamped_readings(stream, "city", "consumption_kwh")
        ).select(
            F.window("event_time", self.step)["start"].alias("step_start"),
            "city",
            F.lit(1).alias("n_readings"),
            F.col("consumption_kwh").alias("total_kwh"),
            F.col("consumption_kwh").alias("max_kwh"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.steps.append(batch, batch_id)

    def result(self) -> DataFrame:
        windows = self.steps.read().groupBy(
            F.window("step_start", self.size, self.step), "city"
        )
        return windows.agg(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.sum("n_readings").alias("n_readings"),
            (F.sum("total_kwh") / F.sum("n_readings")).alias("avg_consumption"),
            F.max("max_kwh").alias("max_kwh"),
        ).select(
            "window_start",
            "window_end",
            "city",
            "n_readings",
            "avg_consumption",
            "max_kwh",
        )

    @staticmethod
    def _pool_steps(step_aggregates: DataFrame) -> DataFrame:
        return step_aggregates.groupBy("step_start", "city").agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("total_kwh").alias("total_kwh"),
            F.max("max_kwh").alias("max_kwh"),
        )
