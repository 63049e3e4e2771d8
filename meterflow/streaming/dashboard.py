"""Streaming jobs that incrementally update the dashboard tables from feed messages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.analytics.alerts import alerts, is_alerting
from meterflow.analytics.charts import city_series, chunk_by_arrival, build_time_axis
from meterflow.analytics.maps import is_marker, markers
from meterflow.defaults import ALERT_KWH, CHARTED_CITIES
from meterflow.functions.numbers import format_mean_kwh
from meterflow.operators.ranking import latest_per_key
from meterflow.session import cached, run_concurrently
from meterflow.sinks.batch_log import BatchLog
from meterflow.sinks.merge_log import MergeLog
from meterflow.sources.feed import WINDOW_KEY, is_update, parse_lines, filter_updates
from meterflow.sources.tables import SCHEMAS
from meterflow.streaming.job import StatefulJob, StreamJob

UPDATE_SCHEMA = (
    "message_id bigint, city string, window_start timestamp, consumption_kwh double"
)

_COUNTERS = ("n_lines", "n_updates", "n_markers", "n_alerts", "total_kwh")


class Dashboard(StreamJob):
    """Builds the message log, time axis, series, markers, alerts and averages from the feed.

    Positions and averages continue from the per-city totals stored with the previous batch. A
    replayed batch starts from the same totals, so nothing is counted twice. With ``rounded``,
    values are compared with the threshold at six decimals, like the monitor's own means.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cities: Sequence[str] = CHARTED_CITIES,
        threshold: float = ALERT_KWH,
        rounded: bool = False,
    ):
        super().__init__(spark, folder)
        self.cities = list(cities)
        self.threshold = threshold
        self.rounded = rounded

        def open_log(name: str, schema: str) -> BatchLog:
            return BatchLog(spark, f"{folder}/{name}", schema)

        self.messages = open_log("messages", SCHEMAS["feed_messages"])
        self.axis = open_log("axis", "position bigint, message_id bigint, label string")
        self.series = open_log("series", f"position bigint, {UPDATE_SCHEMA}")
        self.markers = open_log(
            "markers",
            f"{UPDATE_SCHEMA}, lat double, lon double, time_label string, consumption_label string",
        )
        self.alerts = open_log("alerts", f"{UPDATE_SCHEMA}, alert_text string")
        self.averages = open_log(
            "averages", "city string, avg_consumption double, shown string"
        )
        self.totals = open_log(
            "totals",
            "city string, n_lines bigint, n_updates bigint, n_markers bigint, n_alerts bigint,"
            " total_kwh double, last_id bigint, last_time timestamp, last_kwh double,"
            " newest struct<window_start: timestamp, message_id: bigint, consumption_kwh: double>",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_lines(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        previous_totals = self.totals.read_batch(batch_id - 1)
        axis_length, series_lengths = self._lengths(previous_totals)
        position = F.col("position")
        with cached(batch):
            feed = chunk_by_arrival(batch)
            series = city_series(feed, self.cities)
            outputs = {
                self.messages: batch,
                self.axis: build_time_axis(feed).withColumn(
                    "position", position + axis_length
                ),
                self.series: series.withColumn("position", position + series_lengths),
                self.markers: markers(batch),
                self.alerts: alerts(batch, self.threshold, self.rounded),
                self.totals: self._add_to_totals(previous_totals, batch),
            }
            writes = (
                partial(table.append, df, batch_id) for table, df in outputs.items()
            )
            run_concurrently(self.spark, *writes)
        charted = self._summary(batch_id).filter("charted")
        formatted_averages = charted.withColumn(
            "shown", format_mean_kwh("avg_consumption")
        )
        self.averages.append(formatted_averages, batch_id)

    def result(self) -> DataFrame:
        """Return each city's counts and last update, plus the average for charted cities."""
        return self._summary(self.totals.last_batch_id())

    def figures(self) -> DataFrame:
        """Return the counts, average and latest window value for each city with an update."""
        totals = self.totals.read_batch(self.totals.last_batch_id())
        return totals.filter(F.col("n_updates") > 0).select(
            "city",
            "n_updates",
            "n_alerts",
            (F.col("total_kwh") / F.col("n_updates")).alias("avg_consumption"),
            F.col("newest.window_start").alias("last_window"),
            F.col("newest.consumption_kwh").alias("last_kwh"),
        )

    def _lengths(self, totals: DataFrame) -> tuple[int, Column]:
        """Return the current axis length and an expression for each row's city series length."""
        city_line_counts = [
            F.when(F.col("city") == city, F.col("n_lines")) for city in self.cities
        ]
        sums = (
            F.zeroifnull(F.sum(n_lines))
            for n_lines in (F.col("n_lines"), *city_line_counts)
        )
        axis_length, *series_lengths = totals.agg(*sums).first()
        return (
            axis_length,
            F.map_from_arrays(F.lit(self.cities), F.lit(series_lengths))[F.col("city")],
        )

    def _add_to_totals(self, previous_totals: DataFrame, feed: DataFrame) -> DataFrame:
        kwh = F.when(is_update(), F.col("consumption_kwh"))
        revision = F.struct("window_start", "message_id", "consumption_kwh")
        message_totals = feed.select(
            "city",
            F.isnotnull("line").cast("long").alias("n_lines"),
            is_update().cast("long").alias("n_updates"),
            is_marker().cast("long").alias("n_markers"),
            is_alerting(kwh, self.threshold, self.rounded)
            .cast("long")
            .alias("n_alerts"),
            kwh.alias("total_kwh"),
            F.when(is_update(), F.col("message_id")).alias("last_id"),
            F.col("window_start").alias("last_time"),
            kwh.alias("last_kwh"),
            F.when(is_update(), revision).alias("newest"),
        )
        return _merge_city_totals(previous_totals.unionByName(message_totals))

    def _summary(self, batch_id: int) -> DataFrame:
        charted_cities = self.spark.tvf.explode(F.lit(self.cities)).toDF("city")
        totals = self.totals.read_batch(batch_id).unionByName(
            charted_cities, allowMissingColumns=True
        )
        is_charted = F.col("city").isin(self.cities)
        average = F.zeroifnull(F.try_divide("total_kwh", "n_updates"))
        return (
            _merge_city_totals(totals)
            .filter(is_charted | (F.col("n_updates") > 0))
            .select(
                "city",
                is_charted.alias("charted"),
                "n_updates",
                "n_markers",
                "n_alerts",
                "last_time",
                "last_kwh",
                F.when(is_charted, average).alias("avg_consumption"),
            )
        )


def _merge_city_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("city").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNTERS),
        *(
            F.max_by(name, "last_id").alias(name)
            for name in ("last_id", "last_time", "last_kwh")
        ),
        F.max("newest").alias("newest"),
    )


class CityAverages(StatefulJob):
    """Maintains each city's running mean over all updates, writing the changed rows per batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "city string, n_updates bigint, avg_consumption double"
        self.changes = BatchLog(spark, f"{folder}/changes", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_updates(parse_lines(stream))
            .groupBy("city")
            .agg(
                F.count("*").alias("n_updates"),
                F.avg("consumption_kwh").alias("avg_consumption"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.changes.append(batch, batch_id)

    def result(self) -> DataFrame:
        return latest_per_key(self.changes.read(), ["city"], "batch_id").drop(
            "batch_id"
        )


class CurrentWindows(StreamJob):
    """Upserts one row per window and city, keeping the update with the highest message id."""

    SCHEMA = (
        "window_start timestamp, city string, message_id bigint, consumption_kwh double,"
        " lat double, lon double, alerting boolean"
    )

    def __init__(self, spark: SparkSession, folder: str, threshold: float = ALERT_KWH):
        super().__init__(spark, folder)
        self.threshold = threshold
        keep_latest = partial(latest_per_key, keys=WINDOW_KEY, version="message_id")
        self.windows = MergeLog(spark, f"{folder}/windows", self.SCHEMA, keep_latest)

    def transform(self, stream: DataFrame) -> DataFrame:
        exceeds_threshold = F.col("consumption_kwh") > self.threshold
        revisions = filter_updates(parse_lines(stream)).withColumn(
            "alerting", exceeds_threshold
        )
        return revisions.select(*self.windows.schema.names)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()
