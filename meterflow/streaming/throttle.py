"""Rate-limit alerts per city so that operators are not notified faster than they can respond."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.analytics.alerts import alerts
from meterflow.analytics.charts import ARRIVAL_ORDER, chunk_by_arrival
from meterflow.defaults import ALERT_KWH
from meterflow.functions.times import MINUTE
from meterflow.operators.ordered import with_position
from meterflow.session import cached
from meterflow.sinks.batch_log import BatchLog
from meterflow.sources.feed import parse_lines
from meterflow.streaming.dashboard import UPDATE_SCHEMA
from meterflow.streaming.job import StreamJob


class AlertThrottle(StreamJob):
    """Logs an alert only if its window starts at least ``pause_seconds`` after that of the city's
    last logged alert.

    Whether an alert is sent depends on the previous sent alert, so each city must be scanned
    sequentially. However, only the first alert of a window can ever be sent. Alerts are therefore
    numbered in parallel and reduced to one per window, so the scan sees one row per minute in the
    batch, regardless of the city's message count. Per-city throttle state is saved every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = ALERT_KWH,
        pause_seconds: int = 10 * MINUTE,
    ):
        if pause_seconds <= 0:
            raise ValueError("The pause must be longer than zero.")
        super().__init__(spark, folder)
        self.threshold = threshold
        self.pause_seconds = pause_seconds
        self.sent = BatchLog(
            spark, f"{folder}/sent", f"{UPDATE_SCHEMA}, n_suppressed bigint"
        )
        self.pauses = BatchLog(
            spark,
            f"{folder}/pauses",
            "city string, last_sent timestamp, n_suppressed bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return alerts(parse_lines(stream), self.threshold).drop("alert_text")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_state_df = self.pauses.read_batch(batch_id - 1)
        with cached(batch_df):
            self.sent.append(self._select(batch_df, previous_state_df), batch_id)
            new_state_df = _update_throttle_state(
                previous_state_df, batch_df, self.sent.read_batch(batch_id)
            )
            self.pauses.append(new_state_df, batch_id)

    def result(self) -> DataFrame:
        return self.sent.read().drop("batch_id")

    def _select(self, candidates_df: DataFrame, state_df: DataFrame) -> DataFrame:
        first_per_window_df = (
            with_position(chunk_by_arrival(candidates_df), ["city"], ARRIVAL_ORDER)
            .groupBy("city", F.unix_seconds("window_start").alias("second"))
            .agg(
                F.min("position").alias("position"),
                F.min("message_id").alias("message_id"),
                F.min_by("consumption_kwh", "message_id").alias("consumption_kwh"),
            )
        )
        # Seed each city's scan with its last sent alert, which sorts before this batch's alerts.
        last_sent_df = state_df.select(
            "city",
            F.unix_seconds("last_sent").alias("second"),
            (-F.col("n_suppressed")).alias("position"),
            F.lit(0).cast("long").alias("message_id"),
            F.lit(0.0).alias("consumption_kwh"),
        )
        sorted_df = (
            first_per_window_df.unionByName(last_sent_df)
            .withColumn("n_suppressed", F.lit(0).cast("long"))
            .repartition("city")
            .sortWithinPartitions("city", "position")
        )
        return (
            sorted_df.mapInPandas(
                partial(_throttle_alerts, self.pause_seconds), sorted_df.schema
            )
            .where(F.col("position") > 0)
            .withColumn("window_start", F.timestamp_seconds("second"))
        )


def _throttle_alerts(
    pause_seconds: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield the alerts to send, in constant memory. Input must be sorted by city and position."""
    last_sent = None
    for pdf in batches:
        suppressed_counts = {}
        for alert in pdf.itertuples():
            is_new_city = last_sent is None or alert.city != last_sent.city
            if is_new_city or alert.second >= last_sent.second + pause_seconds:
                suppressed_counts[alert.Index] = (
                    0 if is_new_city else alert.position - last_sent.position - 1
                )
                last_sent = alert
        yield pdf.loc[list(suppressed_counts)].assign(
            n_suppressed=list(suppressed_counts.values())
        )


def _update_throttle_state(
    state_df: DataFrame, candidates_df: DataFrame, sent_df: DataFrame
) -> DataFrame:
    """Return each city's last sent window and the number of alerts suppressed since then."""
    increments_df = candidates_df.select("city", F.lit(1).alias("n_suppressed"))
    decrements_df = sent_df.select(
        "city",
        F.col("window_start").alias("last_sent"),
        (-1 - F.col("n_suppressed")).alias("n_suppressed"),
    )
    return (
        state_df.unionByName(increments_df, allowMissingColumns=True)
        .unionByName(decrements_df)
        .groupBy("city")
        .agg(
            F.max("last_sent").alias("last_sent"),
            F.sum("n_suppressed").alias("n_suppressed"),
        )
    )
