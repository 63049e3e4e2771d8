"""Live views of the meter fleet: inactive meters and consumption by premises type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.defaults import ALERT_KWH
from meterflow.functions.numbers import pooled_mean
from meterflow.functions.times import HOUR, MINUTE, period_start, seconds_between
from meterflow.operators.joins import join_lookup
from meterflow.sinks.merge_log import MergeLog
from meterflow.sources.payloads import parse_payloads
from meterflow.sources.readings import filter_valid_readings
from meterflow.streaming.job import StreamJob


class MeterStatus(StreamJob):
    """Maintains each meter's latest reading and flags meters that have stopped reporting.

    Each batch writes one row per meter that it contains. Invalid records are grouped under a null
    meter id. They belong to no meter, but they still advance the latest broker timestamp.
    """

    SCHEMA = (
        "meter_id string, n_readings bigint, last_time timestamp, last_kwh double,"
        " last_heard timestamp"
    )

    def __init__(
        self, spark: SparkSession, folder: str, silent_seconds: int = 10 * MINUTE
    ):
        super().__init__(spark, folder)
        self.silent_seconds = silent_seconds
        self.status = MergeLog(spark, f"{folder}/status", self.SCHEMA, self._latest)

    def transform(self, stream: DataFrame) -> DataFrame:
        is_valid = F.isnotnull("event_time") & F.isnotnull("consumption_kwh")
        return parse_payloads(
            stream, ("event_time", "consumption_kwh", "meter_id")
        ).select(
            F.when(is_valid, F.col("meter_id")).alias("meter_id"),
            F.lit(1).alias("n_readings"),
            F.col("event_time").alias("last_time"),
            F.col("consumption_kwh").alias("last_kwh"),
            F.col("appended_at").alias("last_heard"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.status.append(batch, batch_id)

    def result(self) -> DataFrame:
        status = self.status.read()
        latest_broker_time = status.agg(F.max("last_heard")).scalar()
        return status.filter(F.isnotnull("meter_id")).withColumn(
            "silent",
            seconds_between("last_heard", latest_broker_time) > self.silent_seconds,
        )

    @staticmethod
    def _latest(status: DataFrame) -> DataFrame:
        latest_reading = F.max(F.struct("last_time", "last_kwh"))
        return status.groupBy("meter_id").agg(
            F.sum("n_readings").alias("n_readings"),
            latest_reading["last_time"].alias("last_time"),
            latest_reading["last_kwh"].alias("last_kwh"),
            F.max("last_heard").alias("last_heard"),
        )


class PremisesLoad(StreamJob):
    """Aggregates streaming readings into hourly consumption by registered city and premises type.

    Each batch is joined to the meter register, aggregated and merged into the stored hourly
    totals, so no reading is dropped as late and no streaming state accumulates.
    """

    KEY = ("hour_start", "registered", "city", "premises")
    SCHEMA = (
        "hour_start timestamp, registered boolean, city string, premises string,"
        " n_readings bigint, n_high bigint, avg_consumption double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        meters: DataFrame,
        threshold: float = ALERT_KWH,
    ):
        super().__init__(spark, folder)
        registered = F.lit(True).alias("registered")
        self.register = meters.select("meter_id", "city", "premises", registered)
        self.threshold = threshold
        self.load = MergeLog(spark, f"{folder}/load", self.SCHEMA, self._pool)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_readings(stream).select(
            "meter_id",
            period_start("event_time", HOUR).alias("hour_start"),
            F.lit(1).alias("n_readings"),
            (F.col("consumption_kwh") > self.threshold).cast("int").alias("n_high"),
            F.col("consumption_kwh").alias("avg_consumption"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        enriched = join_lookup(batch, self.register, ["meter_id"], "left").fillna(False)
        self.load.append(enriched, batch_id)

    def result(self) -> DataFrame:
        return self.load.read()

    def _pool(self, hourly_aggregates: DataFrame) -> DataFrame:
        return hourly_aggregates.groupBy(*self.KEY).agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_high").alias("n_high"),
            pooled_mean("avg_consumption", "n_readings").alias("avg_consumption"),
        )
