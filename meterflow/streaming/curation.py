"""The curation job: turns raw topic records into validated readings and per-minute city totals."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from meterflow.analytics.places import resolve_canonical_names
from meterflow.analytics.windows import is_mean_above
from meterflow.defaults import ALERT_KWH
from meterflow.functions.times import MINUTE, hour_label, period_start, seconds_between
from meterflow.operators.joins import join_lookup
from meterflow.session import (
    cached,
    materialize_to_parquet,
    run_concurrently,
    clone_session,
)
from meterflow.sinks.batch_log import BatchLog
from meterflow.sinks.merge_log import MergeLog
from meterflow.sinks.split_log import PartitionedBatchLog
from meterflow.sources.feed import WINDOW_KEY
from meterflow.sources.payloads import parse_payloads
from meterflow.sources.readings import PLAUSIBLE_KWH_RANGE
from meterflow.sources.tables import SCHEMAS
from meterflow.streaming.job import BackfillFirstJob

READING_KEY = ["meter_id", "event_time", "consumption_kwh", "city"]

# These settings let Spark read row counts from Parquet footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class CurationJob(BackfillFirstJob):
    """Validates records, normalizes city names, deduplicates, and aggregates by city and minute.

    Every record is either written to ``quarantine`` with its rejection reason and raw payload,
    appended to ``readings``, or dropped as a retry (a duplicate of a stored reading). The
    ``ledger`` records these counts for each batch, and the job fails if they do not reconcile.

    After the backfill, a record is late if its minute ended ``lateness_seconds`` or more before
    the latest event time accepted in earlier batches. Rejected records do not advance that time,
    so a meter whose clock runs ahead cannot close a window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cities: DataFrame,
        ahead_seconds: float = 5,
        lateness_seconds: float = MINUTE,
        threshold: float = ALERT_KWH,
    ):
        super().__init__(spark, folder)
        self.cities, self.threshold = cities, threshold
        self.ahead_seconds = ahead_seconds
        self.lateness_seconds = lateness_seconds
        self.quarantine, self.readings = _open_record_logs(spark, folder)
        self._counting = clone_session(spark, _AGGREGATE_PUSHDOWN_SETTINGS)
        self.minutes = MergeLog(
            spark,
            f"{folder}/minutes",
            "window_start timestamp, city string, n_records bigint, n_readings bigint,"
            " total_kwh double",
            _merge_minute_totals,
        )
        self.ledger = BatchLog(
            spark,
            f"{folder}/ledger",
            "n_records bigint, n_rejected bigint, n_readings bigint, n_retries bigint,"
            " clock_micros bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_payloads(stream, READING_KEY).withColumnRenamed("city", "spelling")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.has(batch_id):
            return
        previous_entry = (
            self.ledger.read_batch(batch_id - 1).first() if batch_id else None
        )
        max_event_micros = F.lit(
            previous_entry.clock_micros if previous_entry else None
        ).cast("long")
        with cached(batch):
            city_lookup, n_records = self._match_spellings(batch)
            normalized = join_lookup(
                batch, city_lookup.drop("count"), ["spelling"], counts=city_lookup
            )
            validated = normalized.withColumn("reason", self._reason(max_event_micros))
            accepted = (
                validated.filter(F.isnull("reason")).groupBy(*READING_KEY).count()
            )
            accepted = accepted.withColumn("hour", hour_label("event_time"))
            with cached(accepted), self._mark_new(accepted, batch_id) as (
                readings,
                stats,
            ):
                run_concurrently(
                    self.spark,
                    partial(
                        self.quarantine.append,
                        validated.filter(F.isnotnull("reason")),
                        batch_id,
                    ),
                    partial(self.readings.append, readings.filter("is_new"), batch_id),
                    partial(
                        self.minutes.append,
                        _compute_minute_contributions(readings),
                        batch_id,
                    ),
                )
        self._account_for(n_records, stats, max_event_micros, batch_id)

    def result(self) -> DataFrame:
        """Return one row per city and minute, with the mean of its deduplicated readings."""
        return (
            self.minutes.read()
            .withColumn("avg_consumption", F.col("total_kwh") / F.col("n_readings"))
            .withColumn("alerting", is_mean_above(self.threshold))
            .drop("total_kwh")
        )

    def _match_spellings(self, batch: DataFrame) -> tuple[DataFrame, int]:
        """Return each spelling's canonical name and record ``count``, and the total row count."""
        observation = Observation()
        city_lookup = resolve_canonical_names(
            batch.groupBy("spelling").count(), self.cities
        )
        city_lookup = materialize_to_parquet(
            city_lookup.observe(
                observation, F.zeroifnull(F.sum("count")).alias("n_records")
            )
        )
        return city_lookup, observation.get["n_records"]

    def _reason(self, max_event_micros: Column) -> Column:
        """Return the first matching rejection reason, or null for a valid record."""
        age_seconds = seconds_between(
            period_start("event_time", MINUTE), F.timestamp_micros(max_event_micros)
        )
        is_late = F.lit(not self.in_backlog) & (
            age_seconds >= MINUTE + self.lateness_seconds
        )
        return (
            F.when(~F.col("readable"), "unreadable")
            .when(F.isnull("event_time"), "no_time")
            .when(F.isnull("meter_id"), "no_meter")
            .when(F.isnull("spelling"), "no_city")
            .when(F.isnull("consumption_kwh"), "no_consumption")
            .when(
                seconds_between("appended_at", "event_time") > self.ahead_seconds,
                "clock_ahead",
            )
            .when(
                ~F.col("consumption_kwh").between(*PLAUSIBLE_KWH_RANGE), "implausible"
            )
            .when(F.isnull("city"), "unknown_city")
            .when(is_late, "late")
        )

    @contextmanager
    def _mark_new(
        self, accepted: DataFrame, batch_id: int
    ) -> Iterator[tuple[DataFrame, Row]]:
        """Add ``is_new`` by checking only readings from earlier batches in the same time range.

        Yields the readings and their ``_collect_batch_stats`` row. If none of their hour
        partitions exist yet, as at the start of a backfill, all readings are new and the second
        cache and aggregation are skipped.
        """
        readings = accepted.withColumn("is_new", F.lit(True))
        stats = _collect_batch_stats(readings)
        if not any(map(self.readings.has_value, stats.hours)):
            yield readings, stats
            return
        existing = (
            self.readings.read(stats.hours)
            .filter(F.col("batch_id") < batch_id)
            .filter(F.col("event_time") >= F.timestamp_micros(F.lit(stats.oldest)))
            .select(*READING_KEY, F.lit(False).alias("is_new"))
        )
        with cached(
            accepted.join(existing, READING_KEY, "left").fillna(True, ["is_new"])
        ) as readings:
            yield readings, _collect_batch_stats(readings)

    def _account_for(
        self, n_records: int, stats: Row, max_event_micros: Column, batch_id: int
    ) -> None:
        """Reconcile the input count with the stored rows and retries, then write the ledger row."""
        quarantine, readings = _open_record_logs(self._counting, self.folder)
        n_rejected = quarantine.read_batch(batch_id).count()
        n_stored = (
            readings.read(stats.hours).filter(F.col("batch_id") == batch_id).count()
        )
        n_retries = stats.retries
        new_max_micros = F.greatest(F.lit(stats.newest), max_event_micros)
        if (n_accounted := n_rejected + n_stored + n_retries) != n_records:
            raise RuntimeError(
                f"Batch {batch_id} has {n_records} records, not {n_accounted}."
            )
        ledger_columns = (
            F.lit(n).cast("long")
            for n in (n_records, n_rejected, n_stored, n_retries, new_max_micros)
        )
        one_row = self.spark.range(1, numPartitions=1)
        self.ledger.append(
            one_row.select(*ledger_columns).toDF(*self.ledger.schema.names), batch_id
        )


def _open_record_logs(
    spark: SparkSession, folder: str
) -> tuple[BatchLog, PartitionedBatchLog]:
    """Open the quarantine and validated readings logs in a job's folder."""
    quarantine = BatchLog(
        spark, f"{folder}/quarantine", f"{SCHEMAS['topic_records']}, reason string"
    )
    readings = PartitionedBatchLog(
        spark,
        f"{folder}/readings",
        "meter_id string, event_time timestamp, consumption_kwh double, city string, hour string",
        split_by="hour",
        outbox=f"{folder}/outbox",
    )
    return quarantine, readings


def _collect_batch_stats(readings: DataFrame) -> Row:
    """Collect the distinct hours, the event-time range in microseconds, and the retry count."""
    event_micros = F.unix_micros("event_time")
    return readings.agg(
        F.collect_set("hour").alias("hours"),
        F.min(event_micros).alias("oldest"),
        F.max(event_micros).alias("newest"),
        F.zeroifnull(F.sum(F.col("count") - F.col("is_new").cast("long"))).alias(
            "retries"
        ),
    ).first()


def _compute_minute_contributions(readings: DataFrame) -> DataFrame:
    """Compute each distinct reading's contribution to the totals for its city and minute."""
    return readings.select(
        period_start("event_time", MINUTE).alias("window_start"),
        "city",
        F.col("count").alias("n_records"),
        F.col("is_new").cast("long").alias("n_readings"),
        F.when(F.col("is_new"), F.col("consumption_kwh")).alias("total_kwh"),
    )


def _merge_minute_totals(minutes: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name) for name in ("n_records", "n_readings", "total_kwh")
    )
    return minutes.groupBy(*WINDOW_KEY).agg(*totals)
