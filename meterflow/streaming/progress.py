"""Persistent per-batch metrics for windowed streams: input readings and dropped late updates."""

import json
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import StructType

from meterflow import files
from meterflow.sinks.folders import create_empty_df

_SCHEMA = "batch_id bigint, n_readings bigint, newest_micros bigint, n_dropped bigint"
_OBSERVATION_NAME = "readings"


def observe_readings(readings: DataFrame) -> DataFrame:
    """Attach observed metrics for each batch's reading count and maximum event time."""
    max_event_micros = F.max(F.unix_micros("event_time")).alias("newest_micros")
    return readings.observe(
        _OBSERVATION_NAME, F.count("*").alias("n_readings"), max_event_micros
    )


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per batch with readings. ``n_dropped`` counts updates to closed windows."""
    if not files.exists(spark, path):
        return create_empty_df(spark, StructType.fromDDL(_SCHEMA))
    return spark.read.schema(_SCHEMA).json(path)


class ProgressRecorder(StreamingQueryListener):
    """Persists per-batch progress metrics for the query named ``query_name`` while it runs.

    Spark reports progress just after committing a batch, so a crash at that point loses that
    batch's metrics.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._session, self._path = spark, path
        self.query_name = f"windows-{uuid.uuid4().hex}"
        self._run_id = None
        self.finished = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
        if progress.runId == self._run_id and metrics and metrics.n_readings:
            n_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            entry = {
                "batch_id": progress.batchId,
                **metrics.asDict(),
                "n_dropped": n_dropped,
            }
            path = f"{self._path}/{progress.batchId}.json"
            files.write_text(self._session, path, json.dumps(entry))

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            try:
                self._session.streams.removeListener(self)
            finally:
                self.finished.set()
