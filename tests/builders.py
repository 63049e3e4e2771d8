"""Builders for small test inputs. All meters, cities, payloads and feed lines are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterflow.sources.feed import parse_lines
from meterflow.sources.readings import flatten_location
from meterflow.sources.tables import SCHEMAS, stream_path

START = datetime(2025, 3, 3)


def time_at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the naive UTC datetime at the given offset from ``START``."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def as_utc(timestamp: datetime) -> datetime:
    return timestamp.replace(tzinfo=timezone.utc)


def make_reading(
    event_time, kwh, meter=1, city="Daule", lat=-1.5, lon=-79.5, received=None
) -> dict:
    return {
        "meter_id": meter,
        "event_time": event_time,
        "consumption_kwh": kwh,
        "location": {"lat": lat, "lon": lon},
        "city": city,
        "received_at": received or event_time or START,
    }


def payload(event_time, kwh, city="Daule", meter=1, lat=-1.5, lon=-79.5) -> bytes:
    fields = {
        "timestamp": None if event_time is None else str(event_time),
        "consumption_kWh": kwh,
        "meter_id": meter,
        "location": {"lat": lat, "lon": lon},
        "city": city,
    }
    return json.dumps(fields).encode()


def record(
    content: bytes | None, offset=0, appended=START, topic="consumo_daule", partition=0
):
    return {
        "topic": topic,
        "partition_id": partition,
        "record_offset": offset,
        "appended_at": appended,
        "payload": content,
    }


def line(window_start, city, kwh, lat=-1.5, lon=-79.5) -> str:
    return f"{window_start}, {city}, {kwh}, {lat}, {lon}"


def message(text: str | None, message_id: int) -> dict:
    return {"message_id": message_id, "received_at": START, "line": text}


def make_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the schema of the named source table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def readings(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return flatten_location(table(spark, "meter_readings", rows))


def make_hourly_readings(spark: SparkSession, n_meters: int, n_hours: int) -> DataFrame:
    """Build one reading per meter and hour from ``START``, with a different value each hour."""
    hourly_df = readings(
        spark, [make_reading(time_at(hours=hour), hour / 4) for hour in range(n_hours)]
    )
    return hourly_df.withColumn(
        "meter_id", F.explode(F.expr(f"sequence(1L, {n_meters}L)"))
    )


def feed(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of parsed feed messages, with message ids starting at 1."""
    messages = [
        message(text, message_id) for message_id, text in enumerate(lines, start=1)
    ]
    return parse_lines(table(spark, "feed_messages", messages))


class Inbox:
    """A file-source directory where tests write input batches for a streaming job."""

    def __init__(self, spark: SparkSession, folder: Path, name: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.count = 0
        folder.mkdir()

    def add(self, *items) -> DataFrame:
        """Write one file of payloads, lines or full rows, and return the directory as a stream."""
        make_row = record if self.name == "topic_records" else message
        rows = [
            item if isinstance(item, dict) else make_row(item, row_id)
            for row_id, item in enumerate(items, start=self.count + 1)
        ]
        self.count += len(rows)
        temp_path = self.folder / f"_{self.count}"
        pq.write_table(make_arrow_table(self.name, rows), temp_path)
        temp_path.rename(self.folder / f"{self.count}.parquet")
        return self.stream()

    def stream(self) -> DataFrame:
        return stream_path(self.spark, str(self.folder), self.name)
