"""Tests for publishing large batches to topics. All meters and cities are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from meterflow.jobs.publish import to_kafka_records
from meterflow.streaming.publisher import PublisherJob
from meterflow.streaming.replay import DeliveryReplayer
from tests.builders import time_at, make_hourly_readings, make_reading, readings
from tests.comparison import assert_rows_equal, to_sorted_rows


def test_single_file_backlog_is_published_with_bounded_task_size(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("meterflow.session.ROWS_PER_TASK", 200)
    monkeypatch.setattr("meterflow.streaming.publisher.ROWS_PER_TASK", 200)
    extra_rows = [
        make_reading(time_at(0), 1.0, city=city)
        for city in ("Goratrin", "Goratrin", "no topic", None)
    ]
    readings_df = (
        make_hourly_readings(spark, 100, 48)
        .unionByName(readings(spark, extra_rows))
        .coalesce(1)
    )
    replayer = DeliveryReplayer(readings_df, F.lit(0))
    replayer.release(0)
    job = PublisherJob(spark, f"{folder}/job", f"{folder}/topics").run(
        replayer.stream()
    )

    output_files = Path(job.destination).rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in output_files) < 400
    assert_rows_equal(
        job.result().select("topic", "payload"),
        to_sorted_rows(to_kafka_records(readings_df)),
    )
    assert job.set_aside.read().count() == 2


def test_few_deliveries_use_concurrent_writers_to_avoid_sorting(spark, monkeypatch):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(writer, path):
        writer_limits.append(int(spark.conf.get(config_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    replayer = DeliveryReplayer(
        make_hourly_readings(spark, 6, 4), F.col("meter_id") % 3
    )
    assert replayer.numbers == [0, 1, 2]
    assert min(writer_limits) > 3
    assert spark.conf.get(config_key) == "0"
