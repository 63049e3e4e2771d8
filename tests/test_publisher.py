"""Test the publisher's batch scan counts and failure recovery. All readings are synthetic."""

from unittest.mock import Mock

import pytest

from meterflow import files
from meterflow.jobs.publish import to_kafka_records
from meterflow.sinks.folders import create_empty_df
from meterflow.streaming.publisher import PublisherJob
from tests.builders import time_at, make_hourly_readings, make_reading, readings
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.test_physical_plans import ScanCounter


@pytest.fixture
def job(spark, folder) -> PublisherJob:
    return PublisherJob(spark, f"{folder}/job", f"{folder}/topics")


@pytest.fixture
def batch(spark):
    cities = ["Daule", "Daule", "Loja", "no topic", "no topic", "", None]
    rows = [make_reading(time_at(0), 1.0, city=city) for city in cities]
    return readings(spark, [*rows, make_reading(None, float("nan"), meter=None)])


@pytest.mark.parametrize(("rows_per_task", "passes"), [(1000, 2), (20, 3)])
def test_counting_batch_rows_needs_no_extra_scan(
    spark, job, monkeypatch, rows_per_task, passes
):
    monkeypatch.setattr("meterflow.streaming.publisher.ROWS_PER_TASK", rows_per_task)
    source = ScanCounter(make_hourly_readings(spark, 10, 10))
    for _ in range(2):
        job.write_batch(source.rows, 0)
    assert source.passes == passes
    assert job.result().count() == 100


def test_malformed_duplicate_and_empty_batches_are_published_or_quarantined(
    spark, job, batch
):
    batches = [
        create_empty_df(spark, batch.schema),
        batch,
        batch.limit(0),
        batch.filter("city IS NULL"),
    ]
    for batch_id, batch_df in enumerate(batches):
        job.write_batch(batch_df, batch_id)

    assert job.last_batch_id() == 3
    assert_rows_equal(
        job.result().select("topic", "payload"), to_sorted_rows(to_kafka_records(batch))
    )
    assert_rows_equal(
        job.set_aside.read().select("city", "batch_id"),
        [("no topic", 1), ("no topic", 1), ("", 1), (None, 1), (None, 3)],
    )


@pytest.mark.parametrize("place", ["/outbox/", "/topic=consumo_loja/", "/set_aside/"])
def test_batch_is_committed_only_after_all_writes_succeed(
    job, batch, monkeypatch, place
):
    original_rename = files.rename

    def rename_or_fail(spark, source, target):
        if place in target:
            raise OSError("disk full")
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(files, "rename", rename_or_fail)
        job.write_batch(batch, 0)
    assert (job.last_batch_id(), job.set_aside.read().count()) == (-1, 0)

    job.write_batch(batch, 0)
    assert (
        job.last_batch_id(),
        job.set_aside.read().count(),
        job.result().count(),
    ) == (0, 4, 4)


def test_batch_is_resent_to_broker_only_after_failure(
    spark, folder, batch, monkeypatch
):
    mock_send = Mock(side_effect=[ConnectionError, None])
    monkeypatch.setattr("meterflow.streaming.publisher.send_to_broker", mock_send)
    job = PublisherJob(spark, folder, "kafka://broker.invalid:9092")
    with pytest.raises(ConnectionError):
        job.write_batch(batch, 0)
    for _ in range(2):
        job.write_batch(batch, 0)
    assert (mock_send.call_count, job.set_aside.read().count()) == (2, 4)
