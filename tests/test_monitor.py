"""Tests of the monitor: window revisions, late data, restarts, receivers and sources."""

import time
import uuid
from contextlib import contextmanager
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meterflow.jobs.publish import publish
from meterflow.jobs.repair import WindowRepair, find_late_records
from meterflow.sinks.receivers import FeedLog, to_all, to_connection, to_text_files
from meterflow.sources.topics import (
    from_kafka,
    build_kafka_options,
    union_sources,
    stream_topics,
)
from meterflow.streaming.dashboard import CityAverages
from meterflow.streaming.ingest import SubscriptionJob
from meterflow.streaming.job import drain
from meterflow.streaming.monitor import (
    ClosedWindowJob,
    HistoryMonitorJob,
    MonitorJob,
    SlidingAverage,
)
from meterflow.streaming.replay import replay
from tests.builders import (
    START,
    Inbox,
    time_at,
    line,
    payload,
    make_reading,
    readings,
    record,
    table,
    as_utc,
)
from tests.comparison import assert_rows_equal, to_sorted_rows

MEAN_COLUMNS = ("window_start", "city", "avg_consumption")

# Six micro-batches of (seconds after the start, kWh, city).
INPUT_BATCHES = [
    [(10, 2, "A"), (20, 0.125, "B"), (None, 9, "A")],
    [(59, 4, "A"), (30, 0, "B"), (60, 5, "A")],
    [(210, 6, "A")],
    [(40, 9, "A")],
    [(50, 8, "A"), (55, 1, "C"), (130, 7, "A")],
    [(220, 6, "A")],
]


@pytest.fixture
def delivered(spark):
    """Return INPUT_BATCHES as topic records, using the batch index as the partition ID."""
    rows = [
        record(
            payload(second and time_at(seconds=second), kwh, city), partition=batch_id
        )
        for batch_id, batch in enumerate(INPUT_BATCHES)
        for second, kwh, city in batch
    ]
    return table(spark, "topic_records", rows)


def test_windows_are_revised_until_closed_and_can_then_be_repaired(
    spark, folder, delivered
):
    log = FeedLog(spark, f"{folder}/feed")
    monitor = MonitorJob(spark, folder, receiver=log)
    replay(monitor, delivered, F.col("partition_id"))

    revisions = [
        (0, time_at(0), "A", 2.0),
        (0, time_at(0), "B", 0.125),
        (1, time_at(0), "A", 3.0),
        (1, time_at(0), "B", 0.0625),
        (1, time_at(1), "A", 5.0),
        (2, time_at(3), "A", 6.0),
        (3, time_at(0), "A", 5.0),
        (4, time_at(2), "A", 7.0),
        (5, time_at(3), "A", 6.0),
    ]
    assert_rows_equal(
        monitor.archive.read().select("batch_id", *MEAN_COLUMNS), revisions
    )
    received = [row.line for row in log.messages.read().orderBy("message_id").collect()]
    assert received == [
        line(*revision[1:]) for revision in revisions if revision[3] > 0.1
    ]

    job = WindowRepair(spark, folder)
    for _ in range(2):
        job.store(monitor.result())
        job.repair(find_late_records(delivered, F.col("partition_id")))
        assert_rows_equal(
            job.repaired(),
            [(time_at(0), "A", 3, 1, 5.0, 5.75), (time_at(0), "C", 0, 1, None, 1.0)],
        )
        assert (job.windows.read().count(), job.late.read().count()) == (6, 2)


def test_closed_windows_are_written_once(spark, folder, delivered):
    job = ClosedWindowJob(spark, folder)
    replay(job, delivered, F.col("partition_id"), flush=True)
    closed_windows = [
        (time_at(0), "A", 5.0),
        (time_at(0), "B", 0.0625),
        (time_at(1), "A", 5.0),
    ]
    assert_rows_equal(job.result().select(*MEAN_COLUMNS), closed_windows)


def test_restart_resumes_open_windows_without_reprocessing(spark, folder, topics):
    MonitorJob(spark, folder).run(
        topics.add(payload(time_at(0), 1), payload(time_at(5), 2))
    )
    monitor = MonitorJob(spark, folder)
    query = monitor.start(topics.add(payload(time_at(0), 9), payload(time_at(5), 4)))
    monitor.await_end(query)

    assert sum(progress.numInputRows for progress in query.recentProgress) == 2
    assert MonitorJob(spark, folder).dropped_as_late() == 1
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert_rows_equal(
        monitor.result().select(*MEAN_COLUMNS),
        [(time_at(0), "Daule", 1.0), (time_at(5), "Daule", 3.0)],
    )

    archived = to_sorted_rows(monitor.archive.read())
    assert_rows_equal(monitor.run(topics.stream()).archive.read(), archived)


def test_failed_push_is_retried_without_duplicating_archive_rows(spark, folder, topics):
    def failing_receiver(lines_df, batch_id):
        raise ConnectionError("the relay is down")

    log = FeedLog(spark, f"{folder}/log")
    stream = topics.add(
        payload(time_at(0), 2),
        payload(time_at(0), 0.1, "Low"),
        payload(time_at(0), 2, None),
    )
    with pytest.raises(StreamingQueryException, match="the relay is down"):
        MonitorJob(spark, folder, to_all(log, failing_receiver)).run(stream)
    assert MonitorJob(spark, folder).archive.read().count() == 3

    monitor = MonitorJob(
        spark, folder, to_all(log, to_text_files(f"{folder}/feed"))
    ).run(stream)
    assert monitor.archive.read().count() == 3
    expected_lines = [(line(time_at(0), "Daule", 2.0),)]
    assert_rows_equal(spark.read.text(f"{folder}/feed"), expected_lines)
    assert_rows_equal(log.messages.read().select("line"), expected_lines)

    monitor.run(topics.add(payload(time_at(0), 4)))
    assert_rows_equal(
        monitor.sent_lines(), [*expected_lines, (line(time_at(0), "Daule", 3.0),)]
    )


def test_downstream_job_can_stream_from_archive(spark, folder, topics):
    monitor = MonitorJob(spark, f"{folder}/monitor")
    average_job = CityAverages(spark, folder)
    assert average_job.run(monitor.sent_lines(streaming=True)).result().count() == 0
    for kwh in (2, 4):
        monitor.run(
            topics.add(payload(time_at(0), kwh), payload(time_at(0), 0.1, "Low"))
        )
        average_job.run(monitor.sent_lines(streaming=True))
    assert_rows_equal(
        average_job.changes.read(), [("Daule", 1, 2.0, 0), ("Daule", 2, 2.5, 1)]
    )


def test_reader_options_can_limit_batch_size(spark, folder):
    rows = [make_reading(time_at(0), 1.0, city=city) for city in ("Daule", "Loja")]
    publish(readings(spark, rows), f"{folder}/topics", f"{folder}/aside")
    stream = stream_topics(spark, f"{folder}/topics", maxFilesPerTrigger="1")
    assert_rows_equal(
        SubscriptionJob(spark, folder).run(stream).result().select("batch_id"),
        [(0,), (1,)],
    )


@pytest.mark.parametrize("kind", [MonitorJob, ClosedWindowJob])
def test_multi_batch_backlog_is_not_dropped_as_late(spark, folder, kind):
    rows = [
        make_reading(time_at(minute), 1.0 + minute, city=city)
        for city in "ABCD"
        for minute in (0, 30)
    ]
    publish(readings(spark, rows).coalesce(1), f"{folder}/topics", f"{folder}/aside")
    stream = stream_topics(spark, f"{folder}/topics", maxFilesPerTrigger="1")
    job = kind(spark, folder).run(stream)
    minutes = (0, 30) if kind is MonitorJob else (0,)
    expected = [
        (time_at(minute), city, 1.0 + minute) for city in "ABCD" for minute in minutes
    ]
    assert_rows_equal(job.result().select(*MEAN_COLUMNS), expected)

    publish(
        readings(spark, [make_reading(time_at(0), 9.0, city="A")]),
        f"{folder}/topics",
        f"{folder}/aside",
    )
    assert_rows_equal(job.run(stream).result().select(*MEAN_COLUMNS), expected)
    assert_rows_equal(
        job.progress().select("n_readings", "n_dropped"), [(2, 0)] * 4 + [(1, 1)]
    )


def test_pre_epoch_timestamps_are_kept_in_epoch_aligned_windows(spark, folder, topics):
    times = [
        "1970-01-01T00:00:00+01:00",
        "1969-12-31 23:59:59",
        "1970-01-01",
        "0001-01-02",
    ]
    monitor = MonitorJob(spark, folder, size="7 minutes")
    monitor.run(topics.add(*(payload(time, 2) for time in times)))
    window_starts_df = monitor.result().select(F.unix_seconds("window_start"))
    assert_rows_equal(
        window_starts_df, [(-3780,), (-420,), (0,), (-62_135_510_400 // 420 * 420,)]
    )


def test_history_monitor_processes_batches_without_streaming_state(
    spark, folder, topics
):
    monitor = HistoryMonitorJob(spark, folder).run(
        topics.add(payload(time_at(0), 1), payload(time_at(90), 0.1))
    )
    query = monitor.start(topics.add(payload(time_at(0), 2), payload(time_at(0), 6)))
    monitor.await_end(query)
    assert query.lastProgress.stateOperators == []
    assert_rows_equal(monitor.send(), [(line(time_at(0), "Daule", 3.0),)])


@pytest.mark.parametrize("split_by", ["topic", "day"])
@pytest.mark.parametrize("written_first", [True, False])
def test_partitioned_table_streams_like_a_single_file(
    spark, tmp_path, split_by, written_first
):
    topic_names = ["consumo_daule", "consumo_a+b é:%41", "consumo_other"]
    rows = [
        record(payload(time_at(0), 1), offset, topic=name)
        for offset, name in enumerate(topic_names)
    ]
    records_df = table(spark, "topic_records", rows).withColumn(
        "day", F.to_date("appended_at")
    )
    (path := tmp_path / "records.parquet").mkdir()
    write = partial(records_df.write.parquet, str(path), "append", split_by)
    if written_first:
        write()
    job = SubscriptionJob(spark, str(tmp_path / "job"))
    query = job.start(
        stream_topics(spark, f"{path}/", topic_names[:2]), every="100 milliseconds"
    )
    try:
        if not written_first:
            write()
        drain(query)
    finally:
        query.stop()
    assert_rows_equal(
        job.result().select("record_offset", "topic"), enumerate(topic_names[:2])
    )


def test_window_size_and_threshold_are_configurable(spark, folder, topics):
    stream = topics.add(
        payload(time_at(0), 1), payload(time_at(4), 5), payload(time_at(5), 2)
    )
    monitor = MonitorJob(spark, folder, size="5 minutes", threshold=2).run(stream)
    assert_rows_equal(
        monitor.result().select("window_end", "is_spike"),
        [(time_at(5), True), (time_at(10), False)],
    )


def test_sliding_windows_accept_late_readings_after_restart(spark, folder, topics):
    job = SlidingAverage(spark, folder, size="2 minutes")
    job.run(topics.add(payload(time_at(0), 1), payload(time_at(90), 2)))
    query = job.start(topics.add(payload(time_at(1), 3)))
    job.await_end(query)
    assert query.lastProgress.stateOperators == []
    assert_rows_equal(
        job.result().select("window_start", "avg_consumption"),
        [
            (time_at(-1), 1.0),
            (time_at(0), 2.0),
            (time_at(1), 3.0),
            (time_at(89), 2.0),
            (time_at(90), 2.0),
        ],
    )


def test_non_empty_partition_opens_one_connection_and_sends_in_order(spark, tmp_path):
    @contextmanager
    def connect():
        with open(tmp_path / uuid.uuid4().hex, "w") as file:
            yield SimpleNamespace(send=lambda text: print(text, file=file))

    rows = [(as_utc(time_at(minute)), "A", f"line {minute}") for minute in (2, 0, 1)]
    lines_df = spark.createDataFrame(
        rows, "window_start timestamp, city string, line string"
    )
    to_connection(connect)(lines_df.repartition(4, "city"), 0)
    assert [file.read_text() for file in tmp_path.iterdir()] == [
        "line 0\nline 1\nline 2\n"
    ]


def test_running_monitor_discovers_new_topics(spark, folder):
    monitor = MonitorJob(spark, folder)
    query = monitor.start(
        stream_topics(spark, f"{folder}/topics"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        publish(
            readings(spark, [make_reading(time_at(0), 2.0)]),
            f"{folder}/topics",
            f"{folder}/aside",
        )
        deadline = time.monotonic() + 120
        while not monitor.archive.has(0) and time.monotonic() < deadline:
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows_equal(monitor.sent_lines(), [(line(time_at(0), "Daule", 2.0),)])


def test_subscription_unions_subscribed_topics_from_multiple_sources(
    spark, folder, tmp_path
):
    rows = [
        make_reading(time_at(0), 1.0, city=city) for city in ("Daule", "DAULE", "Other")
    ]
    publish(readings(spark, rows), f"{folder}/topics", f"{folder}/aside")
    input_dir = Inbox(spark, tmp_path / "records.parquet", "topic_records")
    input_dir.add(
        payload(time_at(0), 1), record(payload(time_at(0), 1), topic="consumo_other")
    )

    subscribed_topics = ["consumo_daule", "consumo_absent"]
    paths = [f"{folder}/topics", str(input_dir.folder)]
    sources = [stream_topics(spark, path, subscribed_topics) for path in paths]
    result = SubscriptionJob(spark, folder).run(union_sources(*sources)).result()
    assert_rows_equal(
        result.select("topic", "city"),
        [("consumo_daule", city) for city in ("Daule", "Daule", "DAULE")],
    )


def test_kafka_options_start_at_earliest_offset_and_tolerate_data_loss():
    assert build_kafka_options("broker:9092", ["a", "b"]) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert (
        build_kafka_options("broker:9092", prefix="kwh.")["subscribePattern"]
        == r"kwh\..+"
    )


def test_kafka_rows_are_converted_to_topic_records(spark):
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "consumo_daule", 2, 40, as_utc(START), 1)],
        "key binary, value binary, topic string, partition int, offset long,"
        " timestamp timestamp, timestampType int",
    )
    expected_df = table(spark, "topic_records", [record(b"{}", offset=40, partition=2)])
    assert from_kafka(kafka_df).dtypes == expected_df.dtypes
    assert_rows_equal(from_kafka(kafka_df), to_sorted_rows(expected_df))
