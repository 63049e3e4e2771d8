"""Tests of the live pipeline from ingestion to subscribers and the dashboard, on hand-computed cases."""

from contextlib import contextmanager
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterflow.analytics.lateness import find_unretracted_spikes
from meterflow.jobs.live import run_live
from meterflow.jobs.publish import publish, read_published
from meterflow.sinks.mailbox import MessageLogSink
from meterflow.sinks.receivers import to_subscribers
from meterflow.sources.readings import flatten_location
from meterflow.sources.tables import stream_path
from meterflow.sources.topics import stream_topics
from meterflow.streaming.curation import CurationJob
from meterflow.streaming.ingest import SubscriptionJob
from meterflow.streaming.publisher import PublisherJob
from meterflow.streaming.replay import replay
from tests.builders import (
    Inbox,
    time_at,
    payload,
    make_reading,
    readings,
    record,
    table,
    as_utc,
)
from tests.comparison import assert_rows_equal


def run_with_write_failure(log, job, stream) -> None:
    """Make appends to `log` raise, then run the job and assert that it fails."""

    def fail(*_):
        raise OSError("disk full")

    log.append = fail
    with pytest.raises(Exception, match="disk full"):
        job.run(stream)


def test_publisher_restart_does_not_republish_records(spark, tmp_path):
    input_dir = Inbox(spark, tmp_path / "inbox", "meter_readings")
    topics = f"{tmp_path}/topics"
    make_job = partial(PublisherJob, spark, f"{tmp_path}/job", topics)
    subscription = SubscriptionJob(spark, f"{tmp_path}/subscription")

    first_batch = [
        make_reading(time_at(0), 1.0),
        make_reading(time_at(0), 1.0),
        make_reading(time_at(0), 9.0, city="No topic"),
    ]
    make_job().run(flatten_location(input_dir.add(*first_batch)))
    subscription.run(stream_topics(spark, topics))
    stream = flatten_location(
        input_dir.add(
            make_reading(time_at(1), 2.0), make_reading(time_at(1), 3.0, city="Loja")
        )
    )
    run_with_write_failure((job := make_job()).set_aside, job, stream)
    for _ in range(2):
        job = make_job().run(stream)
    publish(
        readings(spark, [make_reading(time_at(2), 4.0)]), topics, f"{tmp_path}/aside"
    )

    daule, loja = "consumo_daule", "consumo_loja"
    job_output_df = job.result().select("topic", "batch_id")
    assert_rows_equal(job_output_df, [(daule, 0), (daule, 0), (daule, 1), (loja, 1)])
    assert_rows_equal(job.set_aside.read().select("city"), [("No topic",)])
    assert read_published(spark, topics).count() == 5
    received_df = subscription.run(stream_topics(spark, topics)).result()
    assert_rows_equal(
        received_df.select("topic", "consumption_kwh"),
        [(daule, 1.0), (daule, 1.0), (daule, 2.0), (loja, 3.0), (daule, 4.0)],
    )


def test_closed_connection_does_not_affect_other_subscribers(spark, folder):
    @contextmanager
    def failing_connection(fail_at: str, error: type = ConnectionResetError):
        def maybe_fail(step: str) -> None:
            if step == fail_at:
                raise error(fail_at)

        maybe_fail("connecting")
        yield SimpleNamespace(send=maybe_fail)
        maybe_fail("parting")

    sink = MessageLogSink(spark, folder)
    failing_connectors = {
        step: partial(failing_connection, step)
        for step in ("connecting", "line 1", "parting")
    }
    receiver = to_subscribers(
        lambda batch_id: {**failing_connectors, "staying": sink.connector(batch_id)}
    )
    rows = [(as_utc(time_at(minute)), "A", f"line {minute}") for minute in (2, 0, 1)]
    lines_df = spark.createDataFrame(
        rows, "window_start timestamp, city string, line string"
    )
    for batch_id in (0, 3, 3):
        receiver(lines_df.coalesce(1), batch_id)

    log = sink.read().orderBy("message_id").select("batch_id", "line").collect()
    assert log == [(batch_id, f"line {n}") for batch_id in (0, 3) for n in range(3)]
    with pytest.raises(Exception, match="PermissionError"):
        to_subscribers(
            lambda _: {"a": partial(failing_connection, "parting", PermissionError)}
        )(lines_df, 4)


def test_dashboard_counts_every_received_revision(spark, folder):
    batches = [
        [
            (0, 2, "Daule"),
            (5, 4, "Daule"),
            (0, 3.0000004, "Loja"),
            (0, 9, "Daule, Norte"),
        ],
        [(5, 1, "Daule"), (0, 6, "Daule"), (0, -3, "Loja")],
        [(0, 50, "Daule"), (4, 1, "Daule")],
    ]
    rows = [
        record(payload(time_at(minute), kwh, city), partition=batch_id)
        for batch_id, batch in enumerate(batches)
        for minute, kwh, city in batch
    ]
    records_df = table(spark, "topic_records", rows)
    replay_records = partial(replay, rows=records_df, delivery=F.col("partition_id"))
    dashboard = run_live(spark, folder, replay_records)

    expected_metrics = [
        ("Daule", 5, 2, 2.7, time_at(5), 2.5),
        ("Loja", 1, 0, 3.0000004, time_at(0), 3.0000004),
    ]
    assert_rows_equal(dashboard.figures(), expected_metrics)
    series_df = dashboard.series.read().select("position", "consumption_kwh")
    assert_rows_equal(series_df, enumerate([2.0, None, 4.0, 4.0, 2.5, 1.0], start=1))
    alerts_df = dashboard.alerts.read().select("alert_text")
    assert_rows_equal(alerts_df, [("Alerta: Daule - Consumo: 4.00 kWh",)] * 2)


def test_spike_is_stale_only_if_sent_then_invalidated_by_accepted_readings(spark):
    arrivals = [
        (1.2, payload(time_at(0), 0.4, "Stale")),
        (1.9, payload(time_at(0), 0.0, "Stale")),
        (2.5, payload(time_at(0), 0.0, "Stale")),
        (9.0, payload(time_at(0), 0.0, "Stale")),
        (1.0, payload(time_at(0), 0.2, "Unplaced", lat=None)),
        (2.0, payload(time_at(0), 0.0, "Unplaced")),
        (1.0, payload(time_at(0), 0.2, "Undone too late")),
        (10.0, payload(time_at(0), 0.0, "Undone too late")),
        (2.0, payload(time_at(2), 5.0, None)),
    ]
    rows = [
        record(content, appended=time_at(seconds=second))
        for second, content in arrivals
    ]
    spikes_df = find_unretracted_spikes(table(spark, "topic_records", rows))
    assert_rows_equal(
        spikes_df, [(time_at(0), "Stale", 2, time_at(seconds=2), 0.4 / 3, 0.1)]
    )


def test_curation_accounts_for_every_record_across_batches_and_a_crash(
    spark, folder, topics
):
    def append_and_stream(*contents):
        topics.add(*(record(content, appended=time_at(10)) for content in contents))
        return stream_path(
            spark, str(topics.folder), "topic_records", maxFilesPerTrigger="1"
        )

    cities_df = table(
        spark, "cities", [(name, 0.0, 1.0, 0.0, 1.0) for name in ("Daule", "daule")]
    )
    make_job = partial(CurationJob, spark, folder, cities_df)
    # These invalid payloads are synthetic.
    reject_reasons = {
        b"{": "unreadable",
        payload(None, 1): "no_time",
        payload(time_at(0), 1, meter=None): "no_meter",
        payload(time_at(0), 1, None): "no_city",
        payload(time_at(0), "1"): "no_consumption",
        payload(time_at(10, seconds=6), 1): "clock_ahead",
        payload(time_at(hours=9), 1): "clock_ahead",
        payload(time_at(10), 100.5): "implausible",
        payload(time_at(10), 1, "Nowhere"): "unknown_city",
    }
    append_and_stream(
        payload(time_at(5), 4),
        payload(time_at(5), 4, " DAULÉ, Sector 2"),
        *reject_reasons,
    )
    make_job().run(append_and_stream(payload(time_at(0), 100), payload(time_at(5), 4)))

    late_payload = payload(time_at(3, seconds=59), 1)
    stream = append_and_stream(
        late_payload,
        payload(time_at(4), 0),
        payload(time_at(5), 4),
        payload(time_at(5), 2),
    )
    run_with_write_failure((job := make_job()).ledger, job, stream)
    job = make_job().run(stream)

    assert_rows_equal(
        job.result().drop("city"),
        [
            (time_at(0), 1, 1, 100.0, True),
            (time_at(4), 1, 1, 0.0, False),
            (time_at(5), 5, 2, 3.0, False),
        ],
    )
    quarantined_df = job.quarantine.read().select("payload", "reason")
    assert_rows_equal(quarantined_df, [*reject_reasons.items(), (late_payload, "late")])
    assert_rows_equal(job.readings.read().select("city"), [("Daule",)] * 4)
    batch_counts_df = job.ledger.read().select(
        "n_records", "n_rejected", "n_readings", "n_retries"
    )
    assert_rows_equal(batch_counts_df, [(11, 9, 1, 1), (2, 0, 1, 1), (4, 1, 2, 1)])
