"""Test that streaming results are unaffected by batch boundaries, restarts and replays."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterflow import files
from meterflow.plans import alerting, consumption, dashboard, monitoring, quality
from meterflow.sources.tables import read_table, table_path
from meterflow.streaming.dashboard import CityAverages, CurrentWindows, Dashboard
from meterflow.streaming.ingest import DistinctReadings, Ingest
from meterflow.streaming.job import StreamJob
from meterflow.streaming.meters import MeterStatus, PremisesLoad
from meterflow.streaming.monitor import SlidingAverage
from meterflow.streaming.spikes import RelativeSpikes, SpikeSessions
from meterflow.streaming.throttle import AlertThrottle
from tests import awkward
from tests.builders import Inbox, time_at, line, payload, make_reading, table
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    count_parquet_rows,
)

# Job class -> (source table, required sort column, reference SQL for the expected result).
JOBS = {
    Ingest: ("topic_records", None, monitoring.INGEST_READINGS_SQL),
    DistinctReadings: ("topic_records", None, monitoring.STREAM_DISTINCT_READINGS_SQL),
    SpikeSessions: ("topic_records", None, alerting.STREAM_SPIKE_SESSIONS_SQL),
    RelativeSpikes: ("topic_records", None, alerting.STREAM_RELATIVE_SPIKES_SQL),
    MeterStatus: ("topic_records", None, quality.STREAM_METER_STATUS_SQL),
    SlidingAverage: ("topic_records", None, monitoring.STREAM_SLIDING_AVERAGE_SQL),
    PremisesLoad: ("meter_readings", None, consumption.STREAM_PREMISES_LOAD_SQL),
    CityAverages: ("feed_messages", None, dashboard.STREAM_CITY_AVERAGE_SQL),
    CurrentWindows: ("feed_messages", None, dashboard.STREAM_WINDOW_UPSERT_SQL),
    AlertThrottle: ("feed_messages", "message_id", alerting.STREAM_ALERT_THROTTLE_SQL),
    Dashboard: ("feed_messages", "message_id", dashboard.DASHBOARD_REFRESH_SQL),
}


class Crash(Exception):
    pass


def run_with_failure_before_commit(job: StreamJob, stream) -> None:
    """Run a job and inject a failure after it writes its next batch but before Spark commits it."""
    original_write_batch = job.write_batch

    def write_then_crash(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        raise Crash

    job.write_batch = write_then_crash
    with pytest.raises(Exception, match="Crash"):
        job.run(stream)


def run_in_pieces(
    spark, kind: type[StreamJob], data_dir: str, folder: Path
) -> StreamJob:
    """Run a job on the first half of its input, crash it on the second half, then restart it."""
    table_name, sort_column, _ = JOBS[kind]
    source_table = pq.read_table(table_path(data_dir, table_name))
    rows = (
        source_table.sort_by(sort_column) if sort_column else source_table
    ).to_pylist()
    input_dir = Inbox(spark, folder / "inbox", table_name)

    def create_job() -> StreamJob:
        extra_args = (
            [read_table(spark, data_dir, "meters")] if kind is PremisesLoad else []
        )
        return kind(spark, str(folder / "job"), *extra_args)

    create_job().run(input_dir.add(*rows[: len(rows) // 2]))
    run_with_failure_before_commit(create_job(), input_dir.add(*rows[len(rows) // 2 :]))
    return create_job().run(input_dir.stream())


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder, seed=2)
    return str(folder)


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory):
    """Return a function that maps a job class to its completed job after a crash and restart."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            kind: pool.submit(
                run_in_pieces, spark, kind, data_dir, tmp_path_factory.mktemp("job")
            )
            for kind in reversed(JOBS)
        }
    return lambda kind: futures[kind].result()


def assert_df_matches_sql(df, sql: str, data_dir: str) -> None:
    columns = run_sql(sql, data_dir).column_names
    assert_matches_sql(df.select(*columns).toArrow(), sql, data_dir)


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_restart_and_batch_replay_are_idempotent(finished, data_dir, kind):
    assert_df_matches_sql(finished(kind).result(), JOBS[kind][2], data_dir)


@pytest.mark.parametrize(
    "kind",
    [
        SpikeSessions,
        RelativeSpikes,
        MeterStatus,
        PremisesLoad,
        CurrentWindows,
        SlidingAverage,
    ],
    ids=lambda kind: kind.__name__,
)
def test_small_batch_writes_incrementally_without_listing_partitions(
    spark, tmp_path, monkeypatch, kind
):
    table_name = JOBS[kind][0]
    rows = {
        "topic_records": [
            payload(time_at(0), 4, f"City {n}", meter=n) for n in range(300)
        ],
        "meter_readings": [make_reading(time_at(0), 4.0, meter=n) for n in range(300)],
        "feed_messages": [line(time_at(0), f"City {n}", 4) for n in range(300)],
    }[table_name]
    meters_df = table(
        spark, "meters", [(n, f"City {n}", "home", 0.0, 1.0, 60) for n in range(300)]
    )
    input_dir = Inbox(spark, tmp_path / "inbox", table_name)
    folder = tmp_path / "job"
    job = kind(spark, str(folder), *([meters_df] if kind is PremisesLoad else []))

    monkeypatch.delattr(files, "partition_values")
    job.run(input_dir.add(*rows))
    initial_count = count_parquet_rows(folder)
    job.run(input_dir.add(rows[0]))
    assert initial_count >= 300
    assert 1 <= count_parquet_rows(folder) - initial_count <= 2


def test_dashboard_updates_tables_incrementally_across_batches(finished, data_dir):
    job = finished(Dashboard)
    axis_sql = f"SELECT position, label FROM ({dashboard.CHART_BY_POSITION_SQL})"
    averages_sql = f"""SELECT city, avg_updates AS avg_consumption, shown
        FROM ({dashboard.CITY_AVERAGE_SQL}) WHERE city IN ('Daule', 'Samborondon')"""
    assert_df_matches_sql(job.messages.read(), "FROM feed_messages", data_dir)
    assert_df_matches_sql(job.axis.read(), axis_sql, data_dir)
    assert_df_matches_sql(job.series.read(), dashboard.CITY_SERIES_SQL, data_dir)
    assert_df_matches_sql(job.markers.read(), dashboard.MARKER_POINTS_SQL, data_dir)
    assert_df_matches_sql(job.alerts.read(), alerting.CONSUMPTION_ALERTS_SQL, data_dir)
    assert_df_matches_sql(
        job.averages.read_batch(job.averages.last_batch_id()), averages_sql, data_dir
    )


def test_ingest_quarantines_raw_payloads_and_partitions_readings_by_date(
    finished, data_dir
):
    job = finished(Ingest)
    null_event_time_sql = f"""SELECT record_offset, payload, status FROM ({monitoring.INGEST_READINGS_SQL})
        JOIN topic_records USING (topic, partition_id, record_offset) WHERE event_time IS NULL"""
    assert_df_matches_sql(job.quarantine.read(), null_event_time_sql, data_dir)
    assert Path(job.readings.path, "batch_id=0", "reading_date=2025-03-18").is_dir()


def test_dashboard_cities_and_threshold_are_configurable(spark, folder, messages):
    stream = messages.add(
        line(time_at(0), "A", 2),
        line(time_at(0), "A", 6),
        line(time_at(1), "Daule", 4),
        None,
    )
    assert_rows_equal(
        Dashboard(spark, folder, cities=["A", "Absent"], threshold=5)
        .run(stream)
        .result(),
        [
            ("A", True, 2, 2, 1, time_at(0), 6.0, 4.0),
            ("Absent", True, 0, 0, 0, None, None, 0.0),
            ("Daule", False, 1, 1, 0, time_at(1), 4.0, None),
        ],
    )


def test_suppressed_alerts_do_not_extend_cooldown(spark, folder, messages):
    for minutes in ([0, 0], [9], [-30, 10, 19, 20]):
        stream = messages.add(*(line(time_at(minute), "A", 4) for minute in minutes))
        job = AlertThrottle(spark, folder).run(stream)
    sent_df = job.result().select("window_start", "n_suppressed")
    assert_rows_equal(sent_df, [(time_at(0), 0), (time_at(10), 3), (time_at(20), 1)])
