"""Tests for the curation job's ledger and its overhead. Valid and corrupt payloads are synthetic."""

import pytest

from meterflow.session import configured, clone_session
from meterflow.streaming.curation import CurationJob
from tests.builders import time_at, payload, record, table, as_utc
from tests.comparison import assert_rows_equal


@pytest.fixture
def job(spark, folder) -> CurationJob:
    return CurationJob(
        spark, folder, table(spark, "cities", [("Daule", 0.0, 1.0, 0.0, 1.0)])
    )


def write(job: CurationJob, batch_id: int, *payloads: bytes | None) -> None:
    rows = [record(content, appended=time_at(days=1)) for content in payloads]
    job.write_batch(job.transform(table(job.spark, "topic_records", rows)), batch_id)


def spy_on_dataframe_method(monkeypatch, spark, method_name: str) -> list:
    """Patch a DataFrame method and return a list that records each DataFrame it is called on."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_method = getattr(df_class, method_name)

    def spy(df):
        captured_dfs.append(df)
        return original_method(df)

    monkeypatch.setattr(df_class, method_name, spy)
    return captured_dfs


def test_ledger_counts_use_aggregate_pushdown(spark, job, monkeypatch, capsys):
    counted_dfs = spy_on_dataframe_method(monkeypatch, spark, "count")
    write(job, 0, payload(time_at(0), 1), b"{")
    for df in counted_dfs:
        with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.groupBy().count().explain()
    assert (
        capsys.readouterr().out.count("PushedAggregation: [COUNT(*)]")
        == len(counted_dfs)
        == 2
    )


def test_readings_for_new_hours_are_cached_once(spark, job, monkeypatch):
    persisted_dfs = spy_on_dataframe_method(monkeypatch, spark, "persist")
    for batch_id in range(2):
        write(job, batch_id, payload(time_at(hours=batch_id), 1))
    assert sum("hour" in df.columns for df in persisted_dfs) == 2


def test_ledger_reconciles_empty_rejected_and_duplicate_batches(job):
    first = payload(time_at(0), 1)
    second = payload(time_at(hours=1), 5)
    batches = [
        [],
        [None, b"", payload(time_at(0), 1, None), payload(time_at(0), 1, meter=None)],
        [second, second],
        [first, second, payload(time_at(0), 1, "")],
        [first],
        [],
    ]
    for batch_id, payloads in enumerate(batches):
        write(job, batch_id, *payloads)

    clock_micros = int(as_utc(time_at(hours=1)).timestamp()) * 1_000_000
    assert_rows_equal(
        job.ledger.read(),
        [
            (0, 0, 0, 0, None, 0),
            (4, 4, 0, 0, None, 1),
            (2, 0, 1, 1, clock_micros, 2),
            (3, 1, 1, 1, clock_micros, 3),
            (1, 0, 0, 1, clock_micros, 4),
            (0, 0, 0, 0, clock_micros, 5),
        ],
    )
    expected_minutes = [
        (time_at(0), 2, 1, 1.0, False),
        (time_at(hours=1), 3, 1, 5.0, True),
    ]
    assert_rows_equal(job.result().drop("city"), expected_minutes)


def test_ledger_reconciles_when_city_spellings_exceed_broadcast_limit(job, monkeypatch):
    monkeypatch.setattr("meterflow.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("meterflow.operators.salting.MIN_ROWS_PER_SALT", 2)
    write(job, 0, *[payload(time_at(0), 1), None] * 5, payload(time_at(0), 2, "DAULE"))
    assert_rows_equal(job.ledger.read_batch(0).drop("clock_micros"), [(11, 5, 2, 4)])


@pytest.mark.parametrize("name", ["quarantine", "readings"])
def test_job_fails_on_written_row_count_mismatch(job, monkeypatch, name):
    log = getattr(job, name)
    original_append = log.append
    monkeypatch.setattr(
        log, "append", lambda df, batch_id: original_append(df.limit(1), batch_id)
    )
    with pytest.raises(RuntimeError, match="has 4 records, not 3"):
        write(job, 0, payload(time_at(0), 1), payload(time_at(1), 1), b"{", None)
    assert not job.ledger.has(0)


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    with configured(spark, {"example.inherited": "1", "example.own": "1"}):
        cloned_session = clone_session(spark, {"example.own": "2"})
        assert spark.conf.get("example.own") == "1"
    assert [
        cloned_session.conf.get(f"example.{name}") for name in ("inherited", "own")
    ] == ["1", "2"]
