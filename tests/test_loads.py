"""Tests of source scan counts and date partition merges in incremental loads. All readings are synthetic."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from meterflow.jobs.loads import CleanReadings
from tests.builders import time_at, make_reading, readings, as_utc
from tests.comparison import assert_rows_equal
from tests.test_physical_plans import ScanCounter


@pytest.fixture
def clean(spark, folder) -> CleanReadings:
    """Return a table seeded with one reading from an initial load."""
    table = CleanReadings(spark, folder)
    table.load(readings(spark, [make_reading(time_at(0), 1.0)]), 1)
    return table


def assert_clean_table_rows(clean: CleanReadings, expected: list[tuple]) -> None:
    assert_rows_equal(
        clean.read().select("event_time", "consumption_kwh", "n_received"), expected
    )


def test_load_does_not_rescan_source_to_find_dates(spark, clean):
    source = ScanCounter(
        readings(spark, [make_reading(time_at(0), 2.0), make_reading(None, 3.0)])
    )
    for _ in range(2):
        clean.load(source.rows, 2)
    assert source.passes == 2
    assert_clean_table_rows(clean, [(time_at(0), 2.0, 2)])


def test_empty_and_fully_rejected_loads_do_not_rewrite_files(spark, clean):
    files_before = set(Path(clean.table.path).rglob("*.parquet"))
    invalid_rows = [make_reading(time_at(0), float("inf"), meter=None)] * 2 + [
        make_reading(None, None, city=None)
    ]
    clean.load(readings(spark, []), 2)
    clean.load(readings(spark, invalid_rows), 3)

    assert set(Path(clean.table.path).rglob("*.parquet")) == files_before
    assert_rows_equal(
        clean.quarantine.read().select(
            "meter_id", "event_time", "consumption_kwh", "batch_id"
        ),
        [(None, time_at(0), float("inf"), 3)] * 2 + [(1, None, None, 3)],
    )


def test_duplicates_merge_with_existing_readings_on_any_date(spark, clean):
    times = [
        time_at(seconds=-1),
        datetime(1969, 12, 31, 23),
        datetime(999, 1, 1),
        datetime(9999, 1, 1),
    ]
    batch_df = readings(spark, [make_reading(time, 2.0) for time in times * 2])
    for batch_id in (2, 3):
        clean.load(batch_df, batch_id)
    assert_clean_table_rows(
        clean, [(time_at(0), 1.0, 1), *((time, 2.0, 4) for time in times)]
    )


def test_load_with_non_nullable_keys_merges_with_existing_readings(spark, clean):
    keys = {"meter_id": F.lit(1).cast("long"), "event_time": F.lit(as_utc(time_at(0)))}
    clean.load(readings(spark, [make_reading(time_at(0), 2.0)]).withColumns(keys), 2)
    assert_clean_table_rows(clean, [(time_at(0), 2.0, 2)])


def test_retry_completes_load_that_failed_after_quarantine_write(
    spark, clean, monkeypatch
):
    batch_df = readings(spark, [make_reading(time_at(1), 2.0), make_reading(None, 3.0)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(clean.table, "merge", Mock(side_effect=OSError))
        clean.load(batch_df, 2)
    clean.load(batch_df, 2)
    assert_clean_table_rows(clean, [(time_at(0), 1.0, 1), (time_at(1), 2.0, 1)])
    assert clean.quarantine.read().count() == 1
