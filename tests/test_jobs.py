"""Tests for batch jobs and their output tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterflow import files
from meterflow.analytics.estimates import estimate_rolling_spiking_meters
from meterflow.jobs.archive import export_snapshot, migrate_archive
from meterflow.jobs.backfill import backfill
from meterflow.jobs.loads import CleanReadings, HourlyStats, SpikeSummaries
from meterflow.jobs.publish import to_kafka_records, publish, read_published
from meterflow.sinks.batch_log import BatchLog
from tests.builders import time_at, feed, line, make_reading, readings, table
from tests.comparison import assert_rows_equal, to_sorted_rows, count_parquet_rows


def test_publish_appends_to_one_partition_per_topic(spark, folder):
    cities = ["Daule", "DAULE", "Loja", "Daule, Sector 2", None]
    readings_df = readings(
        spark, [make_reading(time_at(0), 1.0, city=city) for city in cities]
    )
    for _ in range(2):
        publish(readings_df, f"{folder}/topics", f"{folder}/aside", prefix="kwh.")

    assert {path.name for path in Path(folder).glob("topics/topic=*")} == {
        "topic=kwh.daule",
        "topic=kwh.loja",
    }
    counts_df = read_published(spark, f"{folder}/topics").groupBy("topic").count()
    assert_rows_equal(counts_df, [("kwh.daule", 4), ("kwh.loja", 2)])
    assert_rows_equal(
        spark.read.parquet(f"{folder}/aside").select("city"), zip(cities[3:] * 2)
    )


def test_kafka_records_have_topic_and_binary_value_but_no_key(spark):
    records_df = to_kafka_records(readings(spark, [make_reading(time_at(0), 1.0)]))
    assert records_df.dtypes == [("topic", "string"), ("value", "binary")]
    assert records_df.first().topic == "consumo_daule"


def test_backfill_keeps_window_means_strictly_above_threshold(spark, folder):
    rows = [
        make_reading(time_at(0), 0.0),
        make_reading(time_at(0), 0.15),
        make_reading(time_at(1), 0.0),
        make_reading(time_at(1), 0.5),
    ]
    spikes_df = backfill(
        readings(spark, rows + [make_reading(time_at(2), 0.1)] * 3), folder
    )
    assert_rows_equal(
        spikes_df.select("n_readings", "line"), [(2, line(time_at(1), "Daule", 0.25))]
    )


def test_backfill_overwrites_only_partitions_in_range_even_with_empty_results(
    spark, folder
):
    backfill(
        readings(spark, [make_reading(time_at(days=day), 1.0) for day in range(4)]),
        folder,
    )
    revised_rows = [
        make_reading(time_at(days=day), kwh)
        for day, kwh in enumerate([9.0, 9.0, 2.0, 9.0])
    ]
    spikes_df = backfill(
        readings(spark, revised_rows), folder, 5, date(2025, 3, 4), date(2025, 3, 5)
    )
    assert_rows_equal(
        spikes_df.select("window_date", "avg_consumption"),
        [(date(2025, 3, 3), 1.0), (date(2025, 3, 4), 9.0), (date(2025, 3, 6), 1.0)],
    )
    assert_rows_equal(spark.read.parquet(folder), to_sorted_rows(spikes_df))
    assert count_parquet_rows(folder) == 3
    replaced_partitions = Path(folder).parent.glob("_output.changes/*/replaced/*")
    assert {path.name for path in replaced_partitions} == {
        "window_date=2025-03-04",
        "window_date=2025-03-05",
    }


def test_snapshot_exports_latest_lines_as_text_partitioned_by_date(spark, folder):
    lines = [
        line(time_at(0), "Árbol", 9),
        line(time_at(0), "Árbol", "1.0000005"),
        line(time_at(-1), "B", "2e1"),
    ]
    lines += [
        line(time_at(0), "Fell", 5),
        line(time_at(0), "Fell", 0.1),
        line(time_at(0), "Lost", 5, lat="NaN"),
    ]
    snapshot_df = export_snapshot(feed(spark, lines), folder)

    assert_rows_equal(snapshot_df.filter(F.isnull("line")).select("city"), [("Lost",)])
    output_files = Path(folder).glob("*/part-*")
    assert {file.parent.name: file.read_text("utf-8") for file in output_files} == {
        "window_date=2025-03-02": "2025-03-02 23:59:00, B, 20.000000, -1.500000, -79.500000\n",
        "window_date=2025-03-03": "2025-03-03 00:00:00, Árbol, 1.000001, -1.500000, -79.500000\n",
    }


def test_archive_migration_is_idempotent(spark, folder):
    # The last two lines are synthetic corrupt records.
    lines = [
        line(time_at(0), "A", kwh) for kwh in ("2", "2.0", "20e-1", "3", "NaN")
    ] + [None]
    for _ in range(2):
        migrated_df = migrate_archive(table(spark, "archive_lines", zip(lines)), folder)
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert_rows_equal(
        spark.read.parquet(f"{folder}/windows"), to_sorted_rows(migrated_df)
    )
    versions_df = migrated_df.select("consumption_kwh", "n_copies", "n_versions")
    assert_rows_equal(versions_df, [(2.0, 3, 2), (3.0, 1, 2)])
    assert_rows_equal(quarantine_df, [(lines[4], "no_consumption"), (None, "no_time")])


def test_load_upserts_corrected_readings_and_is_idempotent(spark, folder):
    first_batch = [
        make_reading(time_at(0), 5.0),
        make_reading(time_at(days=1), 2.0),
        make_reading(None, 1.0),
    ]
    second_batch = [
        make_reading(time_at(0), None, received=time_at(9)),
        make_reading(time_at(1), 3.0),
    ]
    second_batch.append(make_reading(time_at(0), 1.0, meter=None))
    clean_readings = CleanReadings(spark, folder)
    clean_readings.load(readings(spark, first_batch), 1)
    untouched_files = set(Path(folder).glob("readings/reading_date=2025-03-04/*"))
    for load_number, rows in [(2, second_batch), (2, second_batch), (1, first_batch)]:
        clean_readings.load(readings(spark, rows), load_number)

    assert_rows_equal(
        clean_readings.read().select("event_time", "consumption_kwh", "n_received"),
        [(time_at(0), None, 2), (time_at(1), 3.0, 1), (time_at(days=1), 2.0, 1)],
    )
    assert clean_readings.quarantine.read().count() == 2
    assert untouched_files and untouched_files == set(
        Path(folder).glob("readings/reading_date=2025-03-04/*")
    )
    assert (
        spark.read.parquet(clean_readings.table.path).count()
        == count_parquet_rows(clean_readings.table.path)
        == 3
    )


def test_interrupted_merge_leaves_table_intact_and_succeeds_on_retry(
    spark, folder, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    stats = HourlyStats(spark, folder)
    stats.load(
        readings(spark, [make_reading(time_at(0), 1.0), make_reading(time_at(1), 2.0)]),
        1,
    )
    late_df = readings(spark, [make_reading(time_at(2), 6.0)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "rename", raise_interrupt)
        stats.load(late_df, 2)
    assert_rows_equal(stats.read(), [(time_at(0), "Daule", 2, 1.5, 1.0, 2.0, 1)])

    stats.load(late_df, 2)
    assert_rows_equal(stats.read(), [(time_at(0), "Daule", 3, 3.0, 1.0, 6.0, 2)])
    assert_rows_equal(
        spark.read.parquet(folder).drop("reading_date"), to_sorted_rows(stats.read())
    )


def test_stored_sketches_count_distinct_meters_across_loads_and_days(spark, folder):
    summaries = SpikeSummaries(spark, folder)
    summaries.load(
        readings(spark, [make_reading(time_at(days=day), 4.0) for day in (0, 6, 7)]), 1
    )
    summaries.load(
        readings(spark, [make_reading(time_at(0), 4.0, meter) for meter in (1, 2)]), 2
    )
    assert_rows_equal(
        estimate_rolling_spiking_meters(summaries.read()).drop("city"),
        [(date(2025, 3, 3), 3, 2), (date(2025, 3, 9), 4, 2), (date(2025, 3, 10), 2, 1)],
    )


def test_failed_append_leaves_batch_log_unchanged(spark, folder):
    log = BatchLog(spark, folder, "id bigint")
    failing_expr = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"):
        log.append(spark.range(8).withColumn("id", failing_expr), 0)
    assert (log.last_batch_id(), log.read().count()) == (-1, 0)

    log.append(spark.range(2), 0)
    assert_rows_equal(spark.read.parquet(folder), [(0, 0), (1, 0)])
