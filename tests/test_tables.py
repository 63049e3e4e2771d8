"""Tests for table merges, swaps and compaction, with failures injected at each step."""

import math
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterflow import files
from meterflow.jobs import compaction
from meterflow.jobs.compaction import append_batches, compact, read_archive
from meterflow.sinks import merge_log
from meterflow.sinks.merge_log import MergeLog
from meterflow.sinks.partitioned_table import PartitionedTable
from meterflow.sinks.split_log import PartitionedBatchLog
from meterflow.task_files import write_atomically
from tests.builders import time_at, table, as_utc
from tests.comparison import assert_rows_equal, count_parquet_rows

SCHEMA = "key bigint, total bigint"


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopping_at_rename(number: int):
    """Allow `number` renames, then abort the block with a simulated failure on the next."""
    original_rename = files.rename
    call_counter = count()

    def rename_or_fail(*args):
        if next(call_counter) == number:
            raise SimulatedFailure
        original_rename(*args)

    with pytest.MonkeyPatch.context() as patch, suppress(SimulatedFailure):
        patch.setattr(files, "rename", rename_or_fail)
        yield


def make_unit_totals_df(spark, keys: int):
    return spark.range(keys, numPartitions=1).selectExpr("id AS key", "1L AS total")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def messages(spark, *minutes: float):
    """Build one feed message per minute offset from midnight; offsets <= 0 get a null line."""
    rows = [
        (round(10 * minute), time_at(minute), "x" if minute > 0 else None)
        for minute in minutes
    ]
    return table(spark, "feed_messages", rows)


def list_data_files(folder: str, pattern: str = "*") -> set[Path]:
    return set(Path(folder).glob(f"{pattern}/*/*.parquet"))


def test_merge_log_read_file_count_is_logarithmic_in_batch_count(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(merge_log, "FAN_IN", 2)
    log = MergeLog(spark, folder, SCHEMA, add_up)
    assert_rows_equal(log.read(), [])
    for batch_id in range(9):
        with stopping_at_rename(1):
            log.append(make_unit_totals_df(spark, 2), batch_id)
        assert_rows_equal(log.read(), [(0, batch_id + 1), (1, batch_id + 1)])
        log.append(make_unit_totals_df(spark, 2), batch_id)
        assert len(log.read().inputFiles()) <= 1 + math.log2(batch_id + 1)
    assert_rows_equal(log.read(), [(0, 9), (1, 9)])


def test_table_merge_is_idempotent_after_any_rename_failure(spark, folder):
    totals_table = PartitionedTable(spark, folder, SCHEMA, "key")
    totals_table.merge(make_unit_totals_df(spark, 2), add_up, "first")
    for step in range(6):
        with stopping_at_rename(step):
            totals_table.merge(make_unit_totals_df(spark, 2), add_up, f"load-{step}")
        assert count_parquet_rows(folder) <= 2
        totals_table.merge(make_unit_totals_df(spark, 2), add_up, f"load-{step}")
        assert pq.read_table(folder)["total"].to_pylist() == [step + 2] * 2


def test_partitioned_log_append_is_idempotent_after_rename_failure(spark, folder):
    log = PartitionedBatchLog(
        spark, f"{folder}/table", SCHEMA, "key", f"{folder}/outbox"
    )
    for batch_id in range(4):
        with stopping_at_rename(batch_id):
            log.append(make_unit_totals_df(spark, 2), batch_id)
        log.append(make_unit_totals_df(spark, 2), batch_id)
    assert count_parquet_rows(log.path) == 8
    assert_rows_equal(log.read(["1", "7"]), [(1, 1, batch_id) for batch_id in range(4)])


def test_atomic_write_leaves_one_complete_visible_file_after_failure_and_retries(
    tmp_path,
):
    def generate_failing_chunks():
        yield b"half"
        raise SimulatedFailure

    with suppress(SimulatedFailure):
        write_atomically(f"file:{tmp_path}", generate_failing_chunks(), lambda: "data")
    for _ in range(2):
        assert (
            write_atomically(f"file:{tmp_path}", [b"half", b"rest"], lambda: "data")
            == 8
        )
    assert [file.read_bytes() for file in tmp_path.glob("[!_]*")] == [b"halfrest"]


def test_compaction_skips_latest_batch_and_unchanged_date_partitions(spark, folder):
    append_batches(messages(spark, -10, -0.1, 0, 4.9, 5, 10, 14.9), folder)
    compact(spark, folder, before=as_utc(time_at(5)))
    compacted_df = (
        read_archive(spark, folder)
        .filter("compacted")
        .select("message_id", "batch_start")
    )
    assert_rows_equal(
        compacted_df,
        [(-100, time_at(-10)), (-1, time_at(-5)), (0, time_at(0)), (49, time_at(0))],
    )

    previous_day_files = list_data_files(folder, "*2025-03-02")
    compact(spark, folder)
    assert (
        len(previous_day_files) == 1
        and list_data_files(folder, "*2025-03-02") == previous_day_files
    )
    uncompacted_df = (
        read_archive(spark, folder).filter("NOT compacted").select("message_id")
    )
    assert_rows_equal(uncompacted_df, [(100,), (149,)])

    files_before_rerun = list_data_files(folder)
    compact(spark, folder)
    assert (
        len(files_before_rerun) == 3 and list_data_files(folder) == files_before_rerun
    )
    assert spark.read.parquet(folder).count() == count_parquet_rows(folder) == 7


@pytest.mark.parametrize("step", [0, 2, 4])
def test_interrupted_compaction_completes_on_retry_without_duplicates(
    spark, folder, step
):
    append_batches(messages(spark, 0, 5, 10), folder)
    with stopping_at_rename(step):
        compact(spark, folder)
    assert count_parquet_rows(folder) <= 3
    compact(spark, folder)
    actual_df = read_archive(spark, folder).select("message_id", "compacted")
    assert_rows_equal(actual_df, [(0, True), (50, True), (100, False)])


def test_compaction_preserves_batch_files_on_row_count_mismatch(
    spark, folder, monkeypatch
):
    append_batches(messages(spark, 0, 5, 10), folder)
    batch_files = list_data_files(folder)
    original_read_all = compaction.read_all
    monkeypatch.setattr(
        compaction, "read_all", lambda *args: original_read_all(*args).limit(1)
    )
    with pytest.raises(RuntimeError, match="instead of"):
        compact(spark, folder)
    assert list_data_files(folder) == batch_files
