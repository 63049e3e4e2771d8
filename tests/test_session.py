"""Test the session's shared checkpoint directory and temporary config overrides."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from meterflow.session import (
    materialize_to_parquet,
    run_concurrently,
    configured,
    materialize,
    make_unique_path,
    get_shared_folder,
    working_tables,
)
from meterflow.sinks.batch_log import BatchLog
from meterflow.streaming.job import StreamJob


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(make_unique_path(spark, "job")).parent == shared_dir
    assert make_unique_path(spark, "job") != make_unique_path(spark, "job")

    df = materialize(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.parent == shared_dir and any(checkpoint_dir.glob("rdd-*"))
    assert df.count() == 3


def test_size_estimates_stay_bounded_across_iterative_joins(spark, capsys):
    df = spark.range(3)
    for _ in range(4):
        df = materialize_to_parquet(df.join(df, "id"))
    df.explain("cost")
    assert set(re.findall(r"sizeInBytes=[\d.]+ (\w+)", capsys.readouterr().out)) in (
        {"B"},
        {"KiB"},
    )


def test_context_cleans_up_only_its_own_working_tables(spark, tables_left):
    existing_df = materialize_to_parquet(spark.range(5))
    with working_tables(spark) as retain_outer:
        with working_tables(spark) as retain_inner:
            inner_df = retain_inner(
                materialize_to_parquet(existing_df).filter("id > 0")
            )
            run_concurrently(spark, lambda: materialize_to_parquet(inner_df))
            assert tables_left() == 4
        assert tables_left() == 2
        result_df = retain_outer(inner_df.filter("id > 1"))
    assert (tables_left(), existing_df.count(), result_df.count()) == (2, 5, 3)


def test_context_cleans_up_working_tables_on_failure(spark, tables_left):
    with pytest.raises(ZeroDivisionError), working_tables(spark):
        materialize_to_parquet(spark.range(3)).count() / 0
    assert tables_left() == 0
    assert materialize_to_parquet(spark.range(3)).count() == 3 and tables_left() == 1


def test_working_tables_do_not_accumulate_across_micro_batches(
    spark, folder, messages, tables_left
):
    log = BatchLog(spark, f"{folder}/lines", "line string")

    class CopyJob(StreamJob):
        def transform(self, stream):
            return stream

        def write_batch(self, batch_df, batch_id):
            log.append(materialize_to_parquet(batch_df), batch_id)

        def result(self):
            return log.read()

    job = CopyJob(spark, folder).run(messages.add("one")).run(messages.add("two"))
    assert sorted(map(tuple, job.result().collect())) == [("one", 0), ("two", 1)]
    assert tables_left() == 0


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_config_overrides_are_reverted_on_exit(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.pivotMaxValues": "5"}
    with configured(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_concurrent_actions_all_finish_before_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
