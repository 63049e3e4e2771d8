"""End-to-end CLI tests in which each command reads the previous command's output."""

import pyarrow.parquet as pq
import pytest

from meterflow.cli import main
from meterflow.jobs.backfill import get_spike_table
from meterflow.jobs.loads import HourlyStats
from tests.builders import make_arrow_table, time_at, make_reading
from tests.comparison import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    """Write sample readings and return a CLI runner that expands ``@`` to the temp directory."""
    rows = [
        make_reading(time_at(0), 2.0),
        make_reading(time_at(1), 5.0),
        make_reading(time_at(2), 0.5, city="Loja"),
    ]
    pq.write_table(
        make_arrow_table("meter_readings", rows), tmp_path / "meter_readings.parquet"
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_publish_monitor_dashboard_end_to_end(spark, run, tmp_path):
    run(
        "publish --readings @meter_readings.parquet --destination @topics --set-aside @aside"
    )
    run("monitor --source @topics --output @monitor --feed-log @feed --threshold 1")
    run("dashboard --feed @feed --output @dashboard --cities Daule Loja --threshold 4")

    def read_dashboard_table(name: str):
        return spark.read.parquet(f"{tmp_path}/dashboard/{name}")

    assert_rows_equal(
        read_dashboard_table("alerts").select("alert_text"),
        [("Alerta: Daule - Consumo: 5.00 kWh",)],
    )
    averages_df = read_dashboard_table("averages").select("city", "shown")
    assert_rows_equal(averages_df, [("Daule", "3.50 kWh"), ("Loja", "0.00 kWh")])


def test_live_pipeline_runs_from_publish_to_archive(spark, run, tmp_path):
    run(
        "publish-live --readings @meter_readings.parquet --destination @topics --output @publisher"
    )
    run("live --source @topics --output @live --cities Loja --threshold 4")
    run("archive-feed --feed @live/mailbox --output @archive")
    run("compact-archive --archive @archive --before 2025-03-04T00:00")

    alerts_df = spark.read.parquet(f"{tmp_path}/live/dashboard/alerts")
    assert_rows_equal(
        alerts_df.select("alert_text"), [("Alerta: Daule - Consumo: 5.00 kWh",)]
    )
    assert spark.read.parquet(f"{tmp_path}/archive").count() == 3


def test_batch_commands_write_their_tables(spark, run, tmp_path):
    source_args = "--readings @meter_readings.parquet"
    run(f"backfill {source_args} --output @spikes --threshold 3 --last 2025-03-03")
    run(f"load hourly-stats {source_args} --output @hours --number 1")
    run("query window_stats --data-dir @ --output @windows")

    assert get_spike_table(spark, f"{tmp_path}/spikes").read().count() == 1
    assert HourlyStats(spark, f"{tmp_path}/hours").read().count() == 2
    assert spark.read.parquet(f"{tmp_path}/windows").count() == 3


def test_unknown_query_exits_and_lists_valid_names(run, capsys):
    with pytest.raises(SystemExit):
        run("query nothing --data-dir @")
    assert "window_stats" in capsys.readouterr().err
