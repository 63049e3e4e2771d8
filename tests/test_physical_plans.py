"""Test the physical plan properties that determine whether queries scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from meterflow.analytics.anomalies import robust_outliers
from meterflow.analytics.charts import chart_by_position, city_series, running_average
from meterflow.analytics.usage import compute_load_profile
from meterflow.jobs.publish import publish
from meterflow.operators import joins, medians, salting
from meterflow.plans.catalog import get_named_queries
from meterflow.session import configured
from meterflow.sources.feed import parse_lines
from meterflow.sources.readings import flatten_location
from meterflow.sources.tables import read_table


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query_name: str) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            get_named_queries()[query_name](spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


def test_window_stats_use_one_shuffle_and_no_python_udfs(plan_of):
    plan = plan_of("window_stats")
    assert plan.count("Exchange") == 1
    assert "partial_avg" in plan
    assert "Python" not in plan
    assert "meter_id" not in plan and "received_at" not in plan


def test_date_filters_are_pushed_down_to_scan(plan_of):
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\]", plan_of("reporting_completeness")
    )
    assert any("GreaterThanOrEqual(event_time" in filters for filters in pushed_filters)


def test_payloads_are_parsed_once_with_pruned_schema(plan_of):
    plan = plan_of("merge_history_and_live")
    assert plan.count("StructField(consumption_kWh") == 1
    assert "location" not in plan


def test_feed_lines_are_split_once(plan_of):
    assert plan_of("consumption_alerts").count("split(") == 1


def test_offset_gaps_query_prunes_payload_column(plan_of):
    assert "payload" not in plan_of("offset_gaps")


@pytest.mark.parametrize(
    "name",
    [
        "top_meters",
        "spike_contributors",
        "sample_map_markers",
        "approx_frequent_spikers",
    ],
)
def test_rankings_apply_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of, monkeypatch):
    monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 100)
    # With 32 partitions, the busiest sample meter exceeds one partition's share of the rows.
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert "_salt" not in plan_of("robust_outliers")
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
        assert "_salt" in plan_of("robust_outliers")


class ScanCounter:
    """Wrap a DataFrame to count how many times a job scans its rows."""

    def __init__(self, rows: DataFrame):
        self._size = rows.count()
        self._seen = rows_read = rows.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        self.rows = rows.mapInArrow(count_rows, rows.schema)

    @property
    def passes(self) -> float:
        return self._seen.value / self._size


@pytest.fixture
def counted(spark, data_root):
    return lambda table_name: ScanCounter(
        read_table(spark, str(data_root / "sf0.001"), table_name)
    )


def test_publish_scans_source_twice_without_shuffling(spark, counted, folder):
    source = counted("meter_readings")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", folder)
    try:
        publish(flatten_location(source.rows), f"{folder}/topics", f"{folder}/aside")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(folder))
    assert source.passes == 2
    assert [len(job.stageIds) for job in jobs] == [1, 1]


def test_medians_of_large_groups_need_no_extra_scan(counted, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 100)
    monkeypatch.setattr(medians, "MAX_VALUES_IN_MEMORY", 5)
    source = counted("meter_readings")
    assert robust_outliers(flatten_location(source.rows)).collect()
    assert source.passes == 2
    assert compute_load_profile(
        flatten_location(source.rows), counted("meters").rows
    ).collect()
    assert source.passes == 4


@pytest.mark.parametrize("report", [city_series, running_average, chart_by_position])
def test_ordered_reports_parse_feed_once(counted, report):
    source = counted("feed_messages")
    assert report(parse_lines(source.rows)).collect()
    assert source.passes == 1
