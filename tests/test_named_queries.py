"""Tests of every named query against its reference SQL or invariants, on sample, edge-case and empty tables."""

import json
import sys
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from meterflow.plans import consumption, dashboard, learning, monitoring
from meterflow.plans.catalog import get_named_queries
from meterflow.plans.views import READINGS_CTE, VALID_POSITION_SQL
from meterflow.sources.tables import SCHEMAS
from tests import awkward
from tests.builders import make_arrow_table
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_rows,
    run_sql,
)
from tests.plain_python import min_mean_distance

QUERIES = get_named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    folder = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        awkward.write_tables(folder)
    else:
        for table in SCHEMAS:
            pq.write_table(make_arrow_table(table, []), folder / f"{table}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def running_queries(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since one query on small tables leaves cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    names = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, name):
    return running_queries[name].result()


def parametrize_queries(*names: str):
    return pytest.mark.parametrize("name", names)


@parametrize_queries(*STATEMENTS)
def test_result_matches_reference_sql(result, name, data_dir):
    assert_matches_sql(result, STATEMENTS[name], data_dir)


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        pytest.param("publish_readings", monitoring.PUBLISHED_VALUES_SQL, id="stored"),
        pytest.param(
            "stream_publish_readings", monitoring.STREAM_PUBLISHED_VALUES_SQL, id="live"
        ),
    ],
)
def test_published_payloads_contain_rounded_readings(result, statement, data_dir):
    assert_matches_sql(result.drop_columns("payload"), statement, data_dir)
    for row in result.to_pylist():
        message = json.loads(row["payload"])
        payload_values = [
            message.get(key)
            for key in ("timestamp", "consumption_kWh", "meter_id", "city")
        ]
        assert payload_values == [
            row["time_text"],
            row["consumption_kwh"],
            row["meter_id"],
            row["city"],
        ]
        assert [message["location"].get(key) for key in ("lat", "lon")] == [
            row["lat"],
            row["lon"],
        ]


@parametrize_queries("monitor_consumption")
def test_monitored_spikes_include_matching_feed_lines(result, data_dir):
    assert_matches_sql(
        result.drop_columns("line"), monitoring.MONITORED_SPIKES_SQL, data_dir
    )
    for start, city, *means, line in to_sorted_rows(result):
        if None in (city, *means):
            assert line is None
        else:
            prefix, *numbers = line.rsplit(", ", 3)
            assert (prefix, list(map(float, numbers))) == (f"{start}, {city}", means)


def parse_window_line(line: str) -> tuple:
    prefix, *means = line.rsplit(", ", 3)
    start, city = prefix.split(", ", 1)
    return (datetime.fromisoformat(start), city, *map(float, means))


@parametrize_queries("live_feed_log")
def test_subscriber_logs_every_spike_in_order(result, data_dir):
    log = result.sort_by("message_id").to_pylist()
    assert len({row["message_id"] for row in log}) == len(log)
    received = [parse_window_line(row["line"]) for row in log]
    assert received == sorted(received)
    spikes = run_sql(monitoring.MONITORED_SPIKES_SQL, data_dir)
    assert_rows_equal(spikes.drop_null(), received)


@parametrize_queries("broadcast_to_subscribers")
def test_connected_subscribers_receive_identical_messages(result, data_dir):
    assert_matches_sql(
        result.drop_columns("message"), monitoring.BROADCAST_VALUES_SQL, data_dir
    )
    seen_messages = {}
    for _, batch_id, *window, message in to_sorted_rows(result):
        assert parse_window_line(message) == tuple(window)
        assert seen_messages.setdefault((batch_id, *window[:2]), message) == message


@parametrize_queries("map_markers")
def test_marker_labels_match_consumption_values(result, data_dir):
    points = result.drop_columns("consumption_label")
    assert_matches_sql(points, dashboard.MARKER_POINTS_SQL, data_dir)
    for row in result.to_pylist():
        prefix, value, unit = row["consumption_label"].split(" ")
        assert (prefix, float(value), unit) == (
            "Consumption:",
            row["consumption_kwh"],
            "kWh",
        )


@parametrize_queries("sample_map_markers")
def test_marker_sample_is_unbiased_and_has_expected_size(result, data_dir):
    all_markers = run_sql(dashboard.MARKER_POINTS_SQL, data_dir).drop_columns(
        "time_label"
    )
    assert set(to_sorted_rows(result.drop_columns("n_markers"))) <= set(
        to_sorted_rows(all_markers)
    )
    sample_pdf = result.to_pandas()
    for city, markers in all_markers.to_pandas().groupby("city"):
        city_sample = sample_pdf[sample_pdf.city == city]
        assert (
            city_sample.message_id.nunique()
            == len(city_sample)
            == min(100, len(markers))
        )
        assert set(city_sample.n_markers) == {len(markers)}
        ranks = np.flatnonzero(
            markers.message_id.sort_values().isin(city_sample.message_id)
        )
        assert abs(ranks.mean() - (len(markers) - 1) / 2) <= 0.15 * len(markers)


@parametrize_queries("approx_active_meters")
def test_active_meter_counts_are_exact_in_small_groups(result, data_dir):
    assert_matches_sql(result, consumption.EXACT_ACTIVE_METERS_SQL, data_dir)


@parametrize_queries("approx_rolling_spiking_meters")
def test_rolling_spiking_meter_counts_are_exact_in_small_groups(result, data_dir):
    assert_matches_sql(result, consumption.EXACT_ROLLING_SPIKING_METERS_SQL, data_dir)


@parametrize_queries("approx_consumption_quantiles")
def test_quantiles_are_within_rank_error_bounds(result, data_dir):
    values_sql = "SELECT city, event_time::DATE, list(consumption_kwh) FROM measured GROUP BY ALL"
    rows = to_sorted_rows(run_sql(f"WITH {READINGS_CTE} {values_sql}", data_dir))
    groups = {(city, day): np.array(kwh) for city, day, kwh in rows}
    assert result.num_rows == len(groups)
    for city, day, n, max_kwh, *quantiles in to_sorted_rows(result):
        kwh = groups[city, day]
        assert (n, max_kwh) == (len(kwh), kwh.max())
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in kwh
            assert (kwh < value).sum() <= (probability + 0.001) * n + 1
            assert (kwh <= value).sum() >= (probability - 0.001) * n - 1


@parametrize_queries("robust_city_centre")
def test_city_centres_are_nearly_optimal(result, data_dir):
    valid_positions_sql = (
        f"FROM readings SEMI JOIN cities USING (city) WHERE {VALID_POSITION_SQL}"
    )
    city_groups = (
        run_sql(f"WITH {READINGS_CTE} {valid_positions_sql}", data_dir)
        .to_pandas()
        .groupby("city")
    )
    assert result.num_rows == city_groups.ngroups
    for city, n_positions, lat, lon, mean_distance in to_sorted_rows(result):
        points = city_groups.get_group(city)[["lat", "lon"]].to_numpy()
        assert n_positions == len(points)
        assert mean_distance == pytest.approx(
            np.linalg.norm(points - (lat, lon), axis=1).mean()
        )
        assert mean_distance <= 1.001 * min_mean_distance(points) + 1e-9


@parametrize_queries("cluster_load_shapes")
def test_load_shape_distance_is_measured_from_cluster_centroid(result, data_dir):
    hourly_means = run_sql(
        f"""WITH {READINGS_CTE} SELECT meter_id, hour(event_time) AS hour, avg(consumption_kwh) AS kwh
        FROM attributed WHERE consumption_kwh BETWEEN 0 AND 100 GROUP BY ALL""",
        data_dir,
    )
    profiles = (
        hourly_means.to_pandas()
        .pivot(index="meter_id", columns="hour", values="kwh")
        .dropna()
    )
    shapes = profiles.div(profiles.mean(axis=1), axis=0)
    cluster_ids = (
        result.to_pandas().set_index("meter_id").cluster_id.loc[profiles.index]
    )
    distances = ((shapes - shapes.groupby(cluster_ids).transform("mean")) ** 2).sum(
        axis=1
    ) ** 0.5
    assert set(cluster_ids) <= {0, 1, 2, 3}
    assert_rows_equal(
        result, zip(profiles.index, profiles.mean(axis=1), cluster_ids, distances)
    )


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        pytest.param("forecast_city_load", learning.CITY_ACTUALS_SQL, id="cities"),
        pytest.param("forecast_meter_load", learning.METER_ACTUALS_SQL, id="meters"),
    ],
)
def test_forecast_covers_every_series_and_hour(result, statement, data_dir):
    reference_columns = [
        name
        for name in result.column_names
        if name not in ("predicted_kwh", "upper_kwh")
    ]
    assert_matches_sql(result.select(reference_columns), statement, data_dir)
    for row in result.to_pylist():
        assert (
            0
            <= row["predicted_kwh"]
            <= row.get("upper_kwh", row["predicted_kwh"])
            < np.inf
        )


@parametrize_queries("classify_faulty_days")
def test_every_holdout_review_is_scored(result, data_dir):
    holdout_sql = "FROM meter_reviews WHERE reading_date >= '2025-03-12'"
    assert_matches_sql(
        result.drop_columns(["score", "predicted"]), holdout_sql, data_dir
    )
    scored_pdf = result.to_pandas()
    assert scored_pdf.score.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    assert (scored_pdf.groupby(["meter_id", "reading_date"]).score.nunique() == 1).all()


@parametrize_queries("score_unusual_days")
def test_every_meter_day_is_ranked_by_score(result, data_dir):
    meter_days_sql = f"""WITH {READINGS_CTE}, heard AS (
          SELECT meter_id, event_time::DATE AS reading_date FROM readings WHERE meter_id IS NOT NULL
          AND event_time BETWEEN received_at - INTERVAL 30 DAY AND received_at + INTERVAL 1 DAY),
        period AS (
          SELECT generate_series(min(reading_date), max(reading_date), INTERVAL 1 DAY) AS dates
          FROM heard)
        FROM heard UNION SELECT meter_id, unnest(dates)::DATE FROM meters, period"""
    assert_matches_sql(
        result.select(["meter_id", "reading_date"]), meter_days_sql, data_dir
    )
    ranked_pdf = result.to_pandas()
    assert (
        ranked_pdf["rank"] == ranked_pdf.score.rank(method="min", ascending=False)
    ).all()
