"""Test the generic operators against brute-force reference implementations.

Size thresholds are lowered so that small inputs exercise the code paths for large inputs.
"""

import statistics
from collections import defaultdict
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.operators import (
    components,
    geometric_median,
    joins,
    medians,
    ordered,
    proximity,
    salting,
)
from meterflow.operators.boxes import with_containing_boxes
from meterflow.operators.link_rules import SpatialLinkRule, SpatiotemporalLinkRule
from meterflow.operators.runs import find_runs, same_as_previous, within
from tests import plain_python
from tests.builders import time_at, table, as_utc
from tests.comparison import assert_rows_equal, to_sorted_rows


@pytest.fixture
def random() -> Random:
    return Random(7)


def collect_groups(labelled_df) -> set[frozenset[int]]:
    members = defaultdict(set)
    for node, cluster in to_sorted_rows(labelled_df.select("id", "cluster")):
        members[cluster].add(node)
    return set(map(frozenset, members.values()))


def test_running_sums_carry_across_chunks(spark, random):
    ids = random.sample(range(-(10**12), 10**12), 300) + [
        2**62 + offset for offset in range(5)
    ]
    rows = [(random.choice(["a", "a", "b", None]), n, random.randrange(9)) for n in ids]
    df = spark.createDataFrame(rows, "key string, id long, value long")
    chunked_df = ordered.chunk_by_quantile(df, F.col("id"))

    expected = []
    for key in ("a", "b", None):
        key_rows = sorted(row for row in rows if row[0] == key)
        expected += [
            (*row, total)
            for row, total in zip(key_rows, accumulate(row[2] for row in key_rows))
        ]
    assert_rows_equal(
        ordered.with_running_aggregate(
            chunked_df, ["key"], ["id"], F.sum, {"sum": F.col("value")}
        ),
        expected,
    )


def test_chunks_stay_small_when_ids_are_skewed(spark):
    skewed_df = spark.range(3_000).union(spark.range(2**60, 2**60 + 3))
    chunked_df = ordered.chunk_by_quantile(skewed_df, F.col("id"))
    assert (
        chunked_df.groupBy("chunk").count().agg(F.max("count")).first()[0] <= 3_000 / 16
    )


@pytest.mark.parametrize("decay", [0.01, 0.8, 0.999])
def test_decayed_sum_matches_recurrence(spark, random, decay):
    terms = [1e250, *(random.uniform(0, 9) for _ in range(3_500))]
    df = spark.createDataFrame(enumerate(terms, start=1), "position long, term double")
    expected_sums = accumulate(terms, lambda acc, term: term + decay * acc)
    result_df = ordered.with_decayed_sum(df, [], F.col("term"), decay, "sum")
    assert_rows_equal(
        result_df.select("position", "sum"), enumerate(expected_sums, start=1)
    )


def test_as_of_join_matches_latest_change_at_or_before_each_row(spark):
    changes = [
        ("a", as_utc(time_at(10)), 2),
        ("a", as_utc(time_at(10)), 1),
        ("a", as_utc(time_at(days=3)), 0),
    ]
    expected = [
        ("a", time_at(9), None),
        ("a", time_at(10), 2),
        ("a", time_at(days=2), 2),
        ("a", time_at(days=9), 0),
    ]
    expected += [("b", time_at(10), None), (None, time_at(10), None)]
    events = [(key, as_utc(time)) for key, time, _ in expected]
    joined_df = ordered.join_as_of(
        spark.createDataFrame(events, "key string, time timestamp"),
        spark.createDataFrame(changes, "key string, since timestamp, value long"),
        keys=["key"],
        time="time",
        valid_from="since",
        values=["value"],
    )
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize("by_value", [False, True])
def test_runs_span_multiple_days(spark, random, by_value):
    hours = sorted({*random.sample(range(400), 200), *range(100, 180)})
    points = [(hour, 0 if 100 <= hour < 180 else random.randrange(2)) for hour in hours]
    runs = [[points[0]]]
    for hour, value in points[1:]:
        prev_hour, prev_value = runs[-1][-1]
        if value == prev_value if by_value else hour - prev_hour <= 2:
            runs[-1].append((hour, value))
        else:
            runs.append([(hour, value)])

    spans_df = spark.createDataFrame(
        [
            (None, as_utc(time_at(hours=hour)), as_utc(time_at(hours=hour)), value, 1)
            for hour, value in points
        ],
        "key string, first_time timestamp, last_time timestamp, value long, n long",
    )
    aggregations = [F.sum("n").alias("n"), F.max("value").alias("value")]
    rule = same_as_previous("value") if by_value else within(7_200)
    assert_rows_equal(
        find_runs(spans_df, ["key"], rule, aggregations, keep=F.col("n") > 1).drop(
            "key", "value"
        ),
        [
            (time_at(hours=run[0][0]), time_at(hours=run[-1][0]), len(run))
            for run in runs
            if len(run) > 1
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_above_broadcast_threshold_uses_salted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 20)
    keys = ["hot"] * 200 + [None] * 50 + ["cold", "unknown"]
    lookup = {"hot": 1, None: 2, "cold": 3, "unused": 4}
    joined_df = joins.join_lookup(
        spark.createDataFrame(zip(keys), "key string"),
        spark.createDataFrame(lookup.items(), "key string, value long"),
        ["key"],
        how,
    )
    assert_rows_equal(
        joined_df,
        [(key, lookup.get(key)) for key in keys if key in lookup or how == "left"],
    )


def test_only_hot_keys_are_salted_and_replicated(spark, monkeypatch):
    monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 20)
    df = spark.range(800, numPartitions=8).select(
        (F.col("id") % 2 * F.col("id")).alias("key")
    )
    salter = salting.KeySalter(df, ["key"])
    salt_counts_df = salter.spread(df).groupBy("key", salting.SALT).count()
    assert_rows_equal(
        salt_counts_df.filter("count > 1"), [(0, salt, 100) for salt in range(4)]
    )
    int_keys_df = df.select(F.col("key").cast("int")).distinct()
    assert salter.replicate(int_keys_df).count() == 400 + 4


def test_hot_key_is_salted_within_single_partition(spark, monkeypatch):
    monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 20)
    df = spark.range(8_000, numPartitions=1).withColumn("key", F.lit("hot"))
    salt_counts_df = (
        salting.KeySalter(df, ["key"]).spread(df).groupBy(salting.SALT).count()
    )
    assert salt_counts_df.agg(F.max("count")).first()[0] < 1_200


@pytest.mark.parametrize("limit", [5, 10**6])
def test_medians_are_exact(spark, random, monkeypatch, limit):
    monkeypatch.setattr(medians, "MAX_VALUES_IN_MEMORY", limit)
    groups = {
        "even": [random.lognormvariate(0, 5) for _ in range(30_000)],
        "odd": [random.random() for _ in range(1_001)],
        "tied": [float(random.randrange(3)) for _ in range(500)],
        "split": [-1e9] * 50 + [1e9 + 2] * 50,
        "constant": [4.0] * 20,
        None: [1.0, 2.0, 3.0, 4.0, 5.0, 60.0],
        "single": [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key string, value double")
    medians_df = medians.compute_group_medians(df, ["key"], {"median": "value"})
    assert set(to_sorted_rows(medians_df)) == {
        (k, len(v), statistics.median(v)) for k, v in groups.items()
    }


@pytest.mark.parametrize("limit", [20, 10**6])
def test_connected_components_handle_long_chains(spark, random, monkeypatch, limit):
    monkeypatch.setattr(components, "MAX_EDGES_IN_MEMORY", limit)
    ids = [2**62 + offset for offset in random.sample(range(10**6), 700)]
    chain = ids[:300]
    star = ids[300:500]
    other_ids = ids[500:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += [(random.choice(other_ids), random.choice(other_ids)) for _ in range(80)]
    labelled_df = components.with_component(
        spark.createDataFrame(zip(ids), "id long"),
        spark.createDataFrame(edges, "id long, other long"),
        node="id",
        name="cluster",
    )
    assert collect_groups(labelled_df) == plain_python.connected_components(ids, edges)


@pytest.fixture
def crowded_places(random) -> list[tuple[float, float]]:
    """Return dense, duplicate and sparse coordinates, plus a pair across the antimeridian."""

    def sample_coords(lat: float, lon: float, stddev: float, count: int):
        return [
            (random.gauss(lat, stddev), random.gauss(lon, stddev)) for _ in range(count)
        ]

    coords = (
        sample_coords(-2, -80, 0.001, 200)
        + [(-2.0, -80.0)] * 120
        + sample_coords(-2, -80, 0.01, 60)
    )
    return (
        coords + sample_coords(84.9, 0, 0.003, 20) + [(0.0, 179.9995), (0.0, -179.9995)]
    )


def find_pairs_within_radius(
    coords: list[tuple[float, float]], radius_m: float
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(coords), 2)
    return [
        (a, b) for (a, p), (b, q) in pairs if plain_python.distance_m(p, q) <= radius_m
    ]


def make_points_df(spark, coords: list[tuple[float, float]]):
    """Build a DataFrame of points, using each zero-based index as both ID and kWh value."""
    rows = [
        (point_id, *coord, float(point_id)) for point_id, coord in enumerate(coords)
    ]
    return spark.createDataFrame(rows, "id long, lat double, lon double, kwh double")


def test_neighbour_totals_are_exact_for_dense_points(
    spark, crowded_places, monkeypatch
):
    monkeypatch.setattr(proximity, "MAX_SPARSE_POINTS", 4)
    neighbours = [[] for _ in crowded_places]
    for a, b in find_pairs_within_radius(crowded_places, 200):
        neighbours[a].append(b)
        neighbours[b].append(a)
    assert_rows_equal(
        proximity.aggregate_neighbours(
            make_points_df(spark, crowded_places), SpatialLinkRule(200), "kwh"
        ),
        [
            (point_id, len(ids), float(sum(ids)))
            for point_id, ids in enumerate(neighbours)
        ],
    )


def test_proximity_operators_scale_to_many_colocated_points(spark):
    colocated_df = spark.range(200_000).withColumns(
        {"lat": -2 + F.col("id") % 2 * 0.0017, "lon": F.lit(-80.0), "kwh": F.lit(1.0)}
    )
    totals_df = proximity.aggregate_neighbours(
        colocated_df, SpatialLinkRule(200), "kwh"
    )
    assert_rows_equal(
        totals_df.groupBy("n_neighbours", "total").count(),
        [(199_999, 199_999.0, 200_000)],
    )
    assert (
        proximity.with_cluster(colocated_df, SpatialLinkRule(200))
        .select("cluster")
        .distinct()
        .count()
        == 1
    )


@pytest.mark.parametrize("radius_m", [25, 200])
def test_clusters_are_exact_for_dense_points(
    spark, crowded_places, monkeypatch, radius_m
):
    monkeypatch.setattr(proximity, "MAX_SPARSE_POINTS", 4)
    clusters = collect_groups(
        proximity.with_cluster(
            make_points_df(spark, crowded_places), SpatialLinkRule(radius_m)
        )
    )
    edges = find_pairs_within_radius(crowded_places, radius_m)
    assert clusters == plain_python.connected_components(
        range(len(crowded_places)), edges
    )


def test_spatiotemporal_clusters_require_overlapping_intervals(
    spark, random, crowded_places, monkeypatch
):
    monkeypatch.setattr(proximity, "MAX_SPARSE_POINTS", 4)
    starts = [random.randrange(300) for _ in crowded_places]
    intervals = [
        (start, start + random.choice([0.125, 1, 1, 1, 2, 6])) for start in starts
    ]
    rows = [
        (point_id, *coord, as_utc(time_at(hours=start)), as_utc(time_at(hours=end)))
        for point_id, (coord, (start, end)) in enumerate(zip(crowded_places, intervals))
    ]
    schema = "id long, lat double, lon double, start timestamp, end timestamp"
    rule = SpatiotemporalLinkRule(200, "start", "end", 6 * 3_600)
    clusters = collect_groups(
        proximity.with_cluster(spark.createDataFrame(rows, schema), rule)
    )

    edges = [
        (a, b)
        for a, b in find_pairs_within_radius(crowded_places, 200)
        if intervals[a][0] < intervals[b][1] and intervals[b][0] < intervals[a][1]
    ]
    assert clusters == plain_python.connected_components(range(len(rows)), edges)


def test_bounding_boxes_of_any_size_include_their_boundaries(spark, random):
    boxes = [
        ("everything", -np.inf, np.inf, -np.inf, np.inf),
        ("undefined", 0.0, np.nan, 0.0, 1.0),
    ]
    for i in range(40):
        lat, lon, size = (
            random.uniform(-2, 2),
            random.uniform(-2, 2),
            10 ** random.uniform(-4, 1),
        )
        boxes.append((f"box {i}", lat, lat + size, lon, lon + size))
    coords = [(random.uniform(-2, 3), random.uniform(-2, 3)) for _ in range(100)]
    coords.append((999.0, -999.0))
    coords += [
        (box[lat_idx], box[lon_idx])
        for box in boxes[2:]
        for lat_idx in (1, 2)
        for lon_idx in (3, 4)
    ]

    points_df = spark.createDataFrame(coords, "lat double, lon double")
    result_df = with_containing_boxes(
        points_df, table(spark, "cities", boxes), "city", "holders"
    )
    assert {(lat, lon): set(names) for lat, lon, names in result_df.collect()} == {
        (lat, lon): {
            box[0]
            for box in boxes
            if box[1] <= lat <= box[2] and box[3] <= lon <= box[4]
        }
        for lat, lon in coords
    }


@pytest.mark.parametrize("first_sector", [0.05, 1.0])
def test_geometric_medians_converge_within_tolerance(
    spark, random, monkeypatch, first_sector
):
    monkeypatch.setattr(geometric_median, "FIRST_SECTOR", first_sector)
    random_coords = [(2 + random.random(), random.random()) for _ in range(51)]
    groups = {
        "one place": [(-1.23456, -79.1)] * 7,
        "two places": [(0.0, 1.0), (1.0, 0.0)],
        "line": [(0.1 * step**2, 0.2 * step**2) for step in range(9)],
        "triangle": [(0.0, 1.0), (1.0, 0.0), (1.5, 1.5)],
        "heavy point": [(1.0, 1.0)] * 50 + random_coords,
        "cloud": [
            (random.expovariate(99), random.gauss(0, 0.01)) for _ in range(2_000)
        ],
    }
    rows = [(name, *coord) for name, coords in groups.items() for coord in coords]
    positions_df = spark.createDataFrame(rows, "name string, lat double, lon double")
    centres_df = geometric_median.compute_geometric_medians(positions_df, "name")
    centres_by_name = {row.name: row for row in centres_df.collect()}

    assert centres_by_name["one place"][1:] == (7, -1.23456, -79.1, 0.0)
    for name, coords in groups.items():
        min_distance = plain_python.min_mean_distance(np.array(coords))
        assert centres_by_name[name].mean_distance == pytest.approx(
            min_distance, rel=1e-3, abs=1e-9
        )
