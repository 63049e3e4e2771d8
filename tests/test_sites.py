"""Test that site detection runs its expensive steps only where needed. All meters are synthetic."""

import pytest
from pyspark.sql import functions as F

from meterflow.analytics import sites
from meterflow.operators import joins, proximity
from tests.builders import time_at, make_reading, readings
from tests.comparison import assert_rows_equal


@pytest.fixture
def rows(spark):
    """Meter 1 has two sites, meter 2 has metres of jitter, and meter 3 drifts 44 m in small steps."""
    lats_by_meter = {1: [1.0, 1.0, 2.0, 999.0], 2: [1.0, 1.00005, 1.0001, None]}
    lats_by_meter |= {3: [1.0, 1.0002, 1.0004, float("nan")], None: [1.0]}
    return readings(
        spark,
        [
            make_reading(time_at(0), 1.0, meter, lat=lat)
            for meter, lats in lats_by_meter.items()
            for lat in lats
        ],
    )


def test_stationary_meters_skip_proximity_search(rows, monkeypatch):
    searched_ids = set()
    original_search = proximity._search

    def search_spy(members_df, *args, **kwargs):
        searched_ids.update(row.meter_id for row in members_df.collect())
        return original_search(members_df, *args, **kwargs)

    monkeypatch.setattr(proximity, "_search", search_spy)
    summary_df = sites.Sites(rows).summary().select("meter_id", "site_no", "n_readings")
    assert_rows_equal(summary_df, [(1, 1, 2), (1, 2, 1), (2, 1, 3), (3, 1, 3)])
    assert searched_ids == {1, 3}


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_only_multi_site_meters_are_joined_on_coordinates(
    rows, monkeypatch, broadcast_bytes
):
    detected_sites = sites.Sites(rows)
    joined_ids = set()

    def join_spy(facts_df, lookup_df, keys, *args):
        if "lat" in keys:
            joined_ids.update(row.meter_id for row in facts_df.collect())
        return joins.join_lookup(facts_df, lookup_df, keys, *args)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(sites, "join_lookup", join_spy)
    site_readings_df = detected_sites.readings()
    assert site_readings_df.dtypes == [*rows.dtypes, ("site_no", "bigint")]
    assert_rows_equal(
        site_readings_df.groupBy("meter_id", "site_no").agg(F.count("*")),
        [
            (1, 1, 2),
            (1, 2, 1),
            (2, 1, 3),
            (3, 1, 3),
            *((m, None, 1) for m in (1, 2, 3, None)),
        ],
    )
    assert joined_ids == {1}
