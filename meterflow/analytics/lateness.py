"""Reconstruct a streaming monitor's output from stored topic records, without running it.

Assumes that each delivery of records is one micro-batch and that batches run back to back.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.defaults import LATENESS, SPIKE_KWH
from meterflow.functions.numbers import round_for_comparison
from meterflow.functions.times import MINUTE, duration_micros, period_start, add_seconds
from meterflow.operators.joins import join_lookup
from meterflow.operators.ordered import CHUNK_COLUMN, with_running_aggregate
from meterflow.session import materialize_to_parquet
from meterflow.sources.feed import WINDOW_KEY
from meterflow.sources.payloads import parse_payloads

# Spark drops late rows using the watermark from the start of the previous micro-batch.
_WATERMARK_LAG_BATCHES = 2
_DELIVERIES_PER_CHUNK = 16_384


def compute_delivery_clocks(events: DataFrame) -> DataFrame:
    """Compute ``clock``, the reference time for lateness, for each integer ``delivery``.

    This is the maximum ``event_time`` seen as of two deliveries earlier, or null if there is none.
    """
    clocks = materialize_to_parquet(
        events.groupBy("delivery").agg(F.max("event_time").alias("clock"))
    )
    for _ in range(_WATERMARK_LAG_BATCHES):
        clocks = with_running_aggregate(
            clocks.withColumn(
                CHUNK_COLUMN, F.floor(F.col("delivery") / _DELIVERIES_PER_CHUNK)
            ),
            keys=[],
            order=["delivery"],
            aggregate=F.max,
            values={"clock": F.col("clock")},
            include_current=False,
        )
    return materialize_to_parquet(clocks)


def is_window_closed(window_end: Column, lateness: str = LATENESS) -> Column:
    """Return whether the watermark (``clock`` minus ``lateness``) has reached the window end."""
    close_time_micros = F.unix_micros(window_end) + duration_micros(lateness)
    return F.coalesce(close_time_micros <= F.unix_micros("clock"), F.lit(False))


def find_unretracted_spikes(
    records: DataFrame, threshold: float = SPIKE_KWH, lateness: str = LATENESS
) -> DataFrame:
    """Find minute windows emitted as spikes whose final mean is at or below the threshold.

    Assumes a one-second trigger. The feed has no retractions, so subscribers are left with
    ``stale_kwh``, the last emitted mean. Readings are pre-aggregated by second, so each window
    sorts only one row per second in which it was updated, regardless of the city's volume.
    """
    kwh_col = "consumption_kwh"
    batch_totals = materialize_to_parquet(
        parse_payloads(records, ("event_time", kwh_col, "lat", "lon", "city"))
        .groupBy(
            F.unix_seconds("appended_at").alias("delivery"),
            period_start("event_time", MINUTE).alias("window_start"),
            "city",
        )
        .agg(
            F.max("event_time").alias("event_time"),
            F.sum(kwh_col).alias("total"),
            *(F.count(name).alias(f"n_{name}") for name in (kwh_col, "lat", "lon")),
        )
    )
    clocks = compute_delivery_clocks(batch_totals)
    totals_with_clock = join_lookup(
        batch_totals.dropna(subset=WINDOW_KEY), clocks, ["delivery"]
    )
    on_time_totals = totals_with_clock.filter(
        ~is_window_closed(add_seconds("window_start", MINUTE), lateness)
    )

    def running_sum(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*WINDOW_KEY).orderBy("delivery"))

    running_mean = F.try_divide(running_sum("total"), running_sum(f"n_{kwh_col}"))
    is_emitted = (
        (running_sum("n_lat") > 0)
        & (running_sum("n_lon") > 0)
        & (round_for_comparison(running_mean) > threshold)
    )
    return (
        on_time_totals.withColumns(
            {"mean": running_mean, "push": F.when(is_emitted, F.col("delivery"))}
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("push").alias("n_pushed"),
            F.timestamp_seconds(F.max("push")).alias("pushed_at"),
            F.max_by("mean", "push").alias("stale_kwh"),
            F.max_by("mean", "delivery").alias("final_kwh"),
        )
        .filter(
            (F.col("n_pushed") > 0) & (round_for_comparison("final_kwh") <= threshold)
        )
    )
