"""Fault detection features, computed per meter and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.numbers import TOLERANCE
from meterflow.functions.times import hour_of_day, utc_date
from meterflow.sources.readings import PLAUSIBLE_KWH_RANGE

DAY_KEY = ["meter_id", "reading_date"]

# Added before taking logs so that noise in near-zero usage (e.g. a vacant home) is not amplified.
_KWH_FLOOR = 0.02
_JITTER_FLOOR = 0.05

# Features compared against the meter's baseline (its median across days).
_BASELINE_FEATURES = ("level", "jitter")


def compute_day_features(readings: DataFrame) -> DataFrame:
    """Compute features for each meter and UTC date with readings. All are near 0 on a normal day.

    - ``repeats``: fraction of hours whose mean equals the previous hour's, as in a stuck meter.
    - ``level_change``: log ratio of the day's consumption level to the meter's median.
    - ``jitter_change``: log ratio of the day's hour-to-hour variation to the meter's median.
    - ``missing``: fraction of the day's hours without a plausible reading.
    - ``implausible``: fraction of readings that are null or out of range.

    Readings are aggregated to hourly means first, so each window partition contains at most 24
    hourly rows or one row per day for a single meter.
    """
    plausible_kwh = F.when(
        F.col("consumption_kwh").between(*PLAUSIBLE_KWH_RANGE), F.col("consumption_kwh")
    )
    hourly_stats = (
        readings.dropna(subset=["meter_id", "event_time"])
        .groupBy(
            "meter_id",
            utc_date("event_time").alias("reading_date"),
            hour_of_day("event_time").alias("hour"),
        )
        .agg(
            F.log(F.avg(plausible_kwh) + _KWH_FLOOR).alias("log_kwh"),
            F.count(plausible_kwh).alias("n_plausible"),
            F.count("*").alias("n_readings"),
        )
    )
    prev_log_kwh = F.lag("log_kwh").over(Window.partitionBy(*DAY_KEY).orderBy("hour"))
    daily_stats = (
        hourly_stats.withColumn("step", F.abs(F.col("log_kwh") - prev_log_kwh))
        .groupBy(*DAY_KEY)
        .agg(
            F.avg((F.col("step") < TOLERANCE).cast("double")).alias("repeats"),
            F.avg("log_kwh").alias("level"),
            F.log(F.avg("step") + _JITTER_FLOOR).alias("jitter"),
            (1 - F.count("log_kwh") / 24).alias("missing"),
            (1 - F.sum("n_plausible") / F.sum("n_readings")).alias("implausible"),
        )
    )
    meter_window = Window.partitionBy("meter_id")
    baseline_columns = {
        f"usual_{name}": F.median(name).over(meter_window)
        for name in _BASELINE_FEATURES
    }
    return _with_baseline_changes(daily_stats.withColumns(baseline_columns)).fillna(
        0.0, ["repeats"]
    )


def extract_baselines(features: DataFrame) -> DataFrame:
    """Return each meter's baseline medians from the output of ``compute_day_features``."""
    return features.select(
        "meter_id", *(f"usual_{name}" for name in _BASELINE_FEATURES)
    ).distinct()


def apply_baselines(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Recompute the change features against stored ``baselines`` for meters that have one.

    A few days of data give an unreliable baseline, and a single day always equals its own median.
    """
    renames = {f"usual_{name}": f"stored_{name}" for name in _BASELINE_FEATURES}
    joined = features.join(baselines.withColumnsRenamed(renames), "meter_id", "left")
    baseline_columns = {
        current: F.coalesce(stored, current) for current, stored in renames.items()
    }
    return _with_baseline_changes(joined.withColumns(baseline_columns)).select(
        *features.columns
    )


def _with_baseline_changes(features: DataFrame) -> DataFrame:
    return features.withColumns(
        {
            f"{name}_change": F.zeroifnull(F.col(name) - F.col(f"usual_{name}"))
            for name in _BASELINE_FEATURES
        }
    )
