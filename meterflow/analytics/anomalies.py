"""Anomaly detection against each meter's own baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.analytics.windows import compute_hourly_means
from meterflow.functions.numbers import TOLERANCE, round_for_comparison
from meterflow.functions.times import HOUR, period_index, utc_date
from meterflow.operators.joins import join_lookup
from meterflow.operators.medians import compute_weighted_medians, value_counts
from meterflow.operators.ordered import CHUNK_COLUMN, chunk_with_lookback
from meterflow.operators.runs import find_runs, same_as_previous
from meterflow.session import materialize_to_parquet
from meterflow.sources.readings import (
    PERIOD_COLUMN,
    filter_valid_with_meter_id,
    deduplicate_readings_by_period,
)


def detect_rolling_baseline_spikes(
    readings: DataFrame,
    baseline_hours: int = 24,
    min_hours: int = 12,
    sigmas: float = 3.0,
) -> DataFrame:
    """Find hourly means more than ``sigmas`` standard deviations above a meter's trailing mean."""
    hourly_means = compute_hourly_means(
        filter_valid_with_meter_id(readings), "meter_id"
    ).withColumn("hour", period_index("hour_start", HOUR))
    baseline_window = (
        Window.partitionBy("meter_id", CHUNK_COLUMN)
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    kwh = F.col("avg_consumption")
    return (
        chunk_with_lookback(
            hourly_means, "hour", baseline_hours, length=30 * baseline_hours
        )
        .withColumns(
            {
                "n_baseline": F.count(kwh).over(baseline_window),
                "baseline_kwh": F.avg(kwh).over(baseline_window),
                "deviation": F.stddev_samp(kwh).over(baseline_window),
            }
        )
        .withColumn("limit_kwh", F.col("baseline_kwh") + sigmas * F.col("deviation"))
        .filter(~F.col("borrowed") & (F.col("n_baseline") >= min_hours))
        .filter(kwh - F.col("limit_kwh") > TOLERANCE)
        .select(
            "meter_id", "hour_start", kwh, "n_baseline", "baseline_kwh", "limit_kwh"
        )
    )


def robust_outliers(readings: DataFrame, mad_multiplier: float = 6.0) -> DataFrame:
    """Find outlier readings using each meter's median and median absolute deviation (MAD).

    The readings are scanned twice: once for per-meter value counts, which yield the median, the
    MAD and the skewed join keys, and once to filter for outliers.
    """
    meter_key = ["meter_id"]
    valid_readings = filter_valid_with_meter_id(readings).select(
        "meter_id", "event_time", "consumption_kwh"
    )
    deviation = F.col("consumption_kwh") - F.col("median_kwh")
    abs_deviation = F.abs(deviation).alias("distance")

    counts = value_counts(valid_readings, ["meter_id", "consumption_kwh"])
    medians = materialize_to_parquet(
        compute_weighted_medians(counts, meter_key, {"median_kwh": "consumption_kwh"})
    )
    deviation_counts = join_lookup(counts, medians.drop("n_rows"), meter_key)
    deviation_counts = materialize_to_parquet(
        deviation_counts.select(*meter_key, "median_kwh", "count", abs_deviation)
    )
    mads = compute_weighted_medians(
        deviation_counts, [*meter_key, "median_kwh"], {"mad_kwh": "distance"}
    )
    nonzero_mads = materialize_to_parquet(
        mads.filter(F.col("mad_kwh") > TOLERANCE).drop("n_rows")
    )
    return (
        join_lookup(
            valid_readings,
            nonzero_mads,
            meter_key,
            counts=medians.withColumnRenamed("n_rows", "count"),
        )
        .filter(F.abs(deviation) - mad_multiplier * F.col("mad_kwh") > TOLERANCE)
        .withColumn("score", deviation / F.col("mad_kwh"))
    )


def detect_level_shifts(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Find the single least-squares change point in each meter's daily means.

    Both segments have at least ``min_days`` days. The window functions run on one row per meter
    and day, so high-volume meters do not cause partition skew.
    """
    daily_means = (
        filter_valid_with_meter_id(readings)
        .groupBy("meter_id", utc_date("event_time").alias("shift_date"))
        .agg(F.avg("consumption_kwh").alias("kwh"))
    )
    meter_window = Window.partitionBy("meter_id")
    segment_windows = {
        "before": meter_window.orderBy("shift_date").rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "after": meter_window.orderBy(F.desc("shift_date")).rowsBetween(
            Window.unboundedPreceding, 0
        ),
    }
    for segment, window in segment_windows.items():
        daily_means = daily_means.withColumns(
            {
                f"{segment}_days": F.count("kwh").over(window),
                f"{segment}_kwh": F.avg("kwh").over(window),
                f"{segment}_variance": F.var_pop("kwh").over(window),
            }
        )
    squared_error = sum(
        F.col(f"{segment}_days") * F.col(f"{segment}_variance")
        for segment in segment_windows
    )
    n_days = (F.col("before_days") + F.col("after_days")).alias("n_days")
    change_point = F.struct(n_days, "shift_date", "before_kwh", "after_kwh")
    return (
        daily_means.filter(F.least("before_days", "after_days") >= min_days)
        .groupBy("meter_id")
        .agg(
            F.min_by(
                change_point,
                F.struct(round_for_comparison(squared_error), "shift_date"),
            ).alias("best")
        )
        .select("meter_id", "best.*")
    )


def detect_stuck_meters(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive identical values from a meter."""
    intervals = deduplicate_readings_by_period(readings).select(
        "meter_id",
        PERIOD_COLUMN,
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        F.lit(1).alias("n_readings"),
        "consumption_kwh",
    )
    agg_exprs = [
        F.sum("n_readings").alias("n_readings"),
        F.max("consumption_kwh").alias("consumption_kwh"),
    ]
    has_min_readings = F.col("n_readings") >= min_readings
    return find_runs(
        intervals,
        ["meter_id"],
        same_as_previous("consumption_kwh"),
        agg_exprs,
        has_min_readings,
        PERIOD_COLUMN,
    )
