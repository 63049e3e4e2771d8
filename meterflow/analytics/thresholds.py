"""Spike threshold calibration from each city's historical readings."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.analytics.windows import compute_minute_means
from meterflow.functions.numbers import TOLERANCE, round_for_comparison
from meterflow.functions.times import DAY, MINUTE, period_index
from meterflow.operators.joins import join_lookup
from meterflow.operators.ordered import CHUNK_COLUMN, chunk_with_lookback
from meterflow.operators.ranking import top_n_per_group
from meterflow.session import materialize_to_parquet, materialize

CANDIDATES_KWH = (0.1, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0)

# Limit on the number of top windows per city that can be clipped individually in one pass.
TAIL_LENGTH = 1_000

_CLIPPED = (
    "city string, n_windows long, n_kept long, mean_kwh double, threshold_kwh double,"
    " n_rounds int, stable boolean"
)


def sweep_thresholds(
    readings: DataFrame, candidates: Sequence[float] = CANDIDATES_KWH
) -> DataFrame:
    """Count the minutes and distinct episodes each candidate threshold would flag per city."""
    minute_means = compute_minute_means(readings).select(
        "city",
        period_index("window_start", MINUTE).alias("minute"),
        round_for_comparison("avg_consumption").alias("kwh"),
    )
    city_window = Window.partitionBy("city", CHUNK_COLUMN).orderBy("minute")
    is_consecutive = F.lag("minute").over(city_window) == F.col("minute") - 1
    lagged_means = (
        chunk_with_lookback(minute_means, "minute", lookback=1, length=DAY // MINUTE)
        .withColumn(
            "kwh_before", F.when(is_consecutive, F.lag("kwh").over(city_window))
        )
        .where(~F.col("borrowed"))
    )

    def count_spikes(threshold: float) -> Column:
        is_spike = F.col("kwh") > threshold
        previous_not_spike = F.col("kwh_before").isNull() | (
            F.col("kwh_before") <= threshold
        )
        return F.struct(
            F.lit(float(threshold)).alias("threshold_kwh"),
            F.count_if(is_spike).alias("n_above"),
            F.count_if(is_spike & previous_not_spike).alias("n_episodes"),
        )

    return (
        lagged_means.groupBy("city")
        .agg(
            F.count("*").alias("n_windows"),
            F.array(*map(count_spikes, candidates)).alias("tallies"),
        )
        .select("city", "n_windows", F.inline("tallies"))
        .withColumn("share_above", F.col("n_above") / F.col("n_windows"))
        .select(
            "city", "threshold_kwh", "n_windows", "n_above", "share_above", "n_episodes"
        )
    )


def calibrate(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each city's spike threshold by iteratively sigma-clipping its minute means.

    Values more than ``sigmas`` standard deviations above the mean are dropped until none remain.
    Clipping is one-sided, so each pass reduces a city to its highest values (the tail) and the
    moments of the rest (the body), then iterates on that summary. A city only needs another pass
    if its threshold falls below the body's maximum.
    """
    remaining_windows = materialize(
        compute_minute_means(readings).select(
            "city", F.col("avg_consumption").alias("kwh")
        )
    )
    pass_results = []
    while True:
        result = materialize(
            _summarise_distribution(remaining_windows).mapInPandas(
                partial(_sigma_clip_batches, sigmas), _CLIPPED
            )
        )
        pass_results.append(result)
        unconverged_cities = result.where(~F.col("stable")).select(
            "city", "threshold_kwh"
        )
        if unconverged_cities.isEmpty():
            break
        remaining_windows = materialize_to_parquet(
            join_lookup(remaining_windows, unconverged_cities, ["city"])
            .where(F.col("kwh") - F.col("threshold_kwh") <= TOLERANCE)
            .select("city", "kwh")
        )

    final_pass_columns = ("n_kept", "mean_kwh", "threshold_kwh")
    return (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy("city")
        .agg(
            F.max("n_windows").alias("n_windows"),
            *(F.max_by(name, "stable").alias(name) for name in final_pass_columns),
            F.sum("n_rounds").cast("int").alias("n_rounds"),
        )
    )


def _summarise_distribution(windows: DataFrame) -> DataFrame:
    """Return each city's top values (fewer than ``TAIL_LENGTH``) and the moments of the rest."""
    top_windows = top_n_per_group(windows, ["city"], [F.desc("kwh")], TAIL_LENGTH)
    cutoffs = materialize(
        top_windows.groupBy("city").agg(F.min("kwh").alias("body_max"))
    )
    in_body = F.col("kwh") <= F.col("body_max")
    body_kwh = F.when(in_body, F.col("kwh"))
    return (
        join_lookup(windows, cutoffs, ["city"])
        .groupBy("city", "body_max")
        .agg(
            F.count(body_kwh).alias("body_count"),
            F.avg(body_kwh).alias("body_mean"),
            F.var_pop(body_kwh).alias("body_variance"),
            F.collect_list(F.when(~in_body, F.col("kwh"))).alias("tail"),
        )
    )


def _sigma_clip_batches(
    sigmas: float, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            _sigma_clip(summary, sigmas) for summary in batch.itertuples()
        )


def _sigma_clip(summary, sigmas: float) -> dict:
    """Sigma-clip one city's tail until the threshold converges or falls below ``body_max``."""
    tail = np.sort(np.asarray(summary.tail, dtype=float))
    n_rounds = 0
    while True:
        count = summary.body_count + len(tail)
        mean = summary.body_mean + (tail - summary.body_mean).sum() / count
        body_mean_sq_deviation = summary.body_variance + (summary.body_mean - mean) ** 2
        variance = (
            summary.body_count * body_mean_sq_deviation + ((tail - mean) ** 2).sum()
        ) / count
        threshold = mean + sigmas * np.sqrt(variance)

        outlier_mask = tail - threshold > TOLERANCE
        body_has_outliers = summary.body_max - threshold > TOLERANCE
        n_rounds += bool(body_has_outliers or outlier_mask.any())
        if body_has_outliers or not outlier_mask.any():
            return {
                "city": summary.city,
                "n_windows": summary.body_count + len(summary.tail),
                "n_kept": count,
                "mean_kwh": mean,
                "threshold_kwh": threshold,
                "n_rounds": n_rounds,
                "stable": not body_has_outliers,
            }
        tail = tail[~outlier_mask]
