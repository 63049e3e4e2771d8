"""Hourly load forecasts for cities and individual meters.

Each series has its own seasonal model: a weekday or weekend level multiplied by an hour-of-day
profile. Observations are exponentially weighted by recency, and each estimate is shrunk towards
its parent estimate where data is sparse. Fitting is a single aggregation into 48 seasonal buckets
per series, so all series are fitted together and model size is independent of series length.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.analytics.windows import compute_hourly_means
from meterflow.functions.times import (
    DAY,
    HOUR,
    hour_of_day,
    is_weekend,
    add_seconds,
    seconds_between,
)
from meterflow.operators.joins import join_lookup
from meterflow.session import materialize
from meterflow.sources.readings import (
    filter_valid_with_meter_id,
    filter_plausible_readings,
)

HALF_LIFE_DAYS = 5
BACKTEST_HOURS = 48

# Prior strength at each level of the model, as an equivalent number of recent hourly observations.
_LEVEL_PRIOR = 1.0
_PROFILE_PRIOR = 0.05
_CELL_PRIOR = 8.0
# Floor on the recency weight, so a series with only old data can still be fitted.
_MIN_WEIGHT = 1e-9

# Bin backtest errors in 1% steps to limit the memory used by the percentile.
_ERROR_BIN = 0.01

_SEASONAL_KEY = ["weekend", "hour_of_day"]


def forecast_cities(
    readings: DataFrame, cities: DataFrame, start: datetime, hours: int = 48
) -> DataFrame:
    """Forecast each listed city's hourly mean from ``start``, training only on earlier hours."""
    series = join_lookup(
        _build_hourly_series(readings, "city"), cities.select("city"), ["city"]
    )
    return forecast(materialize(series), "city", start, hours)


def forecast_meters(
    readings: DataFrame, start: datetime, hours: int = 24, coverage: float = 0.9
) -> DataFrame:
    """Forecast each meter's load, with a prediction bound ``upper_kwh`` at the given ``coverage``.

    The bound is a multiplicative margin on the forecast, calibrated by an out-of-sample backtest
    over the ``BACKTEST_HOURS`` before ``start``.
    """
    series = materialize(
        _build_hourly_series(filter_valid_with_meter_id(readings), "meter_id")
    )
    backtest = forecast(
        series, "meter_id", start - timedelta(hours=BACKTEST_HOURS), BACKTEST_HOURS
    )
    upper_bound = F.col("predicted_kwh") * _calibrate_margin(backtest, coverage)
    return forecast(series, "meter_id", start, hours).select(
        "meter_id",
        "hour_start",
        "predicted_kwh",
        upper_bound.alias("upper_kwh"),
        "actual_kwh",
        "baseline_kwh",
    )


def forecast(series: DataFrame, key: str, start: datetime, hours: int) -> DataFrame:
    """Return hourly predictions from ``start``, with actuals and a historical-mean baseline.

    ``start`` must fall on an hour boundary.
    """
    hours_ahead = F.col("hours_ahead")
    horizon = (
        series.sparkSession.range(hours)
        .toDF("hours_ahead")
        .select(add_seconds(F.lit(start), hours_ahead * HOUR).alias("hour_start"))
    )
    actuals = series.filter(F.col("hour_start") >= start).select(
        key, "hour_start", F.col("avg_consumption").alias("actual_kwh")
    )
    return (
        _fit(series.filter(F.col("hour_start") < start), key, start)
        .join(_with_seasonal_key(horizon), _SEASONAL_KEY)
        .join(actuals, [key, "hour_start"], "left")
        .select(key, "hour_start", "predicted_kwh", "actual_kwh", "baseline_kwh")
    )


def _build_hourly_series(readings: DataFrame, key: str) -> DataFrame:
    return compute_hourly_means(
        filter_plausible_readings(readings), key, F.count("*").alias("n_readings")
    )


def _with_seasonal_key(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.withColumns(
        {"weekend": is_weekend("hour_start"), "hour_of_day": hour_of_day("hour_start")}
    )


def _fit(history: DataFrame, key: str, start: datetime) -> DataFrame:
    """Fit each series and return predictions for all 48 seasonal buckets, including empty ones."""
    age_days = seconds_between("hour_start", F.lit(start)) / DAY
    weight = F.greatest(
        F.pow(F.lit(0.5), age_days / HALF_LIFE_DAYS), F.lit(_MIN_WEIGHT)
    )
    kwh = F.col("avg_consumption")
    sum_terms = {
        "weight": weight,
        "weighted_kwh": weight * kwh,
        "n_readings": F.col("n_readings"),
        "total_kwh": F.col("n_readings") * kwh,
    }
    seasonal_sums = (
        _with_seasonal_key(history)
        .groupBy(key, *_SEASONAL_KEY)
        .agg(
            F.struct(
                *(F.sum(term).alias(name) for name, term in sum_terms.items())
            ).alias("sums")
        )
        .groupBy(key)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(_seasonal_index(), "sums"))
            ).alias("cells")
        )
        .withColumn("weekend", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            key,
            *_SEASONAL_KEY,
            F.try_element_at("cells", _seasonal_index()).alias("sums"),
        )
        .select(
            key,
            *_SEASONAL_KEY,
            *(F.zeroifnull(f"sums.{name}").alias(name) for name in sum_terms),
        )
    )

    def window_sum(term: Column | str, *partition_cols: str) -> Column:
        return F.sum(term).over(Window.partitionBy(key, *partition_cols))

    mean, level = F.col("mean"), F.col("level")
    fitted_level = (window_sum("weighted_kwh", "weekend") + _LEVEL_PRIOR * mean) / (
        window_sum("weight", "weekend") + _LEVEL_PRIOR
    )
    profile = F.try_divide(
        window_sum("weighted_kwh", "hour_of_day") + _PROFILE_PRIOR * mean,
        window_sum(F.col("weight") * level, "hour_of_day") + _PROFILE_PRIOR * mean,
    )
    predicted = (
        F.col("weighted_kwh") + _CELL_PRIOR * level * F.zeroifnull(profile)
    ) / (F.col("weight") + _CELL_PRIOR)
    return (
        seasonal_sums.withColumns(
            {
                "mean": window_sum("weighted_kwh") / window_sum("weight"),
                "baseline_kwh": window_sum("total_kwh") / window_sum("n_readings"),
            }
        )
        .withColumn("level", fitted_level)
        .select(key, *_SEASONAL_KEY, predicted.alias("predicted_kwh"), "baseline_kwh")
    )


def _seasonal_index() -> Column:
    return F.col("weekend").cast("int") * 24 + F.col("hour_of_day")


def _calibrate_margin(backtest: DataFrame, coverage: float) -> float:
    """Return the smallest forecast multiplier (>= 1) that achieves ``coverage`` in the backtest."""
    log_ratio = F.log(F.try_divide("actual_kwh", "predicted_kwh"))
    error_bin = F.greatest(F.ceil(log_ratio / _ERROR_BIN), F.lit(0))
    quantile_bin = (
        backtest.filter(F.col("actual_kwh").isNotNull())
        .agg(F.percentile(error_bin, coverage))
        .first()[0]
    )
    return math.exp(_ERROR_BIN * (quantile_bin or 0))
