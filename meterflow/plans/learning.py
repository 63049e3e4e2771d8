"""Models trained on the stored readings, with later days held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.times import utc_midnight
from meterflow.models import faults, forecast, load_shapes
from meterflow.plans.views import READINGS_CTE
from meterflow.session import make_unique_path
from meterflow.sources.readings import read_readings
from meterflow.sources.tables import read_table


def cluster_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save four daily load shape clusters, and assign each meter to one."""
    shapes_path = make_unique_path(spark, "shapes")
    return load_shapes.cluster_load_shapes(read_readings(spark, data_dir), shapes_path)


def _actuals_sql(key: str, source: str, start: str, hours: int) -> str:
    """Build reference SQL for a forecast's model-independent columns: actuals and baseline."""
    return f"""
WITH {READINGS_CTE},
usable AS (FROM {source} WHERE consumption_kwh BETWEEN 0 AND 100),
horizon AS (
  SELECT {key}, avg(consumption_kwh) AS baseline_kwh,
         TIMESTAMP '{start}' + to_hours(unnest(range({hours}))) AS hour_start
  FROM usable WHERE event_time < TIMESTAMP '{start}' GROUP BY {key}
),
actuals AS (
  SELECT {key}, date_trunc('hour', event_time) AS hour_start, avg(consumption_kwh) AS actual_kwh
  FROM usable GROUP BY ALL
)
SELECT {key}, hour_start, actual_kwh, baseline_kwh
FROM horizon LEFT JOIN actuals USING ({key}, hour_start)
"""


CITY_ACTUALS_SQL = _actuals_sql(
    "city", "measured SEMI JOIN cities USING (city)", "2025-03-15", 48
)
METER_ACTUALS_SQL = _actuals_sql("meter_id", "attributed", "2025-03-14", 24)


def forecast_city_load(
    spark: SparkSession, data_dir: str, start: date = date(2025, 3, 15)
) -> DataFrame:
    """Forecast each city's hourly mean consumption for the two days from ``start``."""
    cities = read_table(spark, data_dir, "cities")
    return forecast.forecast_cities(
        read_readings(spark, data_dir), cities, utc_midnight(start)
    )


def forecast_meter_load(
    spark: SparkSession, data_dir: str, start: date = date(2025, 3, 14)
) -> DataFrame:
    """Forecast a day of hourly load per meter, with an upper bound usable as an alert threshold."""
    return forecast.forecast_meters(read_readings(spark, data_dir), utc_midnight(start))


def classify_faulty_days(
    spark: SparkSession, data_dir: str, first_scored: date = date(2025, 3, 12)
) -> DataFrame:
    """Train a fault classifier on earlier operator reviews and score the later reviewed days."""
    return faults.classify_faulty_days(
        read_readings(spark, data_dir),
        read_table(spark, data_dir, "meter_reviews"),
        first_scored,
        make_unique_path(spark, "fault-model"),
    )


def score_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all meter-days by anomaly score to detect unknown faults or tampering."""
    meters = read_table(spark, data_dir, "meters")
    return faults.score_unusual_days(read_readings(spark, data_dir), meters)
