"""Consumption aggregates by meter, city and time period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.analytics.windows import compute_hourly_means
from meterflow.functions.numbers import round_for_comparison, pooled_mean, safe_divide
from meterflow.functions.times import (
    DAY,
    HOUR,
    hour_of_day,
    is_weekend,
    period_index,
    period_start,
    utc_date,
)
from meterflow.operators.joins import join_lookup, join_on
from meterflow.operators.medians import compute_weighted_medians
from meterflow.operators.ranking import top_n_per_group
from meterflow.session import materialize_to_parquet
from meterflow.sources.payloads import parse_payloads
from meterflow.sources.readings import (
    PERIOD_COLUMN,
    filter_valid_with_meter_id,
    deduplicate_readings,
    deduplicate_readings_by_period,
)

# Grouping columns for each level of the consumption rollup.
ROLLUP_LEVELS = {
    "city_hour": ("city", "reading_date", "hour_of_day"),
    "city_day": ("city", "reading_date"),
    "city": ("city",),
    "day": ("reading_date",),
    "all": (),
}


def compute_meter_daily_usage(readings: DataFrame) -> DataFrame:
    """Compute each meter's daily total, daily peak and month-to-date consumption."""
    kwh = F.col("consumption_kwh")
    month_to_date_window = Window.partitionBy(
        "meter_id", F.trunc("reading_date", "month")
    ).orderBy("reading_date")
    return (
        deduplicate_readings(readings)
        .groupBy("meter_id", utc_date("event_time").alias("reading_date"))
        .agg(
            F.count("*").alias("n_readings"),
            F.sum(kwh).alias("total_kwh"),
            F.max(kwh).alias("peak_kwh"),
            F.min_by("event_time", F.struct(-kwh, "event_time")).alias("peak_time"),
        )
        .withColumn("month_to_date_kwh", F.sum("total_kwh").over(month_to_date_window))
    )


def roll_up_usage(readings: DataFrame) -> DataFrame:
    """Compute totals and exact distinct meter counts at every level of ``ROLLUP_LEVELS``.

    A meter's readings for an hour share a partition, so city-hour meter counts are pre-aggregated
    locally. Only the coarser levels shuffle meter ids, with one row per day instead of per reading.
    """
    dimensions = ROLLUP_LEVELS["city_hour"]
    group_columns = [*dimensions, "meter_id"]
    grouping_sets = {
        name: [*keys] if keys == dimensions else [*keys, "meter_id"]
        for name, keys in ROLLUP_LEVELS.items()
    }

    def compute_grouping_id(keys: list[str]) -> int:
        return int("".join("0" if name in keys else "1" for name in group_columns), 2)

    level = F.coalesce(
        *(
            F.when(F.grouping_id() == compute_grouping_id(keys), name)
            for name, keys in grouping_sets.items()
        )
    )
    n_meters = F.when(F.grouping("meter_id") == 1, F.count("*")).otherwise(1)
    n_readings, total_kwh = (
        F.sum(name).alias(name) for name in ("n_readings", "total_kwh")
    )
    meter_hourly_totals = (
        deduplicate_readings_by_period(readings, "city")
        .withColumn("reading_date", utc_date("event_time"))
        .withColumn("hour_of_day", hour_of_day("event_time"))
        .groupBy(*group_columns, PERIOD_COLUMN)
        .agg(
            F.count("*").alias("n_readings"),
            F.sum("consumption_kwh").alias("total_kwh"),
        )
    )
    return (
        meter_hourly_totals.groupingSets(list(grouping_sets.values()), *group_columns)
        .agg(level.alias("level"), n_readings, n_meters.alias("n_meters"), total_kwh)
        .groupBy("level", *dimensions)
        .agg(n_readings, F.sum("n_meters").alias("n_meters"), total_kwh)
        .withColumn("avg_consumption", F.col("total_kwh") / F.col("n_readings"))
    )


def compute_daily_peak_load(readings: DataFrame) -> DataFrame:
    """Compute each city's daily peak hour and load factor (mean hourly load divided by peak)."""
    hourly_totals = (
        deduplicate_readings(readings, "city")
        .groupBy("city", period_start("event_time", HOUR).alias("hour_start"))
        .agg(F.sum("consumption_kwh").alias("kwh"))
    )
    peak = F.struct(
        F.col("hour_start").alias("peak_hour"), F.col("kwh").alias("peak_kwh")
    )
    return (
        hourly_totals.groupBy("city", utc_date("hour_start").alias("reading_date"))
        .agg(
            F.count("*").alias("n_hours"),
            F.sum("kwh").alias("total_kwh"),
            F.min_by(peak, F.struct(-round_for_comparison("kwh"), "hour_start")).alias(
                "peak"
            ),
        )
        .select("city", "reading_date", "n_hours", "total_kwh", "peak.*")
        .withColumn("load_factor", safe_divide("total_kwh", "peak_kwh") / 24)
    )


def top_meters(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return the top meters by consumption per city and day, with their share of the total."""
    city_day_keys = ["city", "reading_date"]
    meter_totals = (
        deduplicate_readings(readings, "city")
        .groupBy("city", utc_date("event_time").alias("reading_date"), "meter_id")
        .agg(F.sum("consumption_kwh").alias("total_kwh"))
    )
    top_meters = top_n_per_group(
        meter_totals,
        city_day_keys,
        [round_for_comparison("total_kwh").desc(), "meter_id"],
        count,
    )
    city_totals = meter_totals.groupBy(*city_day_keys).agg(
        F.sum("total_kwh").alias("city_kwh")
    )
    return join_on(top_meters, city_totals, city_day_keys).select(
        *city_day_keys,
        "place",
        "meter_id",
        "total_kwh",
        safe_divide("total_kwh", "city_kwh").alias("share")
    )


def compute_load_profile(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute hourly weekday and weekend load profiles per registered city and premises type."""
    bucketed_readings = filter_valid_with_meter_id(readings).select(
        "meter_id",
        is_weekend("event_time").alias("weekend"),
        hour_of_day("event_time").alias("hour_of_day"),
        "consumption_kwh",
    )
    profile_keys = ["city", "premises", "weekend", "hour_of_day"]
    enriched_readings = join_lookup(
        bucketed_readings, meters.select("meter_id", "city", "premises"), ["meter_id"]
    )

    # Use grouping sets to get each profile's distinct meters and value counts in a single pass.
    meter_keys = [*profile_keys, "meter_id"]
    value_keys = [*profile_keys, "consumption_kwh"]
    grouped = enriched_readings.groupingSets(
        [meter_keys, value_keys], *meter_keys, "consumption_kwh"
    )
    counts = materialize_to_parquet(
        grouped.agg(F.when(F.isnull("meter_id"), F.count("*")).alias("count"))
    )
    value_counts = counts.filter(F.isnull("meter_id"))
    medians = compute_weighted_medians(
        value_counts, profile_keys, {"median_kwh": "consumption_kwh"}
    ).drop("n_rows")
    totals = counts.groupBy(*profile_keys).agg(
        F.sum("count").alias("n_readings"),
        F.count("meter_id").alias("n_meters"),
        pooled_mean("consumption_kwh", "count").alias("avg_consumption"),
    )
    return join_on(totals, medians, profile_keys)


def compare_week_over_week(readings: DataFrame) -> DataFrame:
    """Compare each city's hourly mean with the same hour one day and one week earlier."""
    same_hour_window = Window.partitionBy("city", "hour_of_day").orderBy("day")

    def get_lagged_mean(days: int) -> Column:
        return F.max("avg_consumption").over(
            same_hour_window.rangeBetween(-days, -days)
        )

    return (
        compute_hourly_means(readings, "city")
        .withColumn("hour_of_day", hour_of_day("hour_start"))
        .withColumn("day", period_index("hour_start", DAY))
        .withColumns(
            {
                "day_before_kwh": get_lagged_mean(1),
                "week_before_kwh": get_lagged_mean(7),
            }
        )
        .withColumn("day_ratio", safe_divide("avg_consumption", "day_before_kwh"))
        .withColumn("week_ratio", safe_divide("avg_consumption", "week_before_kwh"))
        .drop("hour_of_day", "day")
    )


def summarise_meter_history(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Summarise stored readings and live topic records per meter, with ids cast to strings."""
    columns = ("meter_id", "event_time", "consumption_kwh")
    stored_readings = filter_valid_with_meter_id(readings).withColumn(
        "meter_id", F.col("meter_id").cast("string")
    )
    live_readings = filter_valid_with_meter_id(parse_payloads(records, columns))
    return (
        stored_readings.select(*columns, F.lit(False).alias("live"))
        .unionByName(live_readings.select(*columns, F.lit(True).alias("live")))
        .groupBy("meter_id")
        .agg(
            F.count_if(~F.col("live")).alias("n_stored"),
            F.count_if("live").alias("n_live"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.avg("consumption_kwh").alias("avg_consumption"),
        )
    )
