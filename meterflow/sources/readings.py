"""Read, filter and deduplicate stored readings, the starting point for most reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.numbers import is_finite
from meterflow.functions.times import DAY, HOUR, period_start
from meterflow.operators.joins import join_lookup
from meterflow.session import materialize, get_task_count_for_rows
from meterflow.sources.tables import read_table

# Models train only on readings in this range, which excludes error codes such as 9999.99.
PLAUSIBLE_KWH_RANGE = (0.0, 100.0)

# A meter id with more readings than this is a hot key, e.g. a default id shared by many devices.
BUSY_METER_READINGS = 200_000

PERIOD_COLUMN = "period"

FLAT_SCHEMA = (
    "meter_id bigint, event_time timestamp, consumption_kwh double, lat double, lon double,"
    " city string, received_at timestamp"
)


def flatten_location(readings: DataFrame) -> DataFrame:
    """Flatten the ``location`` struct into ``lat`` and ``lon``, as the whole library expects."""
    return readings.select("*", "location.lat", "location.lon").drop("location")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_location(read_table(spark, data_dir, "meter_readings"))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null event time and a finite consumption."""
    return readings.filter(
        F.col("event_time").isNotNull() & is_finite("consumption_kwh")
    )


def filter_valid_with_meter_id(readings: DataFrame) -> DataFrame:
    """Keep valid readings with a non-null ``meter_id``."""
    return filter_valid_readings(readings).filter(F.col("meter_id").isNotNull())


def filter_plausible_readings(readings: DataFrame) -> DataFrame:
    """Keep valid readings whose consumption is within ``PLAUSIBLE_KWH_RANGE``."""
    return filter_valid_readings(readings).filter(
        F.col("consumption_kwh").between(*PLAUSIBLE_KWH_RANGE)
    )


def deduplicate_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return one valid reading per non-null meter id and event time, so that resends count once.

    The most recently received reading is kept. Ties are broken by the highest consumption, then by
    the highest values of ``columns``, which are included in the result.
    """
    return deduplicate_readings_by_period(readings, *columns).drop(PERIOD_COLUMN)


def deduplicate_readings_by_period(readings: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate readings, partitioning them by meter and ``period`` to bound task size.

    See ``deduplicate_readings`` for which reading is kept. ``period`` is the start of the UTC day,
    or of the hour for a hot meter id. Aggregations and windows within a meter's period need no
    further shuffle. Readings are first counted per meter id to detect skew.
    """
    value_columns = ["received_at", "consumption_kwh", *columns]

    def with_period(df: DataFrame, period_seconds: int) -> DataFrame:
        period = period_start("event_time", period_seconds).alias(PERIOD_COLUMN)
        return df.select("meter_id", period, "event_time", *value_columns)

    def deduplicate(df: DataFrame) -> DataFrame:
        key_columns = ["meter_id", PERIOD_COLUMN, "event_time"]
        latest = F.max(F.struct(*value_columns)).alias("winner")
        return df.groupBy(*key_columns).agg(latest).select(*key_columns, "winner.*")

    counts_df = readings.filter(F.isnotnull("meter_id")).groupBy("meter_id").count()
    total_count, max_count = counts_df.agg(F.sum("count"), F.max("count")).first()
    valid_df = with_period(filter_valid_with_meter_id(readings), DAY)
    if (max_count or 0) > BUSY_METER_READINGS:
        hot_keys_df = materialize(
            counts_df.filter(F.col("count") > BUSY_METER_READINGS)
        )
        flagged_df = join_lookup(
            valid_df, hot_keys_df.toDF("meter_id", "_busy"), ["meter_id"], "left"
        )
        # A hot key can have any number of readings per event time, so deduplicate those first.
        deduped_hot_df = deduplicate(
            with_period(flagged_df.filter(F.isnotnull("_busy")), HOUR)
        )
        valid_df = (
            flagged_df.filter(F.isnull("_busy"))
            .drop("_busy")
            .unionByName(deduped_hot_df)
        )
    num_partitions = get_task_count_for_rows(readings.sparkSession, total_count or 0)
    return deduplicate(valid_df.repartition(num_partitions, "meter_id", PERIOD_COLUMN))
