"""The feed format: one text line per update to a city's window.

A line holds the window start, the city, and the mean kWh, latitude and longitude::

    2025-03-01 23:01:00, Daule, 3.25, -1.8602, -79.9767
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.numbers import as_column, parse_number
from meterflow.functions.times import format_time, parse_plain_time
from meterflow.operators.columns import evaluate_once
from meterflow.operators.ranking import latest_per_key
from meterflow.sources.tables import read_table

SEPARATOR = ", "
WINDOW_KEY = ("window_start", "city")


def format_feed_line(
    kwh: Column | str = "avg_consumption",
    lat: Column | str = "avg_lat",
    lon: Column | str = "avg_lon",
) -> Column:
    """Format a window as a line; null if any field is null, as omitting it would shift the rest."""
    parts = [format_time("window_start")]
    for field in ("city", kwh, lat, lon):
        parts += [F.lit(SEPARATOR), as_column(field).cast("string")]
    return F.concat(*parts)


def parse_lines(messages: DataFrame) -> DataFrame:
    """Parse ``line`` into typed columns in a table or stream, null where missing or malformed.

    ``label`` is the unparsed first field. The ``written`` struct keeps the original text of each
    valid number, so it can be rounded without the precision loss of a cast to double.
    """
    label, city, kwh, lat, lon = (F.get("_fields", index) for index in range(5))
    numeric_fields = {"consumption_kwh": kwh, "lat": lat, "lon": lon}
    raw_numbers = [
        F.when(F.isnotnull(name), text).alias(name)
        for name, text in numeric_fields.items()
    ]
    return (
        messages.withColumn("_fields", F.split("line", SEPARATOR))
        .withColumns(
            {"label": label, "window_start": parse_plain_time(label), "city": city}
        )
        .withColumns(
            {name: parse_number(text) for name, text in numeric_fields.items()}
        )
        .withColumn("written", F.struct(*raw_numbers))
        .drop("_fields")
    )


def parse_window_columns(line: Column | str = "line") -> list[Column]:
    """Parse a monitor's line back into the window columns that ``format_feed_line`` expects.

    The three means are indexed from the end, so a city name may contain the separator.
    """
    fields = F.split(line, SEPARATOR)
    mean_indices = zip(("avg_consumption", "avg_lat", "avg_lon"), (-3, -2, -1))
    return [
        parse_plain_time(fields[0]).alias("window_start"),
        F.array_join(F.slice(fields, 2, F.size(fields) - 4), SEPARATOR).alias("city"),
        *(
            F.element_at(fields, index).cast("double").alias(name)
            for name, index in mean_indices
        ),
    ]


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored feed messages and parse their fields."""
    return parse_lines(read_table(spark, data_dir, "feed_messages"))


def is_update() -> Column:
    """Return whether a parsed line is a window update, not a malformed or unrelated message."""
    return F.col("window_start").isNotNull() & F.col("consumption_kwh").isNotNull()


def filter_updates(feed: DataFrame) -> DataFrame:
    """Keep the parsed lines with a non-null window start and consumption."""
    return evaluate_once(feed, "window_start", "consumption_kwh").filter(is_update())


def get_latest_updates(feed: DataFrame, *columns: str) -> DataFrame:
    """Return each window's latest update: ``message_id``, ``consumption_kwh`` and ``columns``."""
    updates = filter_updates(feed).select(
        *WINDOW_KEY, "message_id", "consumption_kwh", *columns
    )
    return latest_per_key(updates, WINDOW_KEY, "message_id")
