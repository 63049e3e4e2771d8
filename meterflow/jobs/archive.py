"""Convert feed lines between raw text and typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.defaults import SPIKE_KWH
from meterflow.functions.numbers import DECIMALS, format_decimal
from meterflow.functions.times import utc_date
from meterflow.operators.columns import evaluate_once
from meterflow.operators.joins import with_group_totals
from meterflow.session import materialize
from meterflow.sinks.folders import create_partitioned_writer
from meterflow.sinks.partitioned_table import PartitionedTable
from meterflow.sources.feed import (
    WINDOW_KEY,
    get_latest_updates,
    format_feed_line,
    is_update,
    parse_lines,
)

MIGRATED_SCHEMA = (
    "window_start timestamp, city string, consumption_kwh double, lat double, lon double,"
    " n_copies bigint, n_versions bigint, window_date date"
)
QUARANTINE_SCHEMA = "line string, reason string"


def export_snapshot(
    feed: DataFrame, destination: str, threshold: float = SPIKE_KWH
) -> DataFrame:
    """Export the latest feed line for each window above the threshold, partitioned by UTC date.

    The destination must be a new directory. Returns the selected windows; those without
    coordinates have a null line and are not written.
    """
    raw_values = (F.col("written")[name] for name in ("consumption_kwh", "lat", "lon"))
    line = format_feed_line(*(format_decimal(value, DECIMALS) for value in raw_values))
    snapshot = materialize(
        get_latest_updates(feed, "written")
        .filter(F.col("consumption_kwh") > threshold)
        .select(*WINDOW_KEY, line.alias("line"))
    )
    lines = snapshot.filter(F.isnotnull("line"))
    output_df = lines.select("line", utc_date("window_start").alias("window_date"))
    create_partitioned_writer(output_df, "window_date").text(destination)
    return snapshot


def migrate_archive(archive: DataFrame, output_dir: str) -> DataFrame:
    """Migrate an archive of raw feed lines to a typed, deduplicated table and return it.

    The lines are unordered, so every version of a window is kept and none is marked as final.
    Lines missing a timestamp or consumption value are quarantined unchanged. A rerun overwrites
    both tables.
    """
    spark = archive.sparkSession
    table = PartitionedTable(
        spark, f"{output_dir}/windows", MIGRATED_SCHEMA, "window_date"
    )
    quarantine = PartitionedTable(
        spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA, "reason"
    )

    parsed_df = evaluate_once(parse_lines(archive), "window_start", "consumption_kwh")
    versions = materialize(
        parsed_df.filter(is_update())
        .groupBy(*WINDOW_KEY, "consumption_kwh", "lat", "lon")
        .agg(F.count("*").alias("n_copies"))
    )
    versions_with_counts = with_group_totals(
        versions, WINDOW_KEY, F.count("*").alias("n_versions")
    )
    table.replace(
        versions_with_counts.withColumn("window_date", utc_date("window_start"))
    )
    reason = F.when(F.isnull("window_start"), "no_time").otherwise("no_consumption")
    quarantine.replace(parsed_df.filter(~is_update()).withColumn("reason", reason))

    migrated_df = table.read()
    stored_count = (
        migrated_df.agg(F.zeroifnull(F.sum("n_copies"))).first()[0]
        + quarantine.read().count()
    )
    if stored_count != (expected_count := archive.count()):
        raise RuntimeError(
            f"The archive has {expected_count} lines, but {stored_count} were stored."
        )
    return migrated_df
