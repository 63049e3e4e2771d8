"""Run the jobs and named queries of the meter-monitoring system."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterflow import defaults
from meterflow.analytics.sites import SITE_STEP_M, Sites
from meterflow.jobs.archive import export_snapshot, migrate_archive
from meterflow.jobs.backfill import backfill
from meterflow.jobs.compaction import TARGET_FILE_BYTES, append_batches, compact
from meterflow.jobs.end_to_end import run_end_to_end
from meterflow.jobs.live import run_live
from meterflow.jobs.loads import CleanReadings, HourlyStats, SpikeSummaries
from meterflow.jobs.publish import publish
from meterflow.models.day_features import DAY_KEY, compute_day_features
from meterflow.models.faults import score_faults, train_fault_model
from meterflow.plans.catalog import get_named_queries
from meterflow.session import build_session, materialize, working_tables
from meterflow.sinks import receivers
from meterflow.sinks.mailbox import MessageLogSink
from meterflow.sources.feed import parse_lines
from meterflow.sources.readings import flatten_location
from meterflow.sources.tables import read_path, stream_path
from meterflow.sources.topics import union_sources, stream_topics
from meterflow.streaming.curation import CurationJob
from meterflow.streaming.dashboard import CityAverages, CurrentWindows, Dashboard
from meterflow.streaming.ingest import DistinctReadings, Ingest, SubscriptionJob
from meterflow.streaming.job import StreamJob
from meterflow.streaming.meters import MeterStatus, PremisesLoad
from meterflow.streaming.monitor import (
    ClosedWindowJob,
    MonitorJob,
    SlidingAverage,
    WindowJob,
)
from meterflow.streaming.publisher import PublisherJob
from meterflow.streaming.spikes import RelativeSpikes, SpikeSessions
from meterflow.streaming.throttle import AlertThrottle

Arguments = argparse.Namespace

# Streaming jobs that only need an input stream and an output directory, grouped by source type.
TOPIC_JOBS = {
    "ingest": Ingest,
    "subscribe": SubscriptionJob,
    "distinct-readings": DistinctReadings,
    "closed-windows": ClosedWindowJob,
    "sliding-average": SlidingAverage,
    "spike-sessions": SpikeSessions,
    "relative-spikes": RelativeSpikes,
    "meter-status": MeterStatus,
}
FEED_JOBS = {
    "city-averages": CityAverages,
    "current-windows": CurrentWindows,
    "alert-throttle": AlertThrottle,
}
LOAD_JOBS = {
    "clean-readings": CleanReadings,
    "hourly-stats": HourlyStats,
    "spike-summaries": SpikeSummaries,
}

# Options shared by several commands.
_OPTIONS = {
    "--readings": {"required": True, "help": "Parquet table of meter readings"},
    "--feed": {
        "required": True,
        "help": "Parquet table of feed messages, such as a feed log",
    },
    "--source": {
        "required": True,
        "nargs": "+",
        "help": "kafka://host:port, a .parquet table of topic records, or a folder of topics",
    },
    "--topics": {"nargs": "+", "help": "topics to read (default: all city topics)"},
    "--reader-option": {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "VALUE"),
        "help": "an option of Spark's reader, such as maxOffsetsPerTrigger; may be repeated",
    },
    "--prefix": {
        "default": defaults.TOPIC_PREFIX,
        "help": "what city topics begin with",
    },
    "--destination": {
        "required": True,
        "help": "kafka://host:port or a folder of topics",
    },
    "--cities": {
        "nargs": "+",
        "default": defaults.CHARTED_CITIES,
        "help": "cities to chart",
    },
    "--output": {"required": True, "help": "folder for the job's tables and progress"},
    "--model": {"required": True, "help": "folder of the stored model"},
    "--every": {
        "help": 'run for good, with a batch every "5 seconds" say (default: catch up)'
    },
}
_TOPIC_OPTIONS = (
    "--source",
    "--topics",
    "--prefix",
    "--reader-option",
    "--output",
    "--every",
)
_FEED_OPTIONS = ("--feed", "--output", "--every")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"meterflow {args.command}", args.master
    )
    with working_tables(spark):
        args.run(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterflow", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master such as local[8] (default: spark-submit's)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str, doc_source: object = None
    ):
        summary = (doc_source or handler).__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser.add_argument

    add_arg = add_command(
        "publish", _publish, "--readings", "--destination", "--prefix"
    )
    add_arg(
        "--set-aside", required=True, help="folder for readings without a legal topic"
    )
    publish_options = ("--readings", "--destination", "--prefix", "--output", "--every")
    add_command("publish-live", _publish_live, *publish_options)

    add_arg = add_command("monitor", _run_monitor, *_TOPIC_OPTIONS)
    add_arg("--window", default=defaults.WINDOW_SIZE, help="length of a window")
    add_arg(
        "--lateness",
        default=defaults.LATENESS,
        help="how long a window takes late readings",
    )
    add_arg(
        "--threshold", type=float, default=defaults.SPIKE_KWH, help="mean kWh to exceed"
    )
    add_arg("--websocket", help="push lines to this ws:// address")
    add_arg("--text-feed", help="append lines to text files in this folder")
    add_arg("--feed-log", help="log lines in this folder, for the dashboard to read")
    add_arg(
        "--mailbox", help="push lines to a subscriber that logs them in this folder"
    )

    add_arg = add_command("dashboard", _run_dashboard, *_FEED_OPTIONS, "--cities")
    add_arg(
        "--threshold",
        type=float,
        default=defaults.ALERT_KWH,
        help="kWh that raises an alert",
    )

    add_arg = add_command("live", _run_live, *_TOPIC_OPTIONS, "--cities")
    add_arg(
        "--threshold",
        type=float,
        default=defaults.ALERT_KWH,
        help="kWh that raises an alert",
    )

    add_arg = add_command("curate", _curate, *_TOPIC_OPTIONS)
    add_arg("--city-names", required=True, help="Parquet table of the cities")

    add_command("end-to-end", _run_end_to_end, "--readings", "--output")

    add_arg = add_command("backfill", _backfill, "--readings", "--output")
    add_arg(
        "--threshold", type=float, default=defaults.SPIKE_KWH, help="mean kWh to exceed"
    )
    add_arg("--first", type=date.fromisoformat, help="first UTC date to replace")
    add_arg("--last", type=date.fromisoformat, help="last UTC date to replace")

    for name, job in TOPIC_JOBS.items():
        add_command(name, _run_topic_job, *_TOPIC_OPTIONS, doc_source=job)
    for name, job in FEED_JOBS.items():
        add_command(name, _run_feed_job, *_FEED_OPTIONS, doc_source=job)
    add_arg = add_command(
        "premises-load", _run_premises_load, "--readings", "--output", "--every"
    )
    add_arg("--meters", required=True, help="Parquet table of the meter register")

    add_arg = add_command("load", _run_load_job, "--readings", "--output")
    add_arg("table", choices=LOAD_JOBS)
    add_arg(
        "--number",
        type=int,
        required=True,
        help="the load's number; a repeat is skipped",
    )

    add_arg = add_command("migrate-archive", _migrate_archive, "--output")
    add_arg("--archive", required=True, help="Parquet table of bare feed lines")
    add_arg("--column", default="line", help="the column that holds the lines")
    add_command("export-snapshot", _export_snapshot, "--feed", "--output")
    add_command("archive-feed", _archive_feed, "--feed", "--output")
    add_arg = add_command("compact-archive", _compact_archive)
    add_arg("--archive", required=True, help="folder that archive-feed appends to")
    add_arg(
        "--before",
        type=_parse_utc_time,
        help="merge only batches that start before this UTC time",
    )
    add_arg(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size of a merged file",
    )

    add_arg = add_command("split-sites", _split_sites, "--readings", "--output")
    add_arg(
        "--step", type=float, default=SITE_STEP_M, help="metres that link two readings"
    )

    add_arg = add_command("train-faults", _train_faults, "--readings", "--model")
    add_arg("--verdicts", required=True, help="Parquet table of operators' verdicts")
    add_command("score-faults", _score_faults, "--readings", "--model", "--output")

    add_arg = add_command("query", _run_query)
    add_arg(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_arg("--data-dir", required=True, help="folder of the stored tables")
    add_arg(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _readings(spark: SparkSession, given: Arguments) -> DataFrame:
    return flatten_location(read_path(spark, given.readings, "meter_readings"))


def _read_topics(spark: SparkSession, given: Arguments) -> DataFrame:
    options = dict(given.reader_option or [])
    subscribe = partial(
        stream_topics, spark, topics=given.topics, prefix=given.prefix, **options
    )
    return union_sources(*map(subscribe, given.source))


def _run_streaming_job(job: StreamJob, stream: DataFrame, given: Arguments) -> None:
    job.await_end(job.start(stream, given.every))
    if isinstance(job, WindowJob) and (dropped := job.dropped_as_late()):
        print(
            f"Dropped {dropped} late updates so far; {job.folder}/progress has them by batch."
        )


def _publish(spark: SparkSession, given: Arguments) -> None:
    """Publish each reading as a JSON message to its city's topic."""
    publish(_readings(spark, given), given.destination, given.set_aside, given.prefix)


def _publish_live(spark: SparkSession, given: Arguments) -> None:
    """Stream readings to their topics, resuming from the last checkpoint."""
    job = PublisherJob(spark, given.output, given.destination, given.prefix)
    _run_streaming_job(
        job,
        flatten_location(stream_path(spark, given.readings, "meter_readings")),
        given,
    )


def _run_monitor(spark: SparkSession, given: Arguments) -> None:
    """Compute and archive windowed averages per city, and push those above the threshold."""
    sinks = []
    if given.feed_log:
        sinks.append(receivers.FeedLog(spark, given.feed_log))
    if given.mailbox:
        sinks.append(MessageLogSink(spark, given.mailbox))
    if given.text_feed:
        sinks.append(receivers.to_text_files(given.text_feed))
    if given.websocket:
        sinks.append(receivers.to_websocket(given.websocket))
    receiver = receivers.to_all(*sinks)
    job = MonitorJob(
        spark, given.output, receiver, given.window, given.lateness, given.threshold
    )
    _run_streaming_job(job, _read_topics(spark, given), given)


def _run_dashboard(spark: SparkSession, given: Arguments) -> None:
    """Build the dashboard's log, axis, series, markers, alerts and averages from the feed."""
    job = Dashboard(spark, given.output, given.cities, given.threshold)
    _run_streaming_job(job, stream_path(spark, given.feed, "feed_messages"), given)


def _run_live(spark: SparkSession, given: Arguments) -> None:
    """Run the monitor and a dashboard that consumes its feed."""
    run_monitor = partial(
        _run_streaming_job, stream=_read_topics(spark, given), given=given
    )
    run_live(
        spark, given.output, run_monitor, cities=given.cities, alert_kwh=given.threshold
    )


def _curate(spark: SparkSession, given: Arguments) -> None:
    """Validate topic records and store curated readings and per-minute city aggregates."""
    job = CurationJob(spark, given.output, read_path(spark, given.city_names, "cities"))
    _run_streaming_job(job, _read_topics(spark, given), given)


def _run_end_to_end(spark: SparkSession, given: Arguments) -> None:
    """Publish readings, monitor the topics, and write summary metrics per city."""
    run_end_to_end(_readings(spark, given), given.output).write.parquet(
        f"{given.output}/figures"
    )


def _backfill(spark: SparkSession, given: Arguments) -> None:
    """Detect spikes in historical readings and overwrite the selected date partitions."""
    backfill(
        _readings(spark, given), given.output, given.threshold, given.first, given.last
    )


def _run_topic_job(spark: SparkSession, given: Arguments) -> None:
    _run_streaming_job(
        TOPIC_JOBS[given.command](spark, given.output),
        _read_topics(spark, given),
        given,
    )


def _run_feed_job(spark: SparkSession, given: Arguments) -> None:
    job = FEED_JOBS[given.command](spark, given.output)
    _run_streaming_job(job, stream_path(spark, given.feed, "feed_messages"), given)


def _run_premises_load(spark: SparkSession, given: Arguments) -> None:
    """Aggregate hourly residential and business consumption per city."""
    job = PremisesLoad(spark, given.output, read_path(spark, given.meters, "meters"))
    _run_streaming_job(job, stream_path(spark, given.readings, "meter_readings"), given)


def _run_load_job(spark: SparkSession, given: Arguments) -> None:
    """Merge an incremental load of readings into a persistent table."""
    LOAD_JOBS[given.table](spark, given.output).load(
        _readings(spark, given), given.number
    )


def _migrate_archive(spark: SparkSession, given: Arguments) -> None:
    """Migrate an archive of raw feed lines to a typed table."""
    lines = spark.read.parquet(given.archive).select(given.column).toDF("line")
    migrate_archive(lines, given.output)


def _export_snapshot(spark: SparkSession, given: Arguments) -> None:
    """Export the latest feed line per window as text to bootstrap new subscribers."""
    export_snapshot(
        parse_lines(read_path(spark, given.feed, "feed_messages")), given.output
    )


def _archive_feed(spark: SparkSession, given: Arguments) -> None:
    """Append feed messages to an archive in five-minute batches."""
    append_batches(read_path(spark, given.feed, "feed_messages"), given.output)


def _compact_archive(spark: SparkSession, given: Arguments) -> None:
    """Compact an archive's completed batches into a few large files per date."""
    compact(spark, given.archive, given.before, given.file_bytes)


def _split_sites(spark: SparkSession, given: Arguments) -> None:
    """Cluster readings by location to distinguish devices that share a meter ID."""
    sites = Sites(_readings(spark, given), given.step)
    sites.summary().write.parquet(f"{given.output}/sites")
    sites.readings().write.parquet(f"{given.output}/readings")


def _train_faults(spark: SparkSession, given: Arguments) -> None:
    """Train a fault model on daily meter features, using operator verdicts as labels."""
    features = materialize(compute_day_features(_readings(spark, given)))
    train_fault_model(
        features, read_path(spark, given.verdicts, "meter_reviews"), given.model
    )


def _score_faults(spark: SparkSession, given: Arguments) -> None:
    """Score each meter-day with a saved fault model."""
    features = materialize(compute_day_features(_readings(spark, given)))
    score_faults(features, features.select(*DAY_KEY), given.model).write.parquet(
        given.output
    )


def _run_query(spark: SparkSession, given: Arguments) -> None:
    """Run a named query against a directory of tables."""
    result = get_named_queries()[given.name](spark, given.data_dir)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(truncate=60)
