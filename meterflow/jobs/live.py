"""Orchestrate the live pipeline: the monitor, its subscriber and the downstream dashboard."""

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from meterflow.defaults import ALERT_KWH, CHARTED_CITIES
from meterflow.sinks.mailbox import MessageLogSink
from meterflow.sinks.receivers import Receiver, to_all
from meterflow.streaming.dashboard import Dashboard
from meterflow.streaming.job import drain
from meterflow.streaming.monitor import MonitorJob


def run_live(
    spark: SparkSession,
    output_dir: str,
    run_monitor: Callable[[MonitorJob], object],
    subscriber: MessageLogSink | None = None,
    extra_sinks: Sequence[Receiver] = (),
    cities: Sequence[str] = CHARTED_CITIES,
    alert_kwh: float = ALERT_KWH,
    trigger_interval: str = "500 milliseconds",
) -> Dashboard:
    """Run the dashboard query while the ``run_monitor`` callback runs the monitor job.

    The monitor archives each batch, then sends one message per line to ``subscriber`` and any
    ``extra_sinks``. The dashboard's only input is the text received by the subscriber. If the
    dashboard fails, the monitor stops at its next batch. Restarting with the same ``output_dir``
    resumes both jobs.
    """
    subscriber = subscriber or MessageLogSink(spark, f"{output_dir}/mailbox")
    dashboard = Dashboard(
        spark, f"{output_dir}/dashboard", cities, alert_kwh, rounded=True
    )
    dashboard_query = dashboard.start(subscriber.stream(), every=trigger_interval)

    def check_dashboard(*_: object) -> None:
        if error := dashboard_query.exception():
            raise error

    try:
        run_monitor(
            MonitorJob(
                spark,
                f"{output_dir}/monitor",
                to_all(subscriber, *extra_sinks, check_dashboard),
            )
        )
        drain(dashboard_query)
    finally:
        dashboard_query.stop()
    return dashboard
