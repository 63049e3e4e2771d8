"""Receivers for the monitor's feed.

A receiver is called with a batch of ``window_start``, ``city`` and ``line``, and the batch id.
After a failure it is retried with the same batch, so delivery is at-least-once.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial
from itertools import chain
from types import SimpleNamespace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.ordered import chunk_by_quantile, with_position
from meterflow.sinks.batch_log import BatchLog
from meterflow.sources.feed import WINDOW_KEY
from meterflow.sources.tables import SCHEMAS

Receiver = Callable[[DataFrame, int], None]
ConnectionFactory = Callable[[], AbstractContextManager]


def to_connection(connect: ConnectionFactory) -> Receiver:
    """Return a receiver that sends each line as one message, directly from the executors.

    ``connect()`` must return a context manager with a ``send(text)`` method. Each non-empty
    partition opens one connection and sends its lines ordered by window and city.
    """

    def send_partition(rows: Iterator[Row]) -> None:
        first_row = next(rows, None)
        if first_row is None:
            return
        with connect() as connection:
            for row in chain([first_row], rows):
                connection.send(row.line)

    def send_batch(lines: DataFrame, batch_id: int) -> None:
        lines.sortWithinPartitions(*WINDOW_KEY).select("line").foreachPartition(
            send_partition
        )

    return send_batch


def to_subscribers(
    get_subscribers: Callable[[int], Mapping[str, ConnectionFactory]],
    closed: tuple[type[Exception], ...] = (ConnectionError,),
) -> Receiver:
    """Return a receiver that sends each line to every subscriber in ``get_subscribers(batch_id)``.

    A connection that raises one of the ``closed`` exceptions is logged and dropped without
    affecting the monitor or the other subscribers. Any other exception propagates.
    """

    def send_batch(lines: DataFrame, batch_id: int) -> None:
        if subscribers := dict(get_subscribers(batch_id)):
            to_connection(partial(_fan_out, subscribers, closed))(lines, batch_id)

    return send_batch


@contextmanager
def _fan_out(
    subscribers: Mapping[str, ConnectionFactory], closed: tuple[type[Exception], ...]
) -> Iterator:
    """Yield a connection that forwards each message to all subscribers that are still connected."""
    active_connections = {}

    @contextmanager
    def handle_disconnect(name: str) -> Iterator[None]:
        try:
            yield
        except closed as error:
            active_connections.pop(name, None)
            logging.getLogger(__name__).warning(
                "Subscriber %s is gone: %r", name, error
            )

    def send(text: str) -> None:
        for name, connection in list(active_connections.items()):
            with handle_disconnect(name):
                connection.send(text)

    with ExitStack() as stack:
        for name, connect in subscribers.items():
            stack.enter_context(handle_disconnect(name))
            with handle_disconnect(name):
                active_connections[name] = stack.enter_context(connect())
        yield SimpleNamespace(send=send)


def to_websocket(uri: str) -> Receiver:
    """Return a receiver for a WebSocket relay. Every executor needs the ``websockets`` package."""
    try:
        from websockets.sync.client import connect
    except ImportError as error:
        raise RuntimeError(
            "Pushing to a WebSocket needs the websockets package."
        ) from error
    return to_connection(partial(connect, uri))


def to_text_files(output_dir: str) -> Receiver:
    """Return a receiver that appends lines to UTF-8 text files in a shared directory."""

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        lines.select("line").write.mode("append").text(output_dir)

    return write_batch


def to_all(*receivers: Receiver) -> Receiver:
    """Return a receiver that passes each batch to the given receivers in order."""

    def dispatch_batch(lines: DataFrame, batch_id: int) -> None:
        for receiver in receivers:
            receiver(lines, batch_id)

    return dispatch_batch


class FeedLog:
    """A receiver that stores the feed exactly once, in a fixed order, for subscribers to stream.

    It uses the feed message schema, so the dashboard and other feed jobs can read its directory.
    ``message_id`` increases by batch, then window, then city, with gaps between batches.
    """

    IDS_PER_BATCH = 10**10

    def __init__(self, spark: SparkSession, path: str):
        self.messages = BatchLog(spark, path, SCHEMAS["feed_messages"])

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        chunked_df = chunk_by_quantile(lines, F.unix_seconds("window_start"))
        messages = with_position(chunked_df, [], WINDOW_KEY).withColumns(
            {
                "message_id": batch_id * self.IDS_PER_BATCH + F.col("position"),
                "received_at": F.current_timestamp(),
            }
        )
        self.messages.append(messages, batch_id)
