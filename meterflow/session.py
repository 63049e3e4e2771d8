"""Spark session helpers and shared storage for intermediate results."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from meterflow.files import TempFolders

# Spark packs files into partitions assuming an open cost of 4 MB per file. Parsing payloads is far
# more expensive per byte, and that default would put the largest of many topic files in one task.
PARSING_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

# Target number of narrow rows per task for sorts and aggregations.
ROWS_PER_TASK = 400_000

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On a cluster, use RocksDB to keep streaming state on executor disks rather than on the heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Hadoop's local file system writes its own checksums, and its default rename spawns subprocesses.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_SETTINGS_LOCK = threading.RLock()
_WORKING_TABLES: ContextVar[TempFolders | None] = ContextVar(
    "working_tables", default=None
)


def build_session(
    app_name: str = "meterflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on the tuning.

    If ``master`` is omitted, the value passed to ``spark-submit`` is used.
    """
    mode_settings = (
        _LOCAL_SETTINGS if master and _is_local(master) else _CLUSTER_SETTINGS
    )
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**_SETTINGS, **mode_settings, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with SQL setting overrides that are isolated from other sessions."""
    session = spark.newSession()
    inherited = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in (*inherited, *settings.items()):
        session.conf.set(key, value)
    return session


def _is_local(master: str) -> bool:
    return master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="meterflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a reliable checkpoint, which survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_to_parquet(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory for a loop's next iteration.

    A checkpoint would retain the plan's size estimate. Every join multiplies that estimate, so in
    a loop it soon grows to millions of digits and stalls planning. A table reports its actual size.

    The table is deleted when the innermost ``working_tables`` block exits. Outside such a block,
    it is kept indefinitely.
    """
    return _write_working_table(frame, _WORKING_TABLES.get())


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables written by ``materialize_to_parquet`` in this block on exit, even on failure.

    DataFrames backed by those tables are unusable afterwards. To retain a result, pass it to the
    yielded function, which acts like ``materialize_to_parquet`` called in the enclosing scope.
    """
    retain = partial(_write_working_table, owner=_WORKING_TABLES.get())
    temp_dirs = TempFolders(spark)
    token = _WORKING_TABLES.set(temp_dirs)
    try:
        yield retain
    finally:
        _WORKING_TABLES.reset(token)
        temp_dirs.remove()


def _write_working_table(frame: DataFrame, owner: TempFolders | None) -> DataFrame:
    spark = frame.sparkSession
    path = (
        owner.add(get_shared_folder(spark), "pass")
        if owner
        else make_unique_path(spark, "pass")
    )
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def get_task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count if configured, otherwise the default parallelism."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(partitions or spark.sparkContext.defaultParallelism)


def get_task_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that scales with the row count, keeping rows per task bounded."""
    return max(get_task_count(spark), math.ceil(n_rows / ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent Spark actions concurrently, wait for all of them, then raise any failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    for future in futures:
        future.result()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block, so several writes can reuse it."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
