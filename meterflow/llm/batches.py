"""Running NumPy code on the Arrow batches of a task, in bounded memory."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.llm.documents import sanitize_text
from meterflow.llm.ragged import Ragged, iter_chunk_bounds

# Working arrays are many times the size of their text, so a batch is handled in slices.
SLICE_BYTES = 2**18
BATCH_BYTES = 2**22

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand rows to Python a few megabytes at a time, unless the session names a size.

    By default a batch of texts can hold 64 MB. Both sides buffer it several times over, and a
    worker does not give that memory back.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _release_memory() -> None:
    """Hand freed memory back to the system, or a worker keeps its peak in later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(library := ctypes.CDLL(None), "malloc_trim"):
        library.malloc_trim(0)


def map_arrow_batches(
    rows: DataFrame, compute: Callable, schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` for rows that may be large."""

    def whole_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compute(batches)
        _release_memory()

    _limit_arrow_batch_size(rows.sparkSession)
    whole_task.__name__ = compute.__name__
    return rows.mapInArrow(whole_task, schema)


def iter_text_slices(texts: pa.Array) -> Iterator[Ragged]:
    """The UTF-8 bytes of whole texts, about ``SLICE_BYTES`` at a time."""
    rows = Ragged.from_bytes(texts)
    return (
        rows.between(first, end)
        for first, end in iter_chunk_bounds(rows.offsets, SLICE_BYTES)
    )


def iter_document_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Ragged]]:
    """The ``doc_id`` values and the ``text`` of a task's rows, slice by slice."""
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_slices(batch["text"]):
            # A copy, because a view would keep the texts of its whole batch in memory.
            yield pa.concat_arrays([doc_ids[: len(texts)]]), texts
            doc_ids = doc_ids[len(texts) :]


def map_texts(
    text: Column | str, kind: str, compute: Callable[[Ragged], pa.Array]
) -> Column:
    """A column of type ``kind``; ``compute`` gives one value for each text of a slice."""

    def by_slice(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays([compute(part) for part in iter_text_slices(texts)])
        _release_memory()
        return values

    _limit_arrow_batch_size(SparkSession.active())
    by_slice.__name__ = compute.__name__
    return F.arrow_udf(by_slice, kind)(sanitize_text(text))


class PerWorker:
    """An object that each Python worker builds once from a model file, and keeps between tasks.

    The file's content is broadcast. It is a vocabulary, so it does not grow with the corpus.
    A worker holds on to a broadcast value while its tasks use it, and the object is kept inside.
    """

    def __init__(self, build: Callable[[bytes], Any], model: bytes):
        self._build = build
        self._state = SparkSession.active().sparkContext.broadcast({"model": model})

    def get(self) -> Any:
        state = self._state.value
        if "built" not in state:
            _release_memory()
            state["built"] = self._build(state["model"])
        return state["built"]


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """The offsets of the runs of rows with equal numeric keys, in a batch that has rows."""
    changes = np.logical_or.reduce(
        [np.diff(batch[key].to_numpy()) != 0 for key in keys]
    )
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [batch.num_rows]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut sorted batches so that no group is divided. Groups must be of bounded size.

    Unlike a grouped map, this lets one NumPy call serve thousands of small groups.
    """
    unfinished = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*unfinished, batch])
            last = group_offsets(batch, keys)[-2]
            if last:
                yield batch.slice(0, last)
            unfinished = [batch.slice(last)]
    yield from unfinished
