"""A log-structured streaming table whose update cost scales with batch size, not table size.

Each batch appends only its own changes, which are merged on read. Every ``FAN_IN`` batches are
compacted into one run, every ``FAN_IN`` such runs into one at the next level, and so on. A row is
thus rewritten once per level, and a reader opens fewer than ``FAN_IN`` directories per level.
Their paths are derived from the batch ids, so the table is never listed.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterflow import files
from meterflow.sinks.folders import read_folders, staged_folder

FAN_IN = 16


class MergeLog:
    """Stores runs under ``path/level=L/run=R``, each covering ``FAN_IN ** L`` batches.

    ``combine`` reduces rows of the schema to one per key. It must be associative and commutative,
    as sum, max and last-write-wins are. A retention job may delete any run that has been compacted
    into a higher level.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.combine = combine

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. Ids must be consecutive from 0, including empty batches."""
        level, run = 0, batch_id
        if not self._has(level, run):
            self._write(level, run, changes)
        while run % FAN_IN == FAN_IN - 1:
            runs_to_compact = [(level, run - offset) for offset in range(FAN_IN)]
            level, run = level + 1, run // FAN_IN
            if not self._has(level, run):
                self._write(level, run, self._read(runs_to_compact))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        runs = self._covering_runs()
        rows = self._read(runs)
        return rows if len(runs) == 1 else self._combined(rows)

    def _covering_runs(self) -> list[tuple[int, int]]:
        """Return the runs that cover all batches in order, preferring the highest level."""
        # A batch id has fewer than 64 bits, so no higher level can exist.
        levels = range(64 // (FAN_IN.bit_length() - 1), -1, -1)
        runs, run = [], 0
        for level in levels:
            run *= FAN_IN
            while self._has(level, run):
                runs.append((level, run))
                run += 1
        return runs

    def _has(self, level: int, run: int) -> bool:
        return files.exists(self.spark, f"{self.path}/{_folder(level, run)}")

    def _read(self, runs: Iterable[tuple[int, int]]) -> DataFrame:
        return read_folders(
            self.spark, self.path, [_folder(*run) for run in runs], self.schema
        )

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows.select(*self.schema.names)).select(*self.schema.names)

    def _write(self, level: int, run: int, rows: DataFrame) -> None:
        with staged_folder(self.spark, self.path, _folder(level, run)) as staging_path:
            self._combined(rows).write.parquet(staging_path)


def _folder(level: int, run: int) -> str:
    return f"level={level}/run={run}"
