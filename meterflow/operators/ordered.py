"""Running aggregates over ordered data that is too large for one task.

A window partitioned by city sorts a large city in one task, and an unpartitioned window does the
same for the whole dataset. These operators split the data into chunks, identified by a ``chunk``
column that is non-decreasing in sort order. Each chunk is scanned independently, starting from a
seed row that aggregates all earlier chunks, so the per-key sort handles only one row per chunk.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.times import DAY, period_index
from meterflow.session import get_task_count

CHUNK_COLUMN = "chunk"
CHUNKS_PER_TASK = 4

# Minimum weight within one block of a decayed sum; determines the block length.
_BLOCK_WEIGHT = 1e-100


def chunk_by_quantile(df: DataFrame, order: Column) -> DataFrame:
    """Assign rows to roughly equal-sized chunks by a numeric sort key of unknown distribution.

    This scans the sort key once. The boundaries are then fixed in the query plan, so chunk
    assignment is deterministic across plan branches and retries.
    """
    n_chunks = CHUNKS_PER_TASK * get_task_count(df.sparkSession)
    keyed_df = df.withColumn("_order", order.cast("double"))
    quantiles = keyed_df.approxQuantile(
        "_order", [i / n_chunks for i in range(1, n_chunks)], 0.25 / n_chunks
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_order", outputCol=CHUNK_COLUMN)
    return bucketizer.transform(keyed_df).drop("_order")


def chunk_by_day(df: DataFrame, time: str) -> DataFrame:
    """Assign rows to one chunk per UTC day, for data with one row per key and timestamp."""
    return df.withColumn(CHUNK_COLUMN, period_index(time, DAY))


def with_running_aggregate(
    chunked_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregate: Callable[[str], Column],
    values: Mapping[str, Column],
    include_current: bool = True,
) -> DataFrame:
    """Add the running ``F.sum``, ``F.min`` or ``F.max`` of each value within each key.

    If ``include_current`` is false, only preceding rows are aggregated and the first row gets null.
    """
    rows = chunked_df.withColumns({**values, "_seed": F.lit(False)})
    prior_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy(CHUNK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        rows.groupBy(*keys, CHUNK_COLUMN)
        .agg(*(aggregate(name).alias(name) for name in values))
        .withColumns(
            {name: aggregate(name).over(prior_chunks_window) for name in values}
        )
        .withColumn("_seed", F.lit(True))
    )
    running_window = (
        Window.partitionBy(*keys, CHUNK_COLUMN)
        .orderBy(F.desc("_seed"), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        rows.unionByName(seeds, allowMissingColumns=True)
        .withColumns({name: aggregate(name).over(running_window) for name in values})
        .filter(~F.col("_seed"))
        .drop("_seed", CHUNK_COLUMN)
    )


def with_position(
    chunked_df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, a 1-based row number per key, or across all rows if ``keys`` is empty."""
    return with_running_aggregate(
        chunked_df, keys, order, F.sum, {"position": F.lit(1).cast("long")}
    )


def with_previous(
    chunked_df: DataFrame, keys: Sequence[str], order: str, *columns: str
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` and ``columns``."""
    values = {"previous": F.struct(order, *columns)}
    return with_running_aggregate(
        chunked_df, keys, [order], F.max, values, include_current=False
    )


def join_as_of(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time: str,
    valid_from: str,
    values: Sequence[str],
) -> DataFrame:
    """Join each row to the ``values`` of its key's latest change at or before ``time``, or nulls.

    Ties on ``valid_from`` resolve to the greatest ``values``. Rows and changes are merged in time
    order, which avoids comparing each row with every change for its key.
    """
    change_events = changes.select(
        *keys,
        F.col(valid_from).alias(time),
        F.struct(valid_from, *values).alias("_change"),
    )
    timeline = chunk_by_day(
        rows.unionByName(change_events, allowMissingColumns=True), time
    )
    is_input_row = F.col("_change").isNull()
    return (
        with_running_aggregate(
            timeline, keys, [time, is_input_row], F.max, {"_in_force": F.col("_change")}
        )
        .filter(is_input_row)
        .select(*rows.columns, *(f"_in_force.{name}" for name in values))
    )


def with_decayed_sum(
    numbered_df: DataFrame, keys: Sequence[str], term: Column, decay: float, name: str
) -> DataFrame:
    """Compute ``sum = term + decay * previous sum`` in ``position`` order, for 0 < decay < 1.

    Within a block of positions, the recurrence is a running sum of terms weighted relative to the
    block's end. Each block's total is then carried forward to later blocks until its weight
    underflows to zero in double precision.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1.")
    block_size = math.ceil(math.log(_BLOCK_WEIGHT, decay))
    max_carry_blocks = math.ceil(math.log(math.ulp(0.0), decay) / block_size)

    block = F.floor((F.col("position") - 1) / block_size)
    offset = (F.col("position") - 1) % block_size
    weight = F.pow(F.lit(decay), block_size - 1 - offset)
    rows = numbered_df.withColumns({"_block": block, "_weighted": term * weight})
    carry_rows = (
        rows.groupBy(*keys, "_block")
        .agg(F.sum("_weighted").alias("_total"))
        .withColumn(
            "_skipped", F.explode(F.sequence(F.lit(0), F.lit(max_carry_blocks)))
        )
        .select(
            *keys,
            (F.col("_block") + F.col("_skipped") + 1).alias("_block"),
            (
                F.col("_total") * F.pow(F.lit(decay), F.col("_skipped") * block_size)
            ).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_first("position"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    decayed_carry = F.zeroifnull(F.sum("_carried").over(running_window)) * F.pow(
        F.lit(decay), offset + 1
    )
    return (
        rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(
            name, F.sum("_weighted").over(running_window) / weight + decayed_carry
        )
        .filter(F.col("position").isNotNull())
        .drop("_block", "_weighted", "_carried")
    )


def chunk_with_lookback(
    df: DataFrame, index: str, lookback: int, length: int
) -> DataFrame:
    """Split rows by integer index into chunks that overlap the previous chunk by ``lookback``.

    A window partitioned by (key, chunk) can then look back that many steps from every row. Copied
    rows are flagged as ``borrowed`` and should be dropped once the window has been computed.
    """
    if lookback > length:
        raise ValueError("A chunk must be at least as long as the lookback.")
    source_chunk = F.floor(F.col(index) / length)
    last_chunk = F.floor((F.col(index) + lookback) / length)
    return df.withColumn(
        CHUNK_COLUMN, F.explode(F.sequence(source_chunk, last_chunk))
    ).withColumn("borrowed", F.col(CHUNK_COLUMN) != source_chunk)
