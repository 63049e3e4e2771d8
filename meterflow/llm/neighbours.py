"""Approximate nearest neighbours by Euclidean distance, using sharded collision-counting indexes.

Vectors are hash-partitioned into shards by id rather than by value, so dense clusters cause no
skew. Every query block searches every shard, and the per-shard results are merged with a top-k
that Spark applies before the shuffle.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.collision_index import CollisionIndex, LshConfig
from meterflow.operators.ranking import top_n_per_group
from meterflow.session import materialize_to_parquet, get_task_count

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 8192

# Each query in a batch needs one collision counter per vector in the shard.
_MAX_COUNTERS_PER_BATCH = 2**23

_CELL_KEYS = ("shard", "block", "dimensions")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    hashing: LshConfig = LshConfig(),
    shard_rows: int = SHARD_ROWS,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Find each query's ``count`` nearest vectors; both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``, the exact distance in
    double precision. Ties are broken by ascending ``vec_id``. A query's candidates are vectors
    with the same dimension and a different id; all are returned if there are fewer than ``count``.

    Rows are ignored if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite element. Duplicate ids are resolved by keeping the lexicographically smallest
    vector. Other columns are dropped. The result is empty if either input is empty.
    """
    vectors = materialize_to_parquet(_filter_valid_vectors(vectors))
    queries = materialize_to_parquet(_filter_valid_vectors(queries))
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_tasks = get_task_count(vectors.sparkSession)

    def group_by_cell(rows: DataFrame, shard: Column, block: Column):
        keyed = rows.select(
            "*",
            shard.alias("shard"),
            block.alias("block"),
            F.size("embedding").alias("dimensions"),
        )
        return keyed.repartition(n_tasks, *_CELL_KEYS).groupBy(*_CELL_KEYS)

    candidates = (
        group_by_cell(
            vectors, _hash_to_partition(n_shards), _explode_partition_ids(n_blocks)
        )
        .cogroup(
            group_by_cell(
                queries, _explode_partition_ids(n_shards), _hash_to_partition(n_blocks)
            )
        )
        .applyInArrow(
            partial(_search_shard, count=count, hashing=hashing),
            "query_id long, vec_id long, score double",
        )
    )
    top_k = top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], count)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    return (
        rows.filter(F.col("vec_id").isNotNull())
        .filter(
            F.forall(vector, lambda x: F.abs(x) < math.inf)
            & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


def _hash_to_partition(count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")


def _explode_partition_ids(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _search_shard(
    shard: pa.Table, block: pa.Table, *, count: int, hashing: LshConfig
) -> pa.Table:
    query_ids = block["vec_id"].to_numpy() if shard.num_rows else np.empty(0, np.int64)
    results = []
    if len(query_ids):
        index = CollisionIndex(shard["vec_id"].to_numpy(), _to_matrix(shard), hashing)
        queries = _to_matrix(block)
        batch_size = math.ceil(_MAX_COUNTERS_PER_BATCH / shard.num_rows)
        for start in range(0, len(queries), batch_size):
            batch_slice = slice(start, start + batch_size)
            results += index.search(query_ids[batch_slice], queries[batch_slice], count)
    return pa.table(
        {
            "query_id": np.repeat(query_ids, [len(ids) for ids, _ in results]),
            "vec_id": np.concatenate([query_ids[:0], *(ids for ids, _ in results)]),
            "score": np.concatenate([[], *(distances for _, distances in results)]),
        }
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(rows.num_rows, -1)
