"""Connected components for graphs of any diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): every node merges into the neighbour with the smallest hash, which shrinks any
graph by a constant factor per step. Once small enough, the remaining graph is labelled in memory.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.joins import join_lookup
from meterflow.session import materialize_to_parquet, materialize, working_tables

MAX_EDGES_IN_MEMORY = 500_000


def with_component(
    rows: DataFrame, edges: DataFrame, node: str, name: str
) -> DataFrame:
    """Add the component label of each row's bigint ``node``, given edges from ``id`` to ``other``.

    Two nodes share a label if and only if a path connects them.
    """
    with working_tables(rows.sparkSession):
        labels = materialize(_label_components(edges, step=0).toDF(node, name))
    return join_lookup(rows, labels, [node], "left").withColumn(
        name, F.coalesce(name, node)
    )


def _label_components(edges: DataFrame, step: int) -> DataFrame:
    """Label each non-isolated node with the id of a representative node in its component."""
    edges = materialize_to_parquet(
        edges.where(F.col("id") != F.col("other"))
        .select(
            F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")
        )
        .distinct()
    )
    if edges.count() <= MAX_EDGES_IN_MEMORY:
        return edges.groupBy().applyInPandas(
            _label_small_graph, "id long, component long"
        )

    leader_candidates = edges.select(
        F.explode(F.array("id", "other")).alias("id"),
        F.least(
            *(
                F.struct(
                    F.xxhash64(endpoint, F.lit(step)).alias("draw"),
                    F.col(endpoint).alias("leader"),
                )
                for endpoint in ("id", "other")
            )
        ).alias("best"),
    )
    leaders = materialize(
        leader_candidates.groupBy("id").agg(
            F.min_by("best.leader", "best.draw").alias("leader")
        )
    )

    # Each iteration replaces one endpoint of every edge with its leader and swaps the endpoints.
    contracted = edges
    for _ in range(2):
        contracted = join_lookup(contracted, leaders, ["id"]).select(
            F.col("other").alias("id"), F.col("leader").alias("other")
        )

    labels = materialize(
        _label_components(contracted, step + 1).withColumnRenamed("id", "leader")
    )
    return join_lookup(leaders, labels, ["leader"], "left").select(
        "id", F.coalesce("component", "leader").alias("component")
    )


def _label_small_graph(edges: pd.DataFrame) -> pd.DataFrame:
    """Label components in memory using vectorised union-find with path compression."""
    ids, endpoints = np.unique(
        edges[["id", "other"]].to_numpy().ravel(), return_inverse=True
    )
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(ids))
    while np.ptp(edge_roots := parent[endpoints], axis=1).any():
        np.minimum.at(parent, edge_roots.max(axis=1), edge_roots.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pd.DataFrame({"id": ids, "component": ids[parent]})
