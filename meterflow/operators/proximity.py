"""Neighbour aggregation and proximity clustering without enumerating all pairs in dense areas.

Points are indexed in a grid, and each point probes the surrounding cells. Points in a sparse cell
are tested individually. A dense cell is tested as one group by its bounding box: it is matched in
full, pruned, or subdivided if it is only partly in range. A million co-located meters therefore
produce one row per neighbour, and the results are exact.

Every point needs a unique bigint ``id``, and the input should be materialised.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.components import with_component
from meterflow.operators.joins import join_lookup, with_group_totals
from meterflow.operators.link_rules import SpatialLinkRule
from meterflow.session import materialize_to_parquet, materialize, get_task_count

MAX_SPARSE_POINTS = 32


def aggregate_neighbours(
    points: DataFrame, rule: SpatialLinkRule, weight: str
) -> DataFrame:
    """Return the count and ``total`` weight of the other points linked to each ``id``."""
    members = _with_coordinates(points, rule).withColumns(
        {"weight": F.col(weight), "label": F.col("id")}
    )
    is_member = F.col("is_member")
    return (
        _search(members, rule, worthwhile=F.lit(True))
        .groupBy("id")
        .agg(
            F.sum(F.col("n_points") - is_member.cast("long")).alias("n_neighbours"),
            F.sum(
                F.col("total") - F.when(is_member, F.col("weight")).otherwise(0)
            ).alias("total"),
        )
    )


def with_cluster(points: DataFrame, rule: SpatialLinkRule) -> DataFrame:
    """Add a ``cluster`` label that two points share if and only if a path of links connects them.

    Points with the same values in the rule's ``within`` columns form one cluster and skip the
    search if their bounding box shows that they are pairwise linked.
    """
    if not rule.within:
        return _cluster_by_link_search(points, rule)
    boxes = (
        _with_coordinates(points, rule)
        .groupBy(*rule.within)
        .agg(
            F.min("id").alias("cluster"),
            *_bounding_box_aggregates(list(rule.coordinates())),
        )
    )
    cliques = materialize_to_parquet(
        boxes.filter(rule.is_tight()).select(*rule.within, "cluster")
    )
    joined_df = join_lookup(points, cliques, rule.within, "left")
    unclustered_df = materialize_to_parquet(
        joined_df.filter(F.isnull("cluster")).drop("cluster")
    )
    return joined_df.filter(F.isnotnull("cluster")).unionByName(
        _cluster_by_link_search(unclustered_df, rule)
    )


def _cluster_by_link_search(points: DataFrame, rule: SpatialLinkRule) -> DataFrame:
    """Add ``cluster`` by searching for links.

    In dense areas nearly all links are redundant, so points are first merged into partial clusters
    using guaranteed links, which need no search. Each point searches only for partial clusters
    larger than its own, so the largest nearby, which holds most of the points, skips the search.
    """
    members = _with_coordinates(points, rule)
    if _find_dense_cells(members.withColumn("cell", _cell_key(rule, 0))).isEmpty():
        partial_clusters = members.withColumns({"part": F.col("id"), "size": F.lit(1)})
    else:
        labelled_df = materialize_to_parquet(
            with_component(
                members, _build_guaranteed_links(members, rule), "id", "part"
            )
        )
        partial_clusters = materialize(
            with_group_totals(labelled_df, ["part"], F.count("*").alias("size"))
        )

    label = F.struct((-F.col("size")).alias("rank"), "part")
    links = _search(
        partial_clusters.withColumns({"label": label, "weight": F.lit(0.0)}),
        rule,
        worthwhile=F.col("least_label") < F.col("label"),
    ).select(F.col("label.part").alias("id"), F.col("least_label.part").alias("other"))
    return with_component(partial_clusters, links, "part", "cluster").select(
        *points.columns, "cluster"
    )


def _with_coordinates(points: DataFrame, rule: SpatialLinkRule) -> DataFrame:
    return points.withColumns(rule.coordinates())


def _build_guaranteed_links(members: DataFrame, rule: SpatialLinkRule) -> DataFrame:
    """Link every point to the smallest ``id`` in each of its ``rule.meeting_places()`` buckets."""
    point_buckets = _explode_combinations(
        members, rule.meeting_places(), "place"
    ).select("id", "place")
    return with_group_totals(point_buckets, ["place"], F.min("id").alias("other"))


def _search(members: DataFrame, rule: SpatialLinkRule, worthwhile: Column) -> DataFrame:
    """Return one row per point and linked group of points, including self-matches.

    A point's groups are disjoint, and the points in each group are pairwise linked. Groups that
    fail the ``worthwhile`` predicate for a point are pruned, along with their subgroups.
    """
    coordinates = list(rule.coordinates())
    members = members.select("id", "label", "weight", *rule.within, *coordinates)
    cell_ranges = [
        F.sequence(F.floor(axis.lowest), F.floor(axis.highest)) for axis in rule.axes()
    ]
    repartitioned_df = members.repartition(get_task_count(members.sparkSession), "id")
    probes = _explode_combinations(
        repartitioned_df, [*map(F.array, rule.within), *cell_ranges], "area"
    )
    is_full_match = rule.reaches_all() & rule.is_tight()

    # Probes join to groups on "area": initially a top-level cell, then the subdivided parent cell.
    indexed_df = members.withColumn("area", _cell_key(rule, 0))
    match_dfs = []
    for level in count():
        cell = _cell_key(rule, level)
        indexed_df = indexed_df.withColumn("cell", cell)
        groups = materialize(_group_points_by_density(indexed_df, coordinates))
        candidates = join_lookup(probes, groups, ["area"]).filter(
            worthwhile & rule.may_reach()
        )
        is_member = F.coalesce(F.col("single") == F.col("id"), F.col("cell") == cell)
        match_dfs.append(
            candidates.filter(is_full_match).withColumn("is_member", is_member)
        )
        if groups.filter(F.isnull("single")).isEmpty():
            break

        next_level_cols = (*members.columns, F.col("cell").alias("area"))
        probes = materialize_to_parquet(
            candidates.filter(~is_full_match).select(*next_level_cols)
        )
        cells_to_split = materialize(probes.select("area").distinct())
        if cells_to_split.isEmpty():
            break
        indexed_df = materialize_to_parquet(
            join_lookup(indexed_df.select(*next_level_cols), cells_to_split, ["area"])
        )
    return reduce(DataFrame.unionByName, match_dfs)


def _cell_key(rule: SpatialLinkRule, level: int) -> Column:
    scale = float(rule.splits_per_axis**level)
    cell_indices = (F.floor(axis.place * scale) for axis in rule.axes())
    return _struct_key([*map(F.col, rule.within), *cell_indices])


def _struct_key(fields: Sequence[Column]) -> Column:
    return F.struct(*(field.alias(f"_{index}") for index, field in enumerate(fields)))


def _explode_combinations(
    points: DataFrame, arrays: Sequence[Column], name: str
) -> DataFrame:
    """Explode each point into one row per element of the Cartesian product of ``arrays``."""
    element_cols = [f"_pick_{index}" for index in range(len(arrays))]
    exploded_df = points
    for column, array in zip(element_cols, arrays):
        exploded_df = exploded_df.withColumn(column, F.explode(array))
    return exploded_df.select(
        *points.columns,
        _struct_key([F.col(column) for column in element_cols]).alias(name),
    )


def _find_dense_cells(indexed_df: DataFrame) -> DataFrame:
    cell_counts = indexed_df.groupBy("cell").agg(F.count("*").alias("crowd"))
    return cell_counts.filter(F.col("crowd") > MAX_SPARSE_POINTS)


def _group_points_by_density(
    indexed_df: DataFrame, coordinates: Sequence[str]
) -> DataFrame:
    """Build one group per dense cell and a singleton (``single``) per point in sparse cells."""
    return (
        join_lookup(
            indexed_df, materialize(_find_dense_cells(indexed_df)), ["cell"], "left"
        )
        .groupBy("area", "cell", F.when(F.isnull("crowd"), F.col("id")).alias("single"))
        .agg(
            F.min("label").alias("least_label"),
            F.count("*").alias("n_points"),
            F.sum("weight").alias("total"),
            *_bounding_box_aggregates(coordinates),
        )
    )


def _bounding_box_aggregates(coordinates: Sequence[str]) -> list[Column]:
    """Return the aggregates for a group's bounding box, aliased as the link rules expect."""
    return [
        *(F.min(name).alias(f"min_{name}") for name in coordinates),
        *(F.max(name).alias(f"max_{name}") for name in coordinates),
    ]
