"""Point-in-box spatial joins, implemented as equi-joins on a multi-resolution grid index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.joins import join_lookup
from meterflow.session import materialize

# Cell sizes, in degrees, are powers of this factor.
_CELL_GROWTH = 8.0
_MIN_CELL_SIZE = _CELL_GROWTH**-3
# Coordinates beyond this limit are clamped to the grid's outermost cells.
_GRID_EDGE = 256.0

_BOUND_COLUMNS = ("lat_min", "lat_max", "lon_min", "lon_max")


def with_containing_boxes(
    points: DataFrame, boxes: DataFrame, name: str, result: str
) -> DataFrame:
    """Add an array of the ``name`` of each box containing ``lat`` and ``lon``, bounds inclusive.

    Each box is indexed in the finest grid whose cell size covers its extent, so it overlaps at
    most four cells and one very large box does not coarsen the index for the rest. Each point
    looks up one cell per populated grid level (at most seven). Point rows are never duplicated.
    """
    extent = F.greatest(
        _clamp_to_grid("lat_max") - _clamp_to_grid("lat_min"),
        _clamp_to_grid("lon_max") - _clamp_to_grid("lon_min"),
        F.lit(_MIN_CELL_SIZE),
    )
    cell_size = F.pow(F.lit(_CELL_GROWTH), "_grid")
    grid_index = materialize(
        boxes.dropna(subset=list(_BOUND_COLUMNS))
        .filter("lat_min <= lat_max AND lon_min <= lon_max")
        .withColumn("_grid", F.ceil(F.log(_CELL_GROWTH, extent)))
        .withColumn(
            "_row",
            F.explode(
                F.sequence(
                    _cell_index("lat_min", cell_size), _cell_index("lat_max", cell_size)
                )
            ),
        )
        .withColumn(
            "_col",
            F.explode(
                F.sequence(
                    _cell_index("lon_min", cell_size), _cell_index("lon_max", cell_size)
                )
            ),
        )
        .groupBy("_grid", "_row", "_col")
        .agg(F.collect_list(F.struct(name, *_BOUND_COLUMNS)).alias("_boxes"))
    )

    def contains_point(box: Column) -> Column:
        in_lat_range = F.col("lat").between(box.lat_min, box.lat_max)
        return in_lat_range & F.col("lon").between(box.lon_min, box.lon_max)

    result_df = points.withColumn(result, F.array().cast("array<string>"))
    for (grid_level,) in grid_index.select("_grid").distinct().collect():
        cell_size = F.lit(_CELL_GROWTH**grid_level)
        indexed_df = result_df.withColumns(
            {
                "_row": _cell_index("lat", cell_size),
                "_col": _cell_index("lon", cell_size),
            }
        )
        lookup = grid_index.filter(F.col("_grid") == grid_level).drop("_grid")
        matching_names = F.coalesce(F.filter("_boxes", contains_point)[name], F.array())
        result_df = (
            join_lookup(indexed_df, lookup, ["_row", "_col"], "left")
            .withColumn(result, F.concat(result, matching_names))
            .drop("_row", "_col", "_boxes")
        )
    return result_df


def _clamp_to_grid(coordinate: str) -> Column:
    return F.least(F.greatest(coordinate, F.lit(-_GRID_EDGE)), F.lit(_GRID_EDGE))


def _cell_index(coordinate: str, cell_size: Column) -> Column:
    return F.floor(_clamp_to_grid(coordinate) / cell_size)
