"""Per-group deduplication and top-N selection that discard most rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(frame: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Deduplicate a change log, keeping the row with the highest ``version`` for each key."""
    value_cols = [name for name in frame.columns if name not in keys]
    return (
        frame.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), version).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def top_n_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based row number in ``place``.

    For counts up to 1000, Spark applies the limit within every input partition first, so a large
    group sends no more than ``count`` rows per partition through the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("place", row_number).filter(F.col("place") <= count)
