"""Helpers to avoid re-evaluating expensive column expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, blocking predicate pushdown so ``columns`` are evaluated only once.

    Spark pushes a filter below a projection by inlining the projected expression, so a filter on
    a parsed column re-parses the text for every reference. A filter cannot be pushed below the
    generator that produces its column, so a single-row ``inline`` acts as a barrier.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns))))
