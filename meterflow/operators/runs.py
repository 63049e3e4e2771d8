"""Merge consecutive time spans into runs (gaps and islands): episodes, sessions, stuck values.

A span has a ``first_time``, a ``last_time`` and aggregate columns. ``agg_exprs`` combine spans and
must preserve their column names, such as ``F.sum("n").alias("n")``, so runs can be merged again.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterflow.functions.times import DAY, period_index, seconds_between

# Tests whether a span continues the previous run, given a time-ordered window partitioned by key.
RunPredicate = Callable[[WindowSpec], Column]


def within(seconds: int) -> RunPredicate:
    """Return a predicate matching spans that start at most ``seconds`` after the run ends."""

    def continues_run(ordered_window: WindowSpec) -> Column:
        run_end = F.max("last_time").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return seconds_between(run_end, "first_time") <= seconds

    return continues_run


def same_as_previous(column: str) -> RunPredicate:
    """Return a predicate matching spans whose ``column`` is unchanged, regardless of time gap."""
    return lambda ordered_window: F.lag(column).over(ordered_window) == F.col(column)


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    continues_run: RunPredicate,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Merge the spans of each key in one sorted pass; ``keys`` must bound the partition size."""
    ordered_window = Window.partitionBy(*keys).orderBy("first_time")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    bounds = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    return (
        spans.withColumn(
            "_starts_run", F.when(continues_run(ordered_window), 0).otherwise(1)
        )
        .withColumn("_run", F.sum("_starts_run").over(cumulative_window))
        .groupBy(*keys, "_run")
        .agg(*bounds, *agg_exprs)
        .drop("_run")
    )


def find_runs(
    spans: DataFrame,
    keys: Sequence[str],
    continues_run: RunPredicate,
    agg_exprs: Sequence[Column],
    keep: Column | None = None,
    period: str | None = None,
) -> DataFrame:
    """Merge spans into runs of any length and return the runs matching the ``keep`` filter.

    Each span must fall within one UTC day. Runs are first computed per day. Only a day's first and
    last run can cross a day boundary, so the final per-key sort sees at most two rows per day.

    If the spans are already partitioned by ``keys`` and a column that is non-decreasing over time,
    pass that column as ``period`` to use it instead of the day and avoid reshuffling them.
    """
    keep = F.lit(True) if keep is None else keep
    daily_keys = [*keys, "_day"]
    day = F.col(period) if period else period_index("first_time", DAY)
    daily_runs = merge_spans(
        spans.withColumn("_day", day), daily_keys, continues_run, agg_exprs
    )

    day_window = Window.partitionBy(*daily_keys).orderBy("first_time")
    is_interior = (
        F.lag("_day").over(day_window).isNotNull()
        & F.lead("_day").over(day_window).isNotNull()
    )
    # Interior runs are final. Adding their start time to the key prevents further merging.
    candidates = daily_runs.withColumn(
        "_final", F.when(is_interior, F.col("first_time"))
    ).filter(F.col("_final").isNull() | keep)

    def continues_across_days(window: WindowSpec) -> Column:
        return continues_run(window) & (F.lag("_day").over(window) != F.col("_day"))

    runs = merge_spans(candidates, [*keys, "_final"], continues_across_days, agg_exprs)
    return runs.filter(keep).drop("_final")
