"""Exact medians for groups of any size, with a single scan of the input.

The scan builds a frequency table that all later steps use. Spark's ``percentile`` buffers all of a
group's distinct values in one task, so if any group's cardinality is too high, medians are computed
from a cumulative count over chunks of the values instead.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.joins import join_lookup, join_on
from meterflow.operators.ordered import chunk_by_quantile, with_running_aggregate
from meterflow.session import materialize_to_parquet

MAX_VALUES_IN_MEMORY = 200_000


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], medians: Mapping[str, str]
) -> DataFrame:
    """Return each group's ``n_rows`` and exact medians, given as ``{output_col: input_col}``.

    Input columns must not contain null or NaN. For an even count, the two middle values are averaged.
    """
    return compute_weighted_medians(
        value_counts(df, [*keys, *medians.values()]), keys, medians
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each distinct combination of ``columns``, materialised to Parquet."""
    return materialize_to_parquet(df.groupBy(*columns).count())


def compute_weighted_medians(
    counts: DataFrame, keys: Sequence[str], medians: Mapping[str, str]
) -> DataFrame:
    """Like ``compute_group_medians``, but for a materialised DataFrame weighted by ``count``."""
    n_rows = F.sum("count").alias("n_rows")
    group_sizes = counts.groupBy(*keys).agg(n_rows, F.count("*").alias("_values"))
    if (group_sizes.agg(F.max("_values")).first()[0] or 0) <= MAX_VALUES_IN_MEMORY:
        # Shuffling the counts is much cheaper than shuffling partial percentile buffers.
        median_exprs = (
            F.percentile(column, 0.5, F.col("count")).alias(name)
            for name, column in medians.items()
        )
        return counts.repartition(*keys).groupBy(*keys).agg(n_rows, *median_exprs)

    group_sizes = materialize_to_parquet(group_sizes.drop("_values"))
    counts_with_totals = materialize_to_parquet(
        join_lookup(counts.select(*keys, *medians.values(), "count"), group_sizes, keys)
    )
    median_dfs = (
        _median_by_cumulative_count(counts_with_totals, keys, *spec)
        for spec in medians.items()
    )
    return reduce(partial(join_on, keys=keys), median_dfs, group_sizes)


def _median_by_cumulative_count(
    counts_with_totals: DataFrame, keys: Sequence[str], name: str, column: str
) -> DataFrame:
    """Average the smallest values whose cumulative counts reach and exceed half of ``n_rows``."""
    chunked_df = chunk_by_quantile(counts_with_totals, F.col(column))
    cumulative_df = with_running_aggregate(
        chunked_df, keys, [column], F.sum, {"_so_far": F.col("count")}
    )
    doubled_count = 2 * F.col("_so_far")
    total = F.col("n_rows")

    def min_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col(column)))

    median = (
        min_where(doubled_count >= total) / 2 + min_where(doubled_count > total) / 2
    )
    return cumulative_df.groupBy(*keys).agg(median.alias(name))
