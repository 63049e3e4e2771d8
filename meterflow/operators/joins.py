"""Null-safe equi-joins that avoid straggler tasks caused by key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.salting import SALT, KeySalter
from meterflow.session import materialize

BROADCAST_BYTES = 32 * 2**20


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join on ``keys``."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join skewed ``facts`` to a ``lookup`` that has few rows per key.

    The lookup is scanned first to estimate its size, so pass a stored or materialised DataFrame.
    Up to ``BROADCAST_BYTES`` it is broadcast to avoid shuffling the facts. Above that, both sides
    are shuffled and hot keys are salted across tasks. Detecting hot keys takes an extra pass over
    the facts, unless ``counts`` supplies the ``count`` of fact rows per key.
    """
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return join_on(facts, F.broadcast(lookup), keys, how)
    salter = KeySalter(facts, keys, counts)
    return join_on(
        salter.spread(facts), salter.replicate(lookup), [*keys, SALT], how
    ).drop(SALT)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this never shuffles a group to one task.

    The input is scanned twice, so it should be cheap to recompute.
    """
    return join_lookup(rows, materialize(rows.groupBy(*keys).agg(*aggregates)), keys)
