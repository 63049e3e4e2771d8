"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterflow.plans import (
    alerting,
    consumption,
    dashboard,
    geography,
    learning,
    maintenance,
    monitoring,
    quality,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    monitoring,
    dashboard,
    alerting,
    consumption,
    quality,
    maintenance,
    geography,
    learning,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
