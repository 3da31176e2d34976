"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries run the operators and jobs on the directory's tables with standard parameters. Any output is written to a new
path in the session's shared directory. Where a result can be expressed in SQL, the ``<NAME>_SQL`` constant next to the
query is a DuckDB reference implementation, written for clarity rather than scale; the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattfleet.plans import (
    alarms,
    captures,
    dashboard,
    energy,
    exports,
    learning,
    loading,
    quality,
    resampling,
    selections,
    signals,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    loading,
    captures,
    exports,
    selections,
    quality,
    energy,
    resampling,
    signals,
    alarms,
    dashboard,
    learning,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all queries (the public functions defined in the topic modules), keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
