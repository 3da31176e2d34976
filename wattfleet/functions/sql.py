"""Helpers for composing Spark SQL expressions."""

import datetime
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Sequences become arrays and mappings become structs."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, datetime.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Mapping):
        return f"named_struct({comma_join(f'{literal(key)}, {literal(item)}' for key, item in value.items())})"
    if isinstance(value, Iterable):
        return array(map(literal, value))
    raise TypeError(f"No SQL literal for {value!r}")


def comma_join(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def array(expressions: Iterable[str]) -> str:
    return f"array({comma_join(expressions)})"


def struct(expressions: Iterable[str]) -> str:
    return f"struct({comma_join(expressions)})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for DataFrame methods that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]


def pushdown_barrier(expression: str) -> str:
    """Wrap an expensive expression to block predicate pushdown, which would evaluate it again in the filter."""
    return f"explode(array({expression}))"
