"""Helpers for comparing Spark results with equivalent DuckDB SQL queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(sql))


def assert_same_rows(
    result: DataFrame | pa.Table, expected: pa.Table, absolute: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared within a tolerance."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert actual.column_names == expected.column_names
    assert [_normalize_type_name(field.type) for field in actual.schema] == [
        _normalize_type_name(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name], absolute)


def _normalize_type_name(dtype: pa.DataType) -> str:
    return (
        f"list<{dtype.value_type}>"
        if pa.types.is_nested(dtype)
        else str(dtype).removeprefix("large_")
    )


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, absolute: float
) -> None:
    if pa.types.is_nested(actual.type):
        assert (
            pc.list_value_length(actual).to_pylist()
            == pc.list_value_length(expected).to_pylist()
        ), name
        _assert_same_column(
            name, pc.list_flatten(actual), pc.list_flatten(expected), absolute
        )
        return
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls in {name}"
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            rtol=1e-9,
            atol=absolute,
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )
