"""Check each built-in query that has a SQL equivalent against the result of that SQL."""

import inspect

import pytest

from tests.compare import assert_same_rows, run_sql
from wattfleet.plans import all_queries, loading

SQL_BY_QUERY = {
    name: statement
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Linear fits take small differences of large counter values, so their last digits depend on summation order.
LINEAR_FIT_QUERIES = ("energy_trend", "energy_detrended")


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, SQL_BY_QUERY[name])
    assert expected.num_rows > 0
    assert_same_rows(
        all_queries()[name](spark, data_dir),
        expected,
        absolute=1e-6 if name in LINEAR_FIT_QUERIES else 1e-9,
    )


def test_ingest_reports_added_files(spark, data_dir):
    report = loading.ingest_log_folder(spark, data_dir).toArrow()
    assert report["dt"].null_count == 0
    assert_same_rows(
        report.drop_columns("dt"), run_sql(data_dir, loading.FILES_ADDED_SQL)
    )
