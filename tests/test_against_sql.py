"""Tests that every query with a reference SQL statement matches its DuckDB result."""

import sys

import pytest

from feedpulse import catalog
from tests.support import assert_matches_sql

STATEMENTS = {
    name: statement
    for name, query in catalog.queries().items()
    if (
        statement := getattr(
            sys.modules.get(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(result_of, tables, name):
    assert_matches_sql(result_of(name, tables), STATEMENTS[name], tables)


@pytest.mark.parametrize(
    "name", ["daily_dimension_mart", "feed_report", "app_report", "anomaly_alerts"]
)
def test_scheduled_job_matches_sql_on_sample_logs(spark, sample, name):
    result_df = catalog.queries()[name](spark, sample)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, STATEMENTS[name], sample)
