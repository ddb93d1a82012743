"""Tests that each query with a reference SQL definition returns the same rows as that SQL."""

import inspect

import pytest

from tests.comparing import assert_matches_sql
from wiresift.queries import datasets, devices, hosts, sessions, threats, traffic
from wiresift.queries.definitions import SQL_FOLDER, build_query_sql

QUERIES = {
    name: query
    for module in (datasets, devices, hosts, sessions, threats, traffic)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and (SQL_FOLDER / f"{name}.sql").exists()
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_traffic(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), build_query_sql(name), data_dir)


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_skewed_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), build_query_sql(name), awkward_dir
    )
