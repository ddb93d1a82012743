"""Tests that every query handles empty and single-row tables."""

import inspect
import math

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import SCHEMAS
from tests.comparing import assert_matches_sql
from wiresift.errors import InputError
from wiresift.queries import (
    datasets,
    devices,
    hosts,
    models,
    sessions,
    threats,
    traffic,
)
from wiresift.queries.definitions import SQL_FOLDER, build_query_sql

QUERIES = {
    name: query
    for module in (datasets, devices, hosts, models, sessions, threats, traffic)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
QUERIES_REQUIRING_PACKETS = ("packet_etl", "stratified_dataset_export")


@pytest.fixture(scope="module", params=[0, 1])
def n_rows(request):
    return request.param


@pytest.fixture(scope="module")
def folder(n_rows, small_data_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("degenerate")
    for name in SCHEMAS:
        pq.write_table(
            pq.read_table(f"{small_data_dir}/{name}.parquet").slice(7, n_rows),
            path / f"{name}.parquet",
        )
    return str(path)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_and_single_row_tables(spark, folder, n_rows, name):
    if not n_rows and name in QUERIES_REQUIRING_PACKETS:
        with pytest.raises(InputError, match="no packets"):
            QUERIES[name](spark, folder)
    elif (SQL_FOLDER / f"{name}.sql").exists():
        assert_matches_sql(QUERIES[name](spark, folder), build_query_sql(name), folder)
    else:
        rows = QUERIES[name](spark, folder).collect()
        assert not any(
            isinstance(value, float) and math.isnan(value)
            for row in rows
            for value in row
        )
