"""Every query with a DuckDB SQL file returns the same rows and columns as DuckDB."""

import os

import pytest

from circlestat.plans import graph, ingest, jobs, reviews, streams
from circlestat.plans.duckdb_sql import duckdb_sql, queries_with_sql
from tests.conftest import duck_for, rows_of, sql_rows

MODULES = (graph, reviews, ingest, jobs, streams)


def query_function(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", queries_with_sql())
def test_matches_duckdb_sql(spark, root, dataset, name):
    data_dir = f"{root}/{dataset}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {dataset} tables")
    df = query_function(name)(spark, data_dir)
    con = duck_for(data_dir)
    expected_columns = [d[0] for d in con.execute(duckdb_sql(name)).description]
    assert df.columns == expected_columns
    assert rows_of(df) == sql_rows(con, duckdb_sql(name))
