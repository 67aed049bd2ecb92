"""Each report with reference SQL equals that SQL run in DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from geodemand.plans import jobs
from geodemand.plans.reference_sql import names, reference_sql

from helpers import as_bag

TABLES = ["order_feed", "order_files", "customer_master", "employee_master", "zones", "city_outline"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, data_root, table_set, name):
    tables_dir = f"{data_root}/{table_set}"
    rel = duck(tables_dir).sql(reference_sql(name))
    expected = rel.fetchall()
    got = getattr(jobs, name)(spark, tables_dir)
    assert got.columns == list(rel.columns)
    assert as_bag(got.collect()) == as_bag(expected)
