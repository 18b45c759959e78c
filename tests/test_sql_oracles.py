"""Jobs that SQL can state exactly, checked against DuckDB over the same Parquet tables."""

import duckdb
import pytest

from lakeledger import jobs
from lakeledger.operators.lookup import LOOKUP_MAPS_SQL
from lakeledger.plans.records import QUARANTINE_REASONS_SQL


def _duck(source, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_lookup_maps(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    want = set(_duck(source, ["label_map"]).execute(LOOKUP_MAPS_SQL).fetchall())
    got = {tuple(r) for r in jobs.lookup_tables_load(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_quarantine(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    rows = _duck(source, ["landed_records"]).execute(QUARANTINE_REASONS_SQL).fetchall()
    got = [tuple(r) for r in jobs.record_validation_quarantine(spark, source).collect()]
    assert sorted(got) == sorted(rows)
