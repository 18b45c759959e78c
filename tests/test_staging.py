"""Staging tables against a plain-Python version of the same rules."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

import bruteforce
from lakeledger.plans.bronze import bronze_records
from lakeledger.plans.staging import parse_bronze, stage_all
from lakeledger.sources.landing import ParquetSource


def _key(row):
    return tuple((v is None, v or "") for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_staging_matches_bruteforce(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    bronze = bronze_records(ParquetSource(spark, source).landed_records(), dt.datetime(2026, 1, 1))
    tables = stage_all(parse_bronze(bronze))
    expected = bruteforce.staging_tables(pq.read_table(f"{source}/landed_records.parquet").to_pylist())
    for name, df in tables.items():
        got = sorted((tuple(r) for r in df.collect()), key=_key)
        want = sorted((tuple(r[c] for c in df.columns) for r in expected[name]), key=_key)
        assert got == want, name


def test_bronze_ids_follow_arrival_order(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    bronze = bronze_records(ParquetSource(spark, source).landed_records(), dt.datetime(2026, 1, 1))
    got = [(r["id"], r["data"]) for r in bronze.orderBy("id").collect()]
    want = bruteforce.bronze_rows(pq.read_table(f"{source}/landed_records.parquet").to_pylist())
    assert [g[0] for g in got] == list(range(1, len(want) + 1))
    # Identical re-delivered rows may swap ids; compare the texts in id order.
    assert [g[1] for g in got] == [w[1] for w in want]


def test_staging_does_not_depend_on_partitioning(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    bronze = bronze_records(ParquetSource(spark, source).landed_records(), dt.datetime(2026, 1, 1))
    before = {n: sorted(map(tuple, df.collect()), key=_key) for n, df in stage_all(parse_bronze(bronze)).items()}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        bronze = bronze_records(ParquetSource(spark, source).landed_records().repartition(5), dt.datetime(2026, 1, 1))
        after = {n: sorted(map(tuple, df.collect()), key=_key) for n, df in stage_all(parse_bronze(bronze)).items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after
