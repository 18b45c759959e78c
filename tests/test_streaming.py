"""The landing stream gives the batch results, across several batches and a restart."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from lakeledger.plans import silver as S
from lakeledger.operators.lookup import lookup_maps
from lakeledger.plans.pipeline import Lakehouse
from lakeledger.sources.landing import ParquetSource
from lakeledger.storage import Warehouse
from lakeledger.streaming.landing import LandingStream, daily_transaction_totals


def _split_landing(source, parts):
    """Copy landed_records into ``parts`` files cut by arrival time, oldest first."""
    folder = tempfile.mkdtemp(prefix="lakeledger-landing-")
    outbox = tempfile.mkdtemp(prefix="lakeledger-outbox-")
    table = pq.read_table(f"{source}/landed_records.parquet").sort_by([("arrived_at", "ascending")])
    times = sorted(set(table.column("arrived_at").to_pylist()))
    cuts = [times[len(times) * i // parts] for i in range(1, parts)]
    bounds = [None] + cuts + [None]
    paths = []
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        rows = [r for r in table.to_pylist() if (lo is None or r["arrived_at"] >= lo) and (hi is None or r["arrived_at"] < hi)]
        path = os.path.join(outbox, f"part-{i:03d}.parquet")
        pq.write_table(table.schema.empty_table().from_pylist(rows, schema=table.schema), path)
        paths.append(path)
    return folder, paths


def _deliver(path, folder, stamp):
    """Move a file into the landing folder, as the export process would."""
    target = os.path.join(folder, os.path.basename(path))
    os.replace(path, target)
    os.utime(target, (stamp, stamp))


def _set(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def streamed(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    folder, paths = _split_landing(source, 4)
    wh = Warehouse(spark)
    stream = LandingStream(spark, folder, wh, ParquetSource(spark, source).label_map(), ParquetSource(spark, source).usd_rates(),
                           files_per_batch=1, merge_every=3)
    # Only the first file has landed: process it, then "restart" with a new stream object.
    _deliver(paths[0], folder, 1_000_000)
    stream.run()
    for i, p in enumerate(paths[1:], start=1):
        _deliver(p, folder, 1_000_000 + i)
    restarted = LandingStream(spark, folder, wh, ParquetSource(spark, source).label_map(), ParquetSource(spark, source).usd_rates(),
                              files_per_batch=1, merge_every=3)
    restarted.run()
    batch = Lakehouse(spark, source, dt.date(2026, 1, 1))
    return restarted, batch, source


def test_stream_bronze_matches_batch_ids(streamed):
    stream, batch, _ = streamed
    got = _set(stream.bronze(), ["id", "data"])
    want = _set(batch.bronze(), ["id", "data"])
    assert [g[0] for g in got] == [w[0] for w in want]
    assert sorted(g[1] for g in got) == sorted(w[1] for w in want)


def test_stream_staging_matches_batch(streamed):
    stream, batch, _ = streamed
    for table, df in batch.staging().items():
        assert _set(stream.staging(table), df.columns) == _set(df, df.columns), table


def test_stream_totals_match_batch(spark, streamed):
    stream, batch, source = streamed
    typed = S.fct_transactions(batch.staging()["stg_transactions"], lookup_maps(ParquetSource(spark, source).label_map()),
                               ParquetSource(spark, source).usd_rates())
    cols = ["date", "channel", "transaction_count", "completed_count", "volume_usd"]
    assert _set(stream.daily_totals(), cols) == _set(daily_transaction_totals(typed), cols)


def test_a_batch_writes_only_its_own_keys(spark, streamed):
    stream, _, _ = streamed
    batches = stream._batches("stg_transactions")
    assert sorted(batches) == [0, 1, 2, 3] and sorted(stream._batches("stg_transactions_merged")) == [2]
    for batch, path in batches.items():
        parsed = spark.read.parquet(stream._batches("parsed")[batch])
        keys = parsed.selectExpr("inline(record.transactions)").where("transaction_id is not null")
        assert spark.read.parquet(path).count() == keys.select("transaction_id").distinct().count()
