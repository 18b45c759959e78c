"""Stream landed records into bronze, merge them into staging, and keep daily totals.

Landed record files are read with Structured Streaming's file source, in
arrival (modification) order.  Each micro-batch, in ``foreachBatch``:

1. gets bronze ids: the batch's own arrival ranks plus the number of rows of
   all earlier batches, which is stored with each batch;
2. is parsed once, and the latest version of each business key in it is
   appended to the staging tables.  What a batch writes thus follows its own
   size.  Readers take the latest version per key over all batches; every
   ``merge_every`` batches the versions are merged, so that readers open few
   folders;
3. updates the daily transaction totals by a delta: the batch's transactions
   are added and the versions that they replace subtracted.  Totals are one
   row per date and channel, small enough to write per batch.

Every write goes to a folder of its own, named by batch and attempt.  A batch
reads only what earlier batches finished, so re-running it after a failure
gives identical output.  The streaming checkpoint records which batches are
done; a restart resumes after the last one.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators.dedup import keep_latest
from lakeledger.operators.lookup import lookup_maps
from lakeledger.operators.sequence import arrival_ids
from lakeledger.plans import silver as S
from lakeledger.plans.staging import child_candidates, customer_candidates, parse_bronze
from lakeledger.schemas import CHILD_ARRAYS, STAGING_COLUMNS, STAGING_KEYS
from lakeledger.storage import Warehouse, sub_folders

LANDED_COLUMNS = ["file_name", "record_pos", "arrived_at", "data"]
TOTAL_KEYS = ["date", "channel"]


def daily_transaction_totals(transactions: DataFrame) -> DataFrame:
    """Counts, completed counts and exact US-dollar volume per transaction date and channel."""
    return transactions.groupBy(*TOTAL_KEYS).agg(
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
        F.count_if(F.col("status") == "Completed").cast("long").alias("completed_count"),
        F.sum("amount_usd").cast("decimal(38,10)").alias("volume_usd"),
    )


def _signed_totals(transactions: DataFrame, sign: int) -> DataFrame:
    """Contributions of transactions to the totals, with ``sign`` +1 (added) or -1 (retracted)."""
    s = F.lit(sign)
    return transactions.groupBy(*TOTAL_KEYS).agg(
        (F.count(F.lit(1)) * s).alias("transaction_count"),
        (F.count_if(F.col("status") == "Completed") * s).alias("completed_count"),
        (F.coalesce(F.sum("amount_usd"), F.lit(0)) * s).cast("decimal(38,10)").alias("volume_sum"),
        (F.count("amount_usd") * s).alias("volume_rows"),
    )


class LandingStream:
    """A restartable stream from a landing folder into bronze, staging and daily totals.

    A micro-batch takes all files that have landed, so the order of rows never depends on how they are spread
    over files.  ``files_per_batch`` can bound it where every file holds later arrivals than the ones before it.
    """

    def __init__(self, spark: SparkSession, landing_path: str, warehouse: Warehouse,
                 label_map: DataFrame, usd_rates: DataFrame, base_path: str | None = None,
                 files_per_batch: int | None = None, merge_every: int = 32):
        self.spark = spark
        self.landing_path = landing_path
        self.base_path = base_path
        self.files_per_batch = files_per_batch
        self.merge_every = merge_every
        self.label_map = label_map
        self.usd_rates = usd_rates
        self.root = warehouse.path("streams", "landing")

    # -- one folder per batch and attempt ---------------------------------------------
    def _write(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        folder, batch = f"{self.root}/{table}", f"batch-{batch_id:09d}-"
        path = f"{folder}/{batch}{len(sub_folders(self.spark, folder, batch)):03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _batches(self, table: str, before: int | None = None) -> dict[int, str]:
        """The last finished attempt of each batch, oldest batch first."""
        found = {int(name.split("-")[1]): f"{self.root}/{table}/{name}"
                 for name in sub_folders(self.spark, f"{self.root}/{table}", "batch-", finished=True)}
        return {n: path for n, path in found.items() if before is None or n < before}

    def _last(self, table: str, before: int | None = None) -> DataFrame | None:
        batches = self._batches(table, before)
        return self.spark.read.parquet(batches[max(batches)]) if batches else None

    def _versions(self, table: str, before: int | None = None) -> DataFrame | None:
        """Staged versions since the last merge, and the merge; more than one per key is possible."""
        merges = self._batches(f"{table}_merged", before)
        merged = max(merges, default=-1)
        paths = [merges[merged]] if merges else []
        paths += [path for n, path in self._batches(table, before).items() if n > merged]
        return self.spark.read.parquet(*paths) if paths else None

    def _typed_transactions(self, staged: DataFrame) -> DataFrame:
        return S.fct_transactions(staged.select(*STAGING_COLUMNS["stg_transactions"]),
                                  lookup_maps(self.label_map), self.usd_rates)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        earlier = self._last("bronze_rows", batch_id)
        offset = earlier.first()["rows"] if earlier else 0
        bronze = self._write(arrival_ids(batch.select(*LANDED_COLUMNS)).select(
            (F.col("id") + F.lit(offset)).alias("id"), "data",
            F.lit(loaded_at).cast("timestamp").alias("load_timestamp")), "bronze", batch_id)
        self._write(bronze.agg((F.count(F.lit(1)) + F.lit(offset)).alias("rows")), "bronze_rows", batch_id)
        parsed = self._write(parse_bronze(bronze), "parsed", batch_id)

        candidates = {"stg_customers": customer_candidates(parsed).drop("is_object").withColumn("pos", F.lit(0))}
        for table in CHILD_ARRAYS:
            candidates[table] = child_candidates(parsed, table)
        # The four tables are independent: submit them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
            futures = {t: pool.submit(self._append, t, fresh, batch_id) for t, fresh in candidates.items()}
            latest = {t: f.result() for t, f in futures.items()}
        self._update_totals(batch_id, latest["stg_transactions"])

    def _append(self, table: str, fresh: DataFrame, batch_id: int) -> DataFrame:
        """Store the latest version of each key in the batch; now and then merge all versions so far."""
        key = STAGING_KEYS[table]
        latest = self._write(keep_latest(fresh.select("id", "pos", *STAGING_COLUMNS[table]), [key], ["id", "pos"]),
                             table, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            self._write(keep_latest(self._versions(table, batch_id + 1), [key], ["id", "pos"]), f"{table}_merged", batch_id)
        return latest

    def _update_totals(self, batch_id: int, latest: DataFrame) -> None:
        """Totals after this batch = totals before it + its transactions - the versions that they replace."""
        key = STAGING_KEYS["stg_transactions"]
        parts = [_signed_totals(self._typed_transactions(latest), 1)]
        versions = self._versions("stg_transactions", batch_id)
        if versions:
            replaced = keep_latest(versions.join(latest.select(key), key, "left_semi"), [key], ["id", "pos"])
            parts.append(_signed_totals(self._typed_transactions(replaced), -1))
        kept = self._last("daily_totals", batch_id)
        if kept:
            parts.append(kept.select(*TOTAL_KEYS, "transaction_count", "completed_count",
                                     F.coalesce("volume_usd", F.lit(0)).cast("decimal(38,10)").alias("volume_sum"),
                                     "volume_rows"))
        totals = reduce(DataFrame.unionByName, parts).groupBy(*TOTAL_KEYS).agg(
            F.sum("transaction_count").cast("long").alias("transaction_count"),
            F.sum("completed_count").cast("long").alias("completed_count"),
            F.sum("volume_sum").cast("decimal(38,10)").alias("volume_sum"),
            F.sum("volume_rows").cast("long").alias("volume_rows"),
        ).where("transaction_count > 0").select(
            *TOTAL_KEYS, "transaction_count", "completed_count",
            F.when(F.col("volume_rows") > 0, F.col("volume_sum")).alias("volume_usd"), "volume_rows")
        self._write(totals, "daily_totals", batch_id)

    def run(self) -> None:
        """Process every file that has landed so far, then stop."""
        schema = self.spark.read.parquet(self.landing_path).schema
        reader = self.spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.base_path:
            reader = reader.option("basePath", self.base_path)
        query = (
            reader.parquet(self.landing_path).writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()

    # -- results --------------------------------------------------------------------
    def bronze(self) -> DataFrame:
        return self.spark.read.parquet(*self._batches("bronze").values())

    def staging(self, table: str) -> DataFrame:
        return keep_latest(self._versions(table), [STAGING_KEYS[table]], ["id", "pos"]).select(*STAGING_COLUMNS[table])

    def daily_totals(self) -> DataFrame:
        return self._last("daily_totals").select(*TOTAL_KEYS, "transaction_count", "completed_count", "volume_usd")
