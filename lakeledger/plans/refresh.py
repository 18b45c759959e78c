"""Bring all layers up to date after a delivery, at the cost of what the delivery changes.

Every table is dealt to buckets by customer, and each bucket is a folder of its own.  A refresh stages the new records,
finds the buckets that hold a customer, account, loan or transaction that they touch, and runs the usual rules on these
buckets only.  All others keep their files: a state is a list of each table's buckets and the folders that hold them.
It is written last, so a stopped refresh leaves the earlier state in force, and results read from that stay readable.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger import __version__
from lakeledger.operators.lookup import lookup_maps
from lakeledger.plans import gold as G
from lakeledger.plans import silver as S
from lakeledger.plans.bronze import bronze_records
from lakeledger.plans.changes import table_changes
from lakeledger.plans.staging import parse_bronze, stage_all
from lakeledger.schemas import STAGING_KEYS, TABLE_KEYS
from lakeledger.sources.landing import ParquetSource
from lakeledger.storage import Warehouse, store, sub_folders


#: Landed records for each bucket, some gigabytes of JSON.
RECORDS_PER_BUCKET = 1_000_000
#: Tables whose rows are written by the tasks that read them, without a shuffle: those made row by row from another
#: table's buckets, so that each task holds few of them, and bronze, which has one bucket for each refresh.
STAYING = {"bronze/bronze", "silver/dim_customer", "silver/dim_credit_info", "silver/dim_digital_engagement",
           "silver/fct_account", "silver/fct_transactions", "gold/fct_customer_profile"}


class Table(NamedTuple):
    """A table of one state: its columns and the folder of each bucket that has rows."""

    schema: T.StructType
    folders: dict[int, str]


class State(NamedTuple):
    """All tables as of one refresh, the landed records that they hold, and what else they were made from."""

    tables: dict[str, Table]
    records: int
    last_arrival: dt.datetime | None
    inputs: str
    buckets: int


class RefreshedLayers:
    """The layers of one source, refreshed delivery by delivery.

    More ``buckets`` make a small delivery rewrite less, and every table consist of more files.  By default a full build
    sets them by the number of records.
    """

    def __init__(self, source: ParquetSource, warehouse: Warehouse, as_of: dt.date, buckets: int | None = None):
        self.spark: SparkSession = source.spark
        self.source, self.warehouse, self.as_of, self.wanted_buckets = source, warehouse, as_of, buckets
        self.state = self._last_state()
        self.buckets = self.state.buckets if self.state else buckets

    # -- stored states ------------------------------------------------------------------
    def _last_state(self) -> State | None:
        if not sub_folders(self.spark, self.warehouse.path("refreshed", "state"), "build-", finished=True):
            return None
        rows = self.warehouse.read("refreshed", "state").collect()  # one row for each table
        tables = {r["table_name"]: Table(T.StructType.fromJson(json.loads(r["columns"])), r["folders"]) for r in rows}
        return State(tables, rows[0]["records"], rows[0]["last_arrival"], rows[0]["inputs"], rows[0]["buckets"])

    def _finish(self, state: State) -> None:
        schema = "table_name string, columns string, folders map<int,string>, records long, last_arrival timestamp, inputs string, buckets int"
        self.warehouse.write("refreshed", "state", self.spark.createDataFrame(
            [(name, table.schema.json(), table.folders, *state[1:]) for name, table in state.tables.items()], schema).coalesce(1))
        self.state = state
        for name in state.tables:
            self.read(name).createOrReplaceTempView(name.replace("/", "_"))

    def read(self, name: str, buckets: set[int] | None = None, state: State | None = None) -> DataFrame:
        """A table such as ``silver/dim_customer``, or only some of its buckets."""
        table = (state or self.state).tables[name]
        folders = [folder for bucket, folder in table.folders.items() if buckets is None or bucket in buckets]
        return self.spark.read.schema(table.schema).parquet(*folders) if folders else self.spark.createDataFrame([], table.schema)

    # -- refreshing ----------------------------------------------------------------------
    def _bucket(self, customer_id: str | Column = "customer_id") -> Column:
        return F.pmod(F.xxhash64(customer_id), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        """Buckets of the customers in ``rows``: at most as many numbers as there are buckets."""
        return {r[0] for r in rows.select(self._bucket()).distinct().collect()}

    def _inputs(self) -> str:
        """A short text that changes with the lookups, the reporting date and the rules."""
        tables = [self.source.label_map(), self.source.country_currency(), self.source.usd_rates()]
        sums = [table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*table.columns))).first() for table in tables]
        return f"{__version__} {self.as_of} {self.wanted_buckets} {[tuple(s) for s in sums]}"

    def refresh(self, until: dt.datetime | None = None) -> dict[str, set[int]]:
        """Take in the records that arrived since the last refresh (before ``until``); returns the rewritten buckets by table.

        New records have to arrive later than all known ones.  If earlier ones were added or removed, or the lookups
        have changed, everything is built anew.
        """
        landed, inputs = self.source.landed_records(), self._inputs()
        if until:
            landed = landed.where(F.col("arrived_at") < F.lit(until))
        total = landed.count()
        old = self.state
        if old and old.last_arrival is not None:
            later = F.col("arrived_at") > F.lit(old.last_arrival)
            if old.inputs != inputs or landed.where(~later).count() != old.records:
                old = None
            elif total == old.records:
                return {}
            else:
                landed = landed.where(later)
        else:
            old = None
        return self._apply(landed, old, total, inputs)

    def _apply(self, landed: DataFrame, old: State | None, total: int, inputs: str) -> dict[str, set[int]]:
        if not old:
            self.buckets = self.wanted_buckets or total // RECORDS_PER_BUCKET + 16
        everything = set(range(self.buckets))
        before = old or State({}, 0, None, inputs, self.buckets)
        tables = dict(before.tables)
        new = State(tables, total, landed.agg(F.max("arrived_at")).first()[0], inputs, self.buckets)
        rewritten: dict[str, set[int]] = {}

        def write(name: str, rows: DataFrame, changed: set[int], bucket: Column | None = None) -> None:
            """Store the changed buckets of a table; the others stay where they are."""
            path = self.warehouse.new_build(*name.split("/"))
            dealt = rows.withColumn("bucket", self._bucket() if bucket is None else bucket)
            if name not in STAYING:
                # One task for each bucket, unless it is large: then Spark splits it.
                dealt = dealt.hint("rebalance", "bucket")
            dealt.write.partitionBy("bucket").parquet(path)
            kept = {b: folder for b, folder in tables[name].folders.items() if b not in changed} if name in tables else {}
            written = {int(folder.split("=")[1]): f"{path}/{folder}" for folder in sub_folders(self.spark, path, "bucket=")}
            tables[name], rewritten[name] = Table(rows.schema, kept | written), changed

        def write_all(layer: str, jobs: dict[str, tuple[set[int], Callable[[], DataFrame]]]) -> None:
            with ThreadPoolExecutor(len(jobs)) as pool:
                for done in [pool.submit(write, f"{layer}/{name}", rows(), changed) for name, (changed, rows) in jobs.items() if changed]:
                    done.result()

        # Bronze only grows: every refresh adds a folder.
        number = max(tables["bronze/bronze"].folders, default=0) + 1 if old else 0
        loaded = bronze_records(landed, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        write("bronze/bronze", loaded.withColumn("id", F.col("id") + F.lit(before.records)), {number}, F.lit(number))
        parsed = store(parse_bronze(self.read("bronze/bronze", {number}, new)))

        touched, fresh = {}, stage_all(parsed)
        if old:  # read several times below; a full build only writes them
            with ThreadPoolExecutor(len(fresh)) as pool:
                fresh = dict(zip(fresh, pool.map(store, fresh.values()), strict=True))
        for name, key in STAGING_KEYS.items():
            keys = fresh[name].select(F.col(key).alias("new_key"))
            touched[name] = everything if not old else self._buckets_of(fresh[name].select("customer_id").unionAll(
                self.read(f"staging/{name}", None, old).select("customer_id", key).join(
                    keys, F.col(key).eqNullSafe(F.col("new_key")), "left_semi").select("customer_id")))

        def staged(name: str) -> DataFrame:
            """New versions replace those with the same key."""
            if not old:
                return fresh[name]
            keys = fresh[name].select(F.col(STAGING_KEYS[name]).alias("new_key"))
            kept = self.read(f"staging/{name}", touched[name], old).join(
                keys, F.col(STAGING_KEYS[name]).eqNullSafe(F.col("new_key")), "left_anti")
            return kept.unionByName(fresh[name])

        write_all("staging", {name: (touched[name], lambda name=name: staged(name)) for name in STAGING_KEYS})

        maps = store(lookup_maps(self.source.label_map()))
        rates, currencies = self.source.usd_rates(), self.source.country_currency()
        customers, accounts, loans, transactions = (touched[name] for name in STAGING_KEYS)

        def read(name: str, changed: set[int] | None) -> DataFrame:
            return self.read(name, changed, new)

        write_all("silver", {
            "dim_customer": (customers, lambda: S.dim_customer(read("staging/stg_customers", customers), maps, self.as_of)),
            "dim_credit_info": (customers, lambda: S.dim_credit_info(read("staging/stg_customers", customers))),
            "dim_digital_engagement": (customers, lambda: S.dim_digital_engagement(read("staging/stg_customers", customers))),
            "fct_account": (accounts, lambda: S.fct_account(read("staging/stg_accounts", accounts), maps, rates)),
            "fct_transactions": (transactions, lambda: S.fct_transactions(read("staging/stg_transactions", transactions), maps, rates))})
        owing = customers | loans
        write_all("silver", {"fct_loans": (owing, lambda: S.fct_loans(
            read("staging/stg_loans", owing), read("silver/dim_customer", owing), maps, rates, currencies))})
        # Dates are few, and finding them reads only the date columns.
        write("silver/dim_date", S.dim_date(*(read(f"silver/{name}", None) for name in (
            "dim_customer", "dim_digital_engagement", "fct_account", "fct_transactions", "fct_loans"))), {0}, F.lit(0))

        # A transaction shows its account's currency, and the account may be another customer's.
        on_accounts = transactions | customers | (everything if not old else self._buckets_of(
            read("silver/fct_transactions", None).join(fresh["stg_accounts"].select("account_id"), "account_id", "left_semi")))

        def silver(names: str, changed: set[int]) -> list[DataFrame]:
            return [read(f"silver/{name}", changed) for name in names.split()]

        holding, earning = owing | accounts, owing | accounts | transactions
        write_all("gold", {
            "fct_customer_profile": (customers, lambda: G.fct_customer_profile(*silver("dim_customer", customers))),
            "fct_product_summary": (holding, lambda: G.fct_product_summary(*silver("fct_account dim_customer fct_loans", holding))),
            "fct_transaction_patterns": (on_accounts, lambda: G.fct_transaction_patterns(
                *silver("fct_transactions dim_customer", on_accounts), read("silver/fct_account", None))),
            "fct_revenue": (earning, lambda: G.fct_revenue(*silver("fct_loans fct_account fct_transactions dim_customer", earning))),
            "fct_loan_portfolio": (owing, lambda: G.fct_loan_portfolio(*silver("fct_loans dim_customer", owing))),
            "fct_credit_risk": (owing, lambda: G.fct_credit_risk(*silver("dim_credit_info dim_customer fct_loans", owing))),
            "fct_digital_engagement": (customers, lambda: G.fct_digital_engagement(*silver("dim_digital_engagement dim_customer", customers)))})
        self._finish(new)
        return rewritten

    def changes(self, before: State, rewritten: dict[str, set[int]]) -> DataFrame:
        """(layer, table_name, rows_before, rows_after, added, removed, changed) of silver and gold since ``before``.

        Only rewritten buckets are compared; the rows of the others are counted.
        """
        reports = []
        for name, keys in TABLE_KEYS.items():
            layer = "silver" if name in S.SILVER_TABLES else "gold"
            table = f"{layer}/{name}"
            changed = rewritten.get(table, set())
            same = self.read(table, set(self.state.tables[table].folders) - changed).agg(F.count(F.lit(1)).alias("same"))
            counts = table_changes(self.read(table, changed, before), self.read(table, changed), keys)
            reports.append(counts.crossJoin(same).select(  # one row each
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), (F.col("rows_before") + F.col("same")).alias("rows_before"),
                (F.col("rows_after") + F.col("same")).alias("rows_after"), "added", "removed", "changed"))
        return reduce(DataFrame.unionByName, reports)
