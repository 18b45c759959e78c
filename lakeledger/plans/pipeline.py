"""Layer-by-layer builds over one source folder.

A :class:`Lakehouse` builds bronze, staging, silver and gold in order,
writing each table whole into its layer folder and reading it back, so every
later step starts from stored files (lineage is cut at each layer and a lost
executor only recomputes the current layer).  A stored table carries a stamp
of the input files it was made from: later calls, in this session or in
another one with the same warehouse, open it while the files are the same and
build it anew once they have changed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger import __version__
from lakeledger.operators.lookup import lookup_maps
from lakeledger.plans import gold as G
from lakeledger.plans import silver as S
from lakeledger.plans.bronze import bronze_records
from lakeledger.plans.reports import transaction_summary
from lakeledger.plans.staging import parse_bronze, stage_all
from lakeledger.sources.landing import ExportSource, ParquetSource
from lakeledger.storage import WAREHOUSE_SETTING, Warehouse, files_stamp

# Date ages and tenures are stated at, so that rebuilding gives identical tables.
REPORTING_DATE = dt.date(2026, 1, 1)

# Facts stored by month, so that a query over some months reads only these, and the date that decides.
MONTHLY = {"fct_transactions": "date", "fct_transaction_patterns": "transaction_date"}

STAGING_TABLES = ["stg_customers", "stg_accounts", "stg_loans", "stg_transactions"]


class Lakehouse:
    """The layers built from one source folder, stored under one warehouse root."""

    def __init__(self, spark: SparkSession, source: str | ParquetSource | ExportSource, as_of: dt.date = REPORTING_DATE,
                 warehouse: Warehouse | None = None, stamp: str | None = None):
        self.spark = spark
        self.source = ParquetSource(spark, source) if isinstance(source, str) else source
        self.as_of = as_of
        self.warehouse = warehouse or Warehouse(spark)
        self.stamp = stamp or source_stamp(self.source)
        self._tables: dict[tuple[str, str], DataFrame] = {}
        self.load_timestamp: dt.datetime | None = None
        self.silver_gate: bool | None = None

    # -- inputs -------------------------------------------------------------
    def landed(self) -> DataFrame:
        return self.source.landed_records()

    def _stamp(self, layer: str) -> str:
        """What a layer's tables depend on: the input files and, from silver on, the date of ages and tenures."""
        return f"{self.stamp}_{self.as_of:%Y%m%d}" if layer in ("silver", "gold") else self.stamp

    def _write(self, layer: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        if name in MONTHLY:
            df, partition_by = df.withColumn("month", F.trunc(MONTHLY[name], "month")).hint("rebalance", "month"), ["month"]
        self._tables[(layer, name)] = self.warehouse.write(layer, name, df, partition_by, self._stamp(layer))
        return self.table(layer, name)

    def _stored(self, layer: str, names: list[str]) -> bool:
        """Open the tables that an earlier call or session stored from the same inputs; false if one is missing."""
        for name in names:
            if (layer, name) not in self._tables:
                found = self.warehouse.find(layer, name, self._stamp(layer))
                if found is None:
                    return False
                self._tables[(layer, name)] = found
        return True

    def _write_all(self, layer: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables of one layer as concurrent Spark jobs.

        Each table is its own job; submitting them together lets the
        scheduler fill the executors when single tables are small, and
        changes nothing when each job already uses the whole cluster.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {name: pool.submit(self._write, layer, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def table(self, layer: str, name: str) -> DataFrame:
        stored = self._tables[(layer, name)]
        return stored.drop("month") if name in MONTHLY else stored

    def transactions_of(self, month: dt.date) -> DataFrame:
        """The transactions of one month, given by any of its days, read from that month's files alone."""
        self.silver()
        return self._tables[("silver", "fct_transactions")].where(F.col("month") == F.lit(month.replace(day=1))).drop("month")

    # -- layers -------------------------------------------------------------
    def build_bronze(self) -> DataFrame:
        self.load_timestamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return self._write("bronze", "bronze", bronze_records(self.landed(), self.load_timestamp))

    def bronze(self) -> DataFrame:
        if not self._stored("bronze", ["bronze"]):
            self.build_bronze()
        return self.table("bronze", "bronze")

    def build_staging(self) -> dict[str, DataFrame]:
        # Parse every record once; the four tables read the stored parse.
        parsed = self._write("staging", "parsed_records", parse_bronze(self.bronze()))
        return self._write_all("staging", stage_all(parsed))

    def parsed_records(self) -> DataFrame:
        self.staging()
        return self.table("staging", "parsed_records")

    def staging(self) -> dict[str, DataFrame]:
        if not self._stored("staging", ["parsed_records", *STAGING_TABLES]):
            self.build_staging()
        return {n: self.table("staging", n) for n in STAGING_TABLES}

    def build_lookups(self) -> DataFrame:
        """Write the deduplicated lookups to the raw layer, one folder per lookup."""
        self._write("raw", "label_lookups", lookup_maps(self.source.label_map()), partition_by=["lookup_name"])
        return self.lookups()

    def lookups(self) -> DataFrame:
        if not self._stored("raw", ["label_lookups"]):
            self.build_lookups()
        return self.table("raw", "label_lookups").select("lookup_name", "raw_key", "normalized_value")

    def build_silver(self) -> dict[str, DataFrame]:
        stg = self.staging()
        maps = self.lookups()
        rates = self.source.usd_rates()
        cc = self.source.country_currency()
        out = self._write_all("silver", {
            "dim_customer": S.dim_customer(stg["stg_customers"], maps, self.as_of),
            "dim_credit_info": S.dim_credit_info(stg["stg_customers"]),
            "dim_digital_engagement": S.dim_digital_engagement(stg["stg_customers"]),
            "fct_account": S.fct_account(stg["stg_accounts"], maps, rates),
            "fct_transactions": S.fct_transactions(stg["stg_transactions"], maps, rates),
        })
        out["fct_loans"] = self._write(
            "silver", "fct_loans", S.fct_loans(stg["stg_loans"], out["dim_customer"], maps, rates, cc))
        out["dim_date"] = self._write("silver", "dim_date", S.dim_date(
            out["dim_customer"], out["dim_digital_engagement"], out["fct_account"],
            out["fct_transactions"], out["fct_loans"]))
        return out

    def silver(self) -> dict[str, DataFrame]:
        if not self._stored("silver", S.SILVER_TABLES):
            self.build_silver()
        return {n: self.table("silver", n) for n in S.SILVER_TABLES}

    def build_gold(self) -> dict[str, DataFrame]:
        s = self.silver()
        cust, acct, txn, loans = s["dim_customer"], s["fct_account"], s["fct_transactions"], s["fct_loans"]
        marts = {
            "fct_customer_profile": G.fct_customer_profile(cust),
            "fct_product_summary": G.fct_product_summary(acct, cust, loans),
            "fct_transaction_patterns": G.fct_transaction_patterns(txn, cust, acct),
            "fct_revenue": G.fct_revenue(loans, acct, txn, cust),
            "fct_loan_portfolio": G.fct_loan_portfolio(loans, cust),
            "fct_credit_risk": G.fct_credit_risk(s["dim_credit_info"], cust, loans),
            "fct_digital_engagement": G.fct_digital_engagement(s["dim_digital_engagement"], cust),
        }
        return self._write_all("gold", marts)

    def gold(self) -> dict[str, DataFrame]:
        if not self._stored("gold", G.GOLD_TABLES):
            self.build_gold()
        return {n: self.table("gold", n) for n in G.GOLD_TABLES}

    def transaction_summary(self) -> DataFrame:
        """Transactions by weekday, channel, type and status, stored once for the reports that need no more."""
        if not self._stored("reports", ["transaction_summary"]):
            self._write("reports", "transaction_summary", transaction_summary(self.gold()["fct_transaction_patterns"]))
        return self.table("reports", "transaction_summary")


_WAREHOUSES: dict[tuple[str, str], Warehouse] = {}
_OPEN: dict[tuple[str, str, str, dt.date], Lakehouse] = {}


def source_stamp(source: ParquetSource | ExportSource) -> str:
    """A short text that changes with the source's files and with the version of this library."""
    limits = f"{__version__} {getattr(source, 'until', None)}"
    return hashlib.sha256((files_stamp(source.spark, source.files) + limits).encode()).hexdigest()[:16]


def warehouse_of(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of a source folder: a lasting one if the session names a folder for it, else the session's own."""
    folder = source_dir.rstrip("/")
    key = (spark.sparkContext.applicationId, folder)
    if key not in _WAREHOUSES:
        root = spark.conf.get(WAREHOUSE_SETTING, None)
        name = hashlib.sha256(folder.encode()).hexdigest()[:12]
        _WAREHOUSES[key] = Warehouse(spark, f"{root.rstrip('/')}/{name}" if root else None)
    return _WAREHOUSES[key]


def lakehouse(spark: SparkSession, source: str | ParquetSource | ExportSource, as_of: dt.date = REPORTING_DATE) -> Lakehouse:
    """The lakehouse of a source as its files are now, reusing the layers already built from them."""
    source = ParquetSource(spark, source) if isinstance(source, str) else source
    stamp = source_stamp(source)
    key = (spark.sparkContext.applicationId, source.folder, stamp, as_of)
    if key not in _OPEN:
        _OPEN[key] = Lakehouse(spark, source, as_of, warehouse_of(spark, source.folder), stamp)
    return _OPEN[key]


def row_counts(tables: dict[str, DataFrame], extra: dict[str, object] | None = None) -> DataFrame:
    """(table_name, row_count[, extra columns]) for stored tables, counted in one Spark job."""
    counted = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counted = one if counted is None else counted.unionByName(one)
    if extra:
        for col, value in extra.items():
            counted = counted.withColumn(col, F.lit(value))
    return counted
