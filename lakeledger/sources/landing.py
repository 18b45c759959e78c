"""The landed inputs of one source folder, as Parquet tables or as the files that were delivered.

``landed_records`` holds one raw customer record per row, with the file it came
in, its position in that file and the file's arrival time.  ``label_map``,
``country_currency`` and ``usd_rates`` are the small normalisation lookups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.sources.files import read_json_array_files

LANDED = "landed_records"
LABEL_MAP = "label_map"
COUNTRY_CURRENCY = "country_currency"
USD_RATES = "usd_rates"


class ParquetSource:
    """A folder with the four inputs as Parquet tables; ``until`` leaves out records that arrived then or later."""

    def __init__(self, spark: SparkSession, folder: str, until: dt.datetime | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.until = until
        self.files = f"{self.folder}/{{{LANDED},{LABEL_MAP},{COUNTRY_CURRENCY},{USD_RATES}}}.parquet"

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def landed_records(self) -> DataFrame:
        landed = self._table(LANDED)
        return landed if self.until is None else landed.where(F.col("arrived_at") < F.lit(self.until))

    def label_map(self) -> DataFrame:
        return self._table(LABEL_MAP)

    def country_currency(self) -> DataFrame:
        return self._table(COUNTRY_CURRENCY)

    def usd_rates(self) -> DataFrame:
        return self._table(USD_RATES)


class ExportSource:
    """A folder of delivered files: ``exports/*.json``, one JSON array each, and ``lookups/*.csv`` with headers.

    File names sort in arrival order, and records arrive in the order of their array.  ``country_currency.csv``
    and ``usd_rates.csv`` have the columns of those tables; every other CSV file is the label lookup of its name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.files = f"{self.folder}/{{exports,lookups}}/*"

    def landed_records(self) -> DataFrame:
        # One arrival time for all, so the file name alone decides the order.
        return read_json_array_files(self.spark, f"{self.folder}/exports").withColumn(
            "arrived_at", F.lit(dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc)))

    def label_map(self) -> DataFrame:
        rows = read_lookup_csv(self.spark, f"{self.folder}/lookups/*.csv", ["raw_value", "normalized_value"])
        name = F.regexp_replace("source_file", r"\.csv$", "")
        return rows.select(name.alias("lookup_name"), "seq", "raw_value", "normalized_value").where(
            ~F.col("lookup_name").isin(COUNTRY_CURRENCY, USD_RATES))

    def country_currency(self) -> DataFrame:
        path = f"{self.folder}/lookups/{COUNTRY_CURRENCY}.csv"
        return read_lookup_csv(self.spark, path, ["country", "currency_code"]).select("country", "currency_code")

    def usd_rates(self) -> DataFrame:
        path = f"{self.folder}/lookups/{USD_RATES}.csv"
        return read_lookup_csv(self.spark, path, ["currency_code", "usd_per_unit"]).select(
            "currency_code", F.col("usd_per_unit").cast("decimal(9,6)").alias("usd_per_unit"))


def read_lookup_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A lookup delivered as header CSV files, every column read as text, just as written.

    The ``seq`` that decides between spellings equal after lower-casing is the row's position in its file, 1-based.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    # Doubled quotes stand for one, and a field may hold line breaks; a file is then read by one task, in order.
    # Lookups may differ in columns, so the header is skipped and not compared.
    rows = spark.read.options(header=True, multiLine=True, escape='"').schema(schema).csv(path).select(
        "*", F.col("_metadata.file_name").alias("source_file"), F.monotonically_increasing_id().alias("_order"))
    position = F.row_number().over(Window.partitionBy("source_file").orderBy("_order"))
    return rows.withColumn("seq", position.cast("int")).drop("_order")
