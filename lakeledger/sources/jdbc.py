"""Relational database source and sink for the bronze table.

The source reads a table in parallel key ranges: it first asks the database
for the smallest and largest key (a one-row aggregate pushed to the
database), then lets Spark split that range into ``partitions`` reads.  An
empty table, or one whose keys are all equal, is read as one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 10_000


def jdbc_partitioned_read(spark: SparkSession, url: str, table: str, key: str = "id",
                          columns: str = "id, data", partitions: int = 4,
                          properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``columns`` of ``table`` in ``partitions`` parallel ranges of the numeric ``key``."""
    props = {"fetchsize": str(DEFAULT_FETCH_SIZE), **(properties or {})}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds",
                             properties=props).first()
    source = f"(SELECT {columns} FROM {table}) rows_to_read"
    if bounds is None or bounds["lo"] is None or bounds["lo"] == bounds["hi"]:
        return spark.read.jdbc(url, source, properties=props)
    return spark.read.jdbc(url, source, column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props)


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table with ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})
