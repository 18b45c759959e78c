"""Staging: the bronze records flattened into four all-text tables.

Each record is parsed once into a nested struct of text leaves.  Customers
keep the latest record per customer_id; accounts, loans and transactions are
exploded from every record, superseded ones included, and keep the latest
element per business key (highest bronze id, then later array position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.json import parse_object
from lakeledger.operators.dedup import keep_latest_placed
from lakeledger.schemas import (
    CHILD_ARRAYS,
    CUSTOMER_FIELDS,
    RECORD_SCHEMA,
    STAGING_COLUMNS,
    STAGING_KEYS,
)


def parse_bronze(bronze: DataFrame) -> DataFrame:
    """(id, is_object, record): the record struct, NULL for text that is not a JSON object."""
    read = bronze.select("id", parse_object(F.col("data"), RECORD_SCHEMA).alias("record"))
    return read.select("id", F.col("record").isNotNull().alias("is_object"), "record")


def customer_candidates(parsed: DataFrame) -> DataFrame:
    """One row per bronze record: its id and the customer fields as staged text."""
    cols = [F.col(f"record.{c}").alias(c) for c in CUSTOMER_FIELDS]
    return parsed.select(
        "id", "is_object", *cols,
        F.to_json("record.credit_info").alias("credit_info"),
        F.to_json("record.digital_engagement").alias("digital_engagement"),
    )


def child_candidates(parsed: DataFrame, table: str) -> DataFrame:
    """Every array element with a non-NULL key, tagged with its bronze id and array position."""
    array = CHILD_ARRAYS[table]
    key = STAGING_KEYS[table]
    child_cols = STAGING_COLUMNS[table][1:]
    exploded = parsed.select(
        "id", F.col("record.customer_id").alias("customer_id"),
        F.posexplode(f"record.{array}").alias("pos", "child"),
    )
    return exploded.where(F.col(f"child.{key}").isNotNull()).select(
        "id", "pos", "customer_id", *[F.col(f"child.{c}").alias(c) for c in child_cols]
    )


def stage_customers(parsed: DataFrame) -> DataFrame:
    latest = keep_latest_placed(customer_candidates(parsed), "customer_id", F.col("id"))
    return latest.select(*STAGING_COLUMNS["stg_customers"])


def stage_children(parsed: DataFrame, table: str) -> DataFrame:
    place = F.col("id").cast("decimal(19,0)") * F.lit(1 << 31) + F.col("pos")  # positions are below 2^31
    latest = keep_latest_placed(child_candidates(parsed, table), STAGING_KEYS[table], place)
    return latest.select(*STAGING_COLUMNS[table])


def stage_all(parsed: DataFrame) -> dict[str, DataFrame]:
    """The four staging tables from one parsed bronze table."""
    tables = {"stg_customers": stage_customers(parsed)}
    for table in CHILD_ARRAYS:
        tables[table] = stage_children(parsed, table)
    return tables
