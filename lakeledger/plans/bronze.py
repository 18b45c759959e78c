"""Bronze: every landed record with an id that grows in arrival order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.sequence import arrival_ids


def bronze_records(landed: DataFrame, load_timestamp: dt.datetime) -> DataFrame:
    """One row per landed row, re-delivered copies included: (id, data, load_timestamp).

    ``id`` is the rank in arrival order (arrival time, file name in binary
    order, position in file); ``load_timestamp`` is one value for the whole run.
    """
    ranked = arrival_ids(landed.select("arrived_at", "file_name", "record_pos", "data"))
    return ranked.select(
        F.col("id"),
        F.col("data"),
        F.lit(load_timestamp).cast("timestamp").alias("load_timestamp"),
    )
