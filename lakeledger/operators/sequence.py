"""Consecutive arrival ids without a global sort of all records.

Records arrive in files.  The id of a record is its 1-based rank in the
order (arrival time, file name, position in file).  Instead of one window
over every record (which would pull all rows into a single task), the rank
is assembled from small or partition-local pieces:

1. records are counted per (file, slice of positions), a map-side combined
   aggregate with one row per slice;
2. from those counts: offsets of whole days (one row per calendar day,
   broadcast), of files within their day (a window partitioned by day) and
   of slices within their file (a window partitioned by file, one row per
   slice), folded into one base offset per (file, slice);
3. records are numbered within their (file, slice), a window whose
   partitions hold at most ``slice_width`` positions, however large a single
   file is, and joined to their base offset.

The window and the join share the (file, slice) partitioning and order, so the
records themselves are shuffled and sorted once.  A window keeps all rows of its
partition in memory, so slices are short: whole records are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def arrival_ids(records: DataFrame, out: str = "id", time_col: str = "arrived_at",
                file_col: str = "file_name", pos_col: str = "record_pos",
                slice_width: int = 1 << 10) -> DataFrame:
    """Add ``out``: 1-based rank by (time_col, file_col, pos_col); ties get consecutive ids."""
    file_key = [time_col, file_col]
    before = Window.unboundedPreceding
    sliced = records.withColumn("_slice", F.floor(F.col(pos_col) / F.lit(slice_width)))
    counts = sliced.groupBy(*file_key, "_slice").agg(F.count(F.lit(1)).alias("_n"))

    files = counts.groupBy(*file_key).agg(F.sum("_n").alias("_rows")).withColumn("_day", F.to_date(F.col(time_col)))
    # One row per calendar day: bounded by the length of the history, safe to broadcast.
    days = files.groupBy("_day").agg(F.sum("_rows").alias("_day_rows"))
    day_offsets = days.select(
        "_day",
        F.coalesce(F.sum("_day_rows").over(Window.orderBy("_day").rowsBetween(before, -1)), F.lit(0)).alias("_day_offset"),
    )
    in_day = Window.partitionBy("_day").orderBy(*file_key).rowsBetween(before, -1)
    file_offsets = files.join(F.broadcast(day_offsets), "_day").select(
        *file_key,
        (F.col("_day_offset") + F.coalesce(F.sum("_rows").over(in_day), F.lit(0))).alias("_file_offset"),
    )
    in_file = Window.partitionBy(*file_key).orderBy("_slice").rowsBetween(before, -1)
    slice_offsets = counts.select(
        *file_key, "_slice", F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_slice_offset"))
    bases = slice_offsets.join(file_offsets, file_key).select(
        *file_key, "_slice", (F.col("_file_offset") + F.col("_slice_offset")).alias("_base"))

    in_slice = Window.partitionBy(*file_key, "_slice").orderBy(pos_col)
    return (
        sliced.withColumn("_rank", F.row_number().over(in_slice))
        .join(bases, [*file_key, "_slice"])
        .withColumn(out, (F.col("_base") + F.col("_rank")).cast("long"))
        .drop("_base", "_rank", "_slice")
    )
