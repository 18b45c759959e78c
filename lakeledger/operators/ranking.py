"""Rank rows within groups without sending a whole group to one task.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sorts every row
of a group in one task; a customer that is re-sent constantly would make that
task hold a large share of all rows.  Here the order column (a long, such as
a bronze id) is cut into slices of ``slice_width`` consecutive values:

1. rows per (group, slice) are counted with a map-side combined aggregate;
2. the offset of each slice within its group is a running sum over those
   counts (one row per slice, so even the hottest group is small here);
3. rows are numbered within (group, slice), a window whose partitions hold
   at most ``slice_width`` rows.

The join of rows to slice offsets and the window share the (group, slice)
partitioning, so the rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.storage import shared_root


def rank_in_groups(df: DataFrame, group: str, order: str, rank_out: str = "rank",
                   size_out: str | None = None, slice_width: int = 1 << 16) -> DataFrame:
    """Add the 1-based rank of ``order`` within ``group`` (NULL groups rank together), and the group size."""
    sliced = df.withColumn("_slice", F.floor(F.col(order) / F.lit(slice_width)))
    counts = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        group, "_slice",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_size"),
    )
    within = Window.partitionBy(group, "_slice").orderBy(order)
    joined = sliced.join(offsets, [sliced[group].eqNullSafe(offsets[group]), sliced["_slice"] == offsets["_slice"]])
    joined = joined.drop(offsets[group]).drop(offsets["_slice"])
    ranked = joined.withColumn(rank_out, (F.col("_offset") + F.row_number().over(within)).cast("long"))
    if size_out:
        ranked = ranked.withColumn(size_out, F.col("_size").cast("long"))
    return ranked.drop("_slice", "_offset", "_size")


def global_row_number(df: DataFrame, order: list, out: str = "row_number", partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, without a window over one partition.

    Rows are range-partitioned by the order (equal keys share a partition and
    partition i sorts before partition i+1); the partitioned rows are
    checkpointed so the sampled range bounds, and with them each row's
    partition, stay fixed; then position = rows in earlier partitions + rank
    within the partition.  Only one row per partition reaches the offsets
    window.
    """
    shared_root(df.sparkSession)  # checkpoints below go to the shared folder
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_part", "_offset")
    )
