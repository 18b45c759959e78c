"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed random order, read up to ``max_repeats`` times over.  A
document's virtual finish time is the number of words its queue has served up to its end, divided by the
source's target.  Serving all queues by finish time and stopping at the total budget gives each source its
share.  Everything is a DataFrame expression: running sums are cut into slices of the random order and of the
finish time, so a source that holds most of the documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.storage import store

#: Documents in one slice of a source's queue, on average.
SLICE_ROWS = 2000


def source_targets(sources: DataFrame, budget: int | None = None, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to (source, source_size, weight, ...): the words each source gives to the mix.

    The budget (all words by default) is shared by weight; no source gives more than ``max_repeats`` times its
    size, and what it cannot give is shared by weight among the others.  Without words every target is 0.  A
    budget beyond ``max_repeats`` times all words gives each source that limit.
    """
    most = F.col("source_size") * F.lit(max_repeats)
    total = budget if budget is not None else sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        # The level only rises, so sources that are full stay full and the loop ends.
        held = most <= F.col("weight") * F.lit(level)
        row = sources.agg(F.count_if(held), F.sum(F.when(held, most)), F.sum(F.when(~held, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (total - (row[1] or 0)) / float(row[2])
    return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(float(level))))


def _running_sum(rows: DataFrame, group: list[str], slice_column: str, order: list[Column], value: str,
                 out: str) -> DataFrame:
    """Running sum of ``value`` by ``order`` within each group, computed per slice plus the sum of earlier slices."""
    sums = rows.groupBy(*group, slice_column).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy(slice_column).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*(F.col(c).alias(f"_{c}") for c in [*group, slice_column]),
                          F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    matches = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, slice_column]]
    within = Window.partitionBy(*group, slice_column).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_within", F.sum(value).over(within)).join(offsets, matches).withColumn(
        out, F.col("_before") + F.col("_within")).drop("_before", "_within", *(f"_{c}" for c in [*group, slice_column]))


def mix_sources(documents: DataFrame, targets: DataFrame, max_repeats: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, row) for every document: the words the mix takes from it.

    ``documents`` holds (doc_id, source, size) and, if the caller has one, ``row``, a number of each row's own; without it
    rows are numbered here, so repeated and missing ids are rows like any other.  ``targets`` holds (source, source_size, target).  ``taken`` is the
    size times the number of passes, up to ``max_repeats``, in which the document is served before the budget
    (the sum of targets) runs out; each source comes within about one document of its target.  The order is
    fixed by ``seed``, so reruns agree.  NULL is a source like any other, NULL sizes count as 0, and an empty
    table gives an empty mix.
    """
    row = F.col("row") if "row" in documents.columns else F.monotonically_increasing_id()
    narrow = documents.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), row.alias("row"))
    known = targets.select(F.col("source").alias("_source"), "source_size", "target")
    counts = narrow.groupBy("source").agg(F.count(F.lit(1)).alias("_rows"))
    known = known.join(counts, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    queued = narrow.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumns({
        "_turn": shuffled,
        "_slice": F.floor((shuffled / F.lit(2.0 ** 64) + 0.5) * F.ceil(F.col("_rows") / SLICE_ROWS))})
    served = store(_running_sum(queued, ["source"], "_slice", [F.col("_turn"), F.col("doc_id"), F.col("size"), F.col("row")], "size", "_served")
                   .drop("_turn", "_slice", "_rows"))

    finish = (F.col("_pass") * F.col("source_size") + F.col("_served")) / F.col("target")
    entries = served.where("size > 0 and target > 0").select(
        "row", "doc_id", "size", "source_size", "_served", "target",
        F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("_pass")).select(
        "row", "doc_id", "size", "_pass", finish.alias("_finish"))
    order = [F.col("_finish"), F.col("doc_id"), F.col("_pass"), F.col("row")]
    # Written at once, so that each entry keeps the range it was sorted into.
    ranged = store(entries.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    sums = ranged.groupBy("_range").agg(F.sum("size").alias("_sum"))
    upto = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    # One row for each range: a few thousand at most, whatever the number of documents.
    ends = sums.select("_range", "_sum", F.sum("_sum").over(upto).alias("_end"))
    whole = ranged.join(F.broadcast(ends.where(F.col("_end") <= budget)), "_range", "left_semi")
    split = ranged.join(F.broadcast(ends.where(F.col("_end") > budget).orderBy("_range").limit(1)), "_range")
    running = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    partly = split.withColumn("_upto", F.col("_end") - F.col("_sum") + F.sum("size").over(running)).where(
        F.col("_upto") <= budget)
    columns = ["row", "size"]
    taken = whole.select(*columns).unionAll(partly.select(*columns)).groupBy("row").agg(F.sum("size").alias("taken"))
    return served.join(taken, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "row")
