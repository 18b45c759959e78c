"""What changed between two builds of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row of counts: rows_before, rows_after, and keys added, removed and changed.

    ``keys`` identify a row, NULL matching NULL; a key has changed if any other column differs.  Only keys and a 64-bit
    hash of the other columns are shuffled; columns whose type has changed are compared by value.
    """
    values = [c for c in after.columns if c not in keys]
    hashed = [c for c in values if before.schema[c].dataType == after.schema[c].dataType]
    # The hash skips NULLs, so it also takes in where they are.
    digest = F.xxhash64(F.lit(0), *hashed, *[F.col(c).isNull() for c in hashed]).alias("digest")
    compared = [*keys, *[c for c in values if c not in hashed]]
    before, after, values = before.select(*compared, digest), after.select(*compared, digest), [*compared[len(keys):], "digest"]
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in before.columns], F.lit(True).alias("in_old"))
    new = after.withColumn("in_new", F.lit(True))
    same_key = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in keys])
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in values], F.lit(False))
    return new.join(old, same_key, "full").agg(
        F.count("in_old").alias("rows_before"), F.count("in_new").alias("rows_after"),
        F.count_if(F.col("in_old").isNull()).alias("added"), F.count_if(F.col("in_new").isNull()).alias("removed"),
        F.count_if(F.col("in_old") & F.col("in_new") & differs).alias("changed"))
