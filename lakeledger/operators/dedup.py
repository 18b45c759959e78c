"""Keep one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_cols``; NULL keys form one group.

    Written as a ``max_by`` aggregate rather than a ranked window: the partial
    aggregate keeps one candidate per key in every map task before the
    shuffle, so a key that holds a large share of all rows costs one row per
    task in the exchange instead of all of its rows.
    """
    payload = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("_kept"))
        .select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in payload])
    )


def keep_latest_placed(df: DataFrame, key: str, place: Column) -> DataFrame:
    """Keep, per key, the row with the greatest ``place``, a number that no two rows share; NULL keys form one group.

    For wide rows.  Only keys and places are aggregated, which hashes fixed-size values and sorts nothing, and the rows
    are then picked by place.  That deals them out evenly, however many of them share a key.  The places are as many as
    the keys, so they are shuffled and never gathered on the driver for a broadcast.
    """
    placed = df.withColumn("_place", place)
    latest = placed.groupBy(key).agg(F.max("_place").alias("_place")).select("_place")
    return placed.join(latest.hint("merge"), "_place", "left_semi").drop("_place")


def keep_first(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_cols`` (the first occurrence)."""
    payload = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_cols])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*[F.col(c) for c in payload]), order).alias("_kept"))
        .select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in payload])
    )
