"""Watch transactions for amounts that are out of line with what a customer usually moves."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.operators.ranking import global_row_number
from lakeledger.storage import store

#: Days before a transaction that show what is usual.
HISTORY_DAYS = 365


def _middle_amounts(amounts: pa.Table, asked: pa.Table) -> pa.Table:
    """The asked amounts of one slice: for each day, those with the given ranks among the rows of the year before it."""
    amounts = amounts.sort_by("position")
    days, rows = amounts["day"].to_numpy(), amounts["n"].to_numpy()
    places = []
    for day, rank in zip(asked["asked_day"].to_pylist(), asked["rank"].to_pylist(), strict=True):
        counts = np.cumsum(rows * ((days >= day - HISTORY_DAYS) & (days < day)))
        places.append(int(np.searchsorted(counts, rank)))
    return pa.table({"customer_id": asked["customer"], "day": asked["asked_day"], "history_count": asked["history_count"],
                     "amount_usd": amounts["amount_usd"].take(pa.array(places, pa.int64()))})


def usual_amounts(moved: DataFrame, min_history: int, slice_rows: int = 1 << 18) -> DataFrame:
    """(customer_id, day, history_count, middle_sum): twice the median amount of the year before each customer's days.

    A median needs all amounts in order, and one customer may have a large share of them.  So amounts are cut into slices
    of at most ``slice_rows`` rows; the numbers of rows in them tell which slices hold the middle two, and only
    these are looked up, each slice in a task of its own.
    """
    daily = moved.groupBy("customer_id", "amount_usd", F.unix_date("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    placed = store(global_row_number(daily, ["customer_id", "amount_usd", "day"], "position").withColumn(
        "slice", F.floor(F.col("position") / slice_rows)))
    held = placed.groupBy("customer_id", "slice", "day").agg(F.sum("n").alias("n"))
    # Every slice gets a row for each of its customer's days; nearly all customers have one slice.
    every = placed.select("customer_id", "day").distinct().join(placed.select("customer_id", "slice").distinct(), "customer_id")
    year = Window.partitionBy("customer_id", "slice").orderBy("day").rangeBetween(-HISTORY_DAYS, -1)
    counted = every.join(held, ["customer_id", "slice", "day"], "left").withColumn("n", F.coalesce(F.sum("n").over(year), F.lit(0)))
    day = Window.partitionBy("customer_id", "day")
    ranked = counted.withColumn("history_count", F.sum("n").over(day)).withColumn(
        "through", F.sum("n").over(day.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)))
    total, before = F.col("history_count"), F.col("through") - F.col("n")
    asked = ranked.where(total >= max(min_history, 1)).withColumn("rank", F.explode(F.array(
        F.floor((total + 1) / 2) - before, F.floor(total / 2) + 1 - before))).where("rank between 1 and n").select(
        F.col("customer_id").alias("customer"), F.col("slice").alias("asked_slice"), F.col("day").alias("asked_day"), "history_count", "rank")
    found = placed.groupBy("customer_id", "slice").cogroup(asked.groupBy("customer", "asked_slice")).applyInArrow(
        _middle_amounts, "customer_id string, day int, history_count long, amount_usd decimal(28,10)")
    return found.groupBy("customer_id", "day", "history_count").agg(F.sum("amount_usd").cast("decimal(29,10)").alias("middle_sum"))


def unusual_transactions(transactions: DataFrame, min_history: int = 5, factor: float = 10, slice_rows: int = 1 << 18) -> DataFrame:
    """Transactions of more than ``factor`` times the median amount that the customer moved in the year before.

    The day itself is no part of that year.  Customers with fewer than ``min_history`` earlier transactions in it are left
    out, as are transactions without a customer, date or positive US-dollar amount.
    """
    moved = transactions.where("customer_id is not null and date is not null and amount_usd > 0").select(
        "transaction_id", "customer_id", "date", "amount_usd")
    usual = usual_amounts(moved, min_history, slice_rows).withColumn("date", F.date_from_unix_date("day"))
    median = F.col("middle_sum").cast("double") / 2
    # Compared in decimals: twice the amount with the middle two.
    return moved.join(usual, ["customer_id", "date"]).where(
        F.col("amount_usd") * F.lit(Decimal(2)) > F.col("middle_sum") * F.lit(Decimal(str(factor)))).select(
        "transaction_id", "customer_id", "date", "amount_usd", "history_count", median.alias("usual_usd"),
        (F.col("amount_usd").cast("double") / median).alias("times_usual"))
