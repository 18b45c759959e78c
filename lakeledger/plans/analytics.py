"""Estimates and models over the marts: sketches, contact groups, a delinquency model, clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.components import connected_components
from lakeledger.schemas import STAGING_COLUMNS

# Relative standard deviation asked of the HyperLogLog++ sketches (well inside a 5% error bound).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketches: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 100_000


def registration_cohort_activity(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """The share of each month's new customers that transacts in the months from their registration on."""
    members = profiles.where("customer_id is not null and registration_month is not null").select(
        "customer_id", "registration_month")
    sizes = members.groupBy("registration_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per customer and month before the join, so a busy customer weighs no more than others.
    months = transactions.where("customer_id is not null and date is not null").select(
        "customer_id", F.trunc("date", "month").alias("month")).distinct()
    since = (F.year("month") - F.year("registration_month")) * 12 + F.month("month") - F.month("registration_month")
    active = months.join(members, "customer_id").where("month >= registration_month").groupBy(
        "registration_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    return active.join(sizes, "registration_month").select(
        "registration_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("activity_rate"))


def approx_distinct_merchants(patterns: DataFrame) -> DataFrame:
    return patterns.groupBy("customer_country").agg(
        F.approx_count_distinct("merchant", DISTINCT_RSD).cast("double").alias("merchants_estimate"),
        F.count(F.lit(1)).cast("long").alias("transaction_count"))


def transaction_amount_quantiles(transactions: DataFrame) -> DataFrame:
    amounts = transactions.where(F.col("amount_usd").isNotNull())
    q = F.percentile_approx(F.col("amount_usd").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = amounts.groupBy("type").agg(F.count(F.lit(1)).cast("long").alias("rows"), q.alias("q"))
    return per.select("type", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_column_cardinality(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct-value estimates for every staging column.

    Each table is unpivoted to (column, value) pairs and sketched per column,
    so every group carries one HyperLogLog++ buffer and the map side merges
    them before the shuffle.
    """
    out = None
    for name, df in tables.items():
        cols = STAGING_COLUMNS[name]

        def pairs(rows: DataFrame, counted: int, values: list[Column]) -> DataFrame:
            return rows.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), v.cast("string").alias("value"), F.lit(counted).alias("rows"))
                for c, v in zip(cols, values, strict=True)])).alias("p")).select("p.*")

        # One uncounted NULL per column gives the columns of an empty table their rows.
        named = pairs(df.sparkSession.range(1), 0, [F.lit(None)] * len(cols))
        sketched = pairs(df, 1, [F.col(c) for c in cols]).unionByName(named).groupBy("column_name").agg(
            F.approx_count_distinct("value", DISTINCT_RSD).cast("double").alias("distinct_estimate"),
            F.sum("rows").cast("long").alias("row_count"))
        part = sketched.select(F.lit(name).alias("table_name"), "column_name", "distinct_estimate", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def shared_contact_groups(customers: DataFrame) -> DataFrame:
    """Customers linked through a shared valid email or phone number, grouped transitively."""
    c = customers.where(F.col("customer_id").isNotNull())
    emails = c.where(F.col("is_email_valid")).select(
        F.col("customer_id").alias("entity"), F.concat(F.lit("email:"), F.col("email")).alias("attribute"))
    phones = c.where(F.col("phone_number").isNotNull()).select(
        F.col("customer_id").alias("entity"), F.concat(F.lit("phone:"), F.col("phone_number")).alias("attribute"))
    # Attributes held by one customer only link nothing; drop them before iterating.
    edges = emails.unionByName(phones).distinct()
    # Distinct edges first, then a plain count per attribute: a very common attribute is
    # spread over reducers by the distinct step and combined map-side by the count.
    shared = edges.groupBy("attribute").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("attribute")
    linked = edges.join(shared, "attribute")
    groups = connected_components(linked)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return groups.join(sizes, "component").where("group_size >= 2").select(
        F.col("entity").alias("customer_id"), F.col("component").alias("group_id"), "group_size")
