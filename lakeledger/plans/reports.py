"""Business reports over the gold marts, and the consolidated customer view.

Each report is one grouped aggregate (partial aggregation before the
shuffle); shares divide by a total aggregated from the groups, so no task
needs all groups.  NULL group values form their own groups, as ``groupBy``
keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.ranking import global_row_number


def _count():
    return F.count(F.lit(1)).cast("long")


def _share(per: DataFrame, value_col: str):
    """value / total over all groups as a double (dividing decimals would round to 6 places); NULL for a zero total."""
    total = per.agg(F.sum(value_col).cast("double")).scalar()
    return F.try_divide(F.col(value_col).cast("double"), total)


def _exact_sum(column: str, type_: str = "decimal(38,10)"):
    return F.sum(F.col(column)).cast(type_)


def count_by(df: DataFrame, keys: list[str], out: str) -> DataFrame:
    return df.groupBy(*keys).agg(_count().alias(out))


def balance_by_country(product_summary: DataFrame) -> DataFrame:
    return product_summary.groupBy("country").agg(
        _count().alias("account_count"), _exact_sum("balance_usd").alias("total_balance_usd"))


def transaction_summary(patterns: DataFrame) -> DataFrame:
    """Transactions counted and summed by weekday, channel, type and status: all that four reports need, in few rows."""
    return patterns.groupBy("day_of_week_num", F.rtrim("day_of_week").alias("day_name"), "channel", "type", "status", "is_failed").agg(
        _count().alias("transaction_count"), F.count("amount_usd").alias("amount_count"), _exact_sum("amount_usd").alias("amount_usd"))


def _total(column: str = "transaction_count"):
    return F.sum(column).cast("long")


def transactions_by_weekday(summary: DataFrame) -> DataFrame:
    per = summary.groupBy("day_of_week_num").agg(F.max("day_name").alias("day_name"), _total().alias("transaction_count"))
    return per.select("day_of_week_num", "day_name", "transaction_count", _share(per, "transaction_count").alias("share"))


def product_mix(product_summary: DataFrame) -> DataFrame:
    return count_by(product_summary, ["account_type"], "account_count")


def customers_by_risk_tier(profile: DataFrame) -> DataFrame:
    return count_by(profile, ["risk_tier"], "customer_count")


def products_per_customer(product_summary: DataFrame) -> DataFrame:
    """Customers and mean product count per segment, after reducing to one row per customer."""
    per_customer = product_summary.groupBy("customer_id").agg(
        F.first("customer_segment").alias("customer_segment"),
        F.first("total_product_count").alias("total_product_count"))
    # One row per customer now, so a plain count is the distinct count (and combines map-side).
    return per_customer.groupBy("customer_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg(F.col("total_product_count").cast("double")).alias("avg_products"))


def channel_preference_by_age(engagement: DataFrame) -> DataFrame:
    return engagement.groupBy("age_bucket").agg(
        F.count_if(F.col("channel_preference") == "digital").cast("long").alias("digital"),
        F.count_if(F.col("channel_preference") == "branch/other").cast("long").alias("branch_other"))


def transactions_by_channel(summary: DataFrame) -> DataFrame:
    return summary.groupBy("channel").agg(
        _total().alias("transaction_count"),
        F.try_divide(_exact_sum("amount_usd").cast("double"), F.sum("amount_count")).alias("avg_amount_usd"))


def category_spend_ranking(patterns: DataFrame, k: int | None = None) -> DataFrame:
    """Categories ranked by US-dollar volume, NULL totals last, ties by category (binary order)."""
    per = patterns.groupBy("category").agg(
        _exact_sum("amount_usd").alias("total_usd"), _count().alias("transaction_count"))
    order = [F.col("total_usd").desc_nulls_last(), F.col("category").asc_nulls_last()]
    # Categories are free text: rank them without funnelling every category into one task.
    ranked = global_row_number(per, order, "spend_rank").select(
        F.col("spend_rank").cast("int").alias("spend_rank"), "category", "total_usd", "transaction_count")
    return ranked.where(F.col("spend_rank") <= k) if k is not None else ranked


def interest_by_loan_type(portfolio: DataFrame) -> DataFrame:
    per = portfolio.groupBy("loan_type").agg(
        _count().alias("loan_count"),
        _exact_sum("monthly_interest_income", "decimal(38,2)").alias("monthly_interest_usd"))
    return per.select("loan_type", "loan_count", "monthly_interest_usd",
                      _share(per, "monthly_interest_usd").alias("share"))


def _per_customer(revenue: DataFrame, group: str) -> DataFrame:
    """Revenue rows reduced to one per (group, customer) before counting customers per group.

    Grouping by the customer first spreads a large group over many reducers;
    counting the reduced rows then combines map-side, where a DISTINCT
    aggregate would send every customer of a group to one task.
    """
    return revenue.groupBy(group, "customer_id").agg(
        F.sum("total_revenue_usd").alias("revenue"), F.sum("transaction_count").alias("rows"))


def revenue_by_segment(revenue: DataFrame) -> DataFrame:
    per = _per_customer(revenue, "customer_segment").groupBy("customer_segment").agg(
        F.count("customer_id").cast("long").alias("customers"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue_usd"))
    return per.select("customer_segment", "customers", "total_revenue_usd",
                      F.try_divide(F.col("total_revenue_usd").cast("double"), F.col("customers")).alias("revenue_per_customer"))


def revenue_by_source(revenue: DataFrame) -> DataFrame:
    return _per_customer(revenue, "channel").groupBy("channel").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue_usd"),
        F.sum("rows").cast("long").alias("transaction_count"),
        F.count("customer_id").cast("long").alias("customers"))


def fee_revenue_by_channel(summary: DataFrame) -> DataFrame:
    fees = summary.where((F.col("type") == "fee") & (F.col("status") == "Completed"))
    return fees.groupBy("channel").agg(_total().alias("fee_count"), _exact_sum("amount_usd").alias("fee_usd"))


def mobile_adoption(engagement: DataFrame) -> DataFrame:
    per = engagement.groupBy("customer_segment").agg(
        _count().alias("customers"),
        F.count_if(F.col("is_mobile_user")).cast("long").alias("mobile_users"))
    return per.withColumn("adoption_rate", F.try_divide(F.col("mobile_users").cast("double"), F.col("customers")))


def transaction_failure_rate(summary: DataFrame) -> DataFrame:
    failed = F.coalesce(F.sum(F.when(F.col("is_failed"), F.col("transaction_count"))), F.lit(0)).cast("long")
    per = summary.groupBy("channel").agg(_total().alias("total"), failed.alias("failed"))
    return per.withColumn("failure_rate", F.try_divide(F.col("failed").cast("double"), F.col("total")))


def credit_bands_by_country(credit_risk: DataFrame) -> DataFrame:
    return count_by(credit_risk, ["country", "credit_score_bucket"], "customer_count")


def utilization_vs_delinquency(credit_risk: DataFrame) -> DataFrame:
    return credit_risk.groupBy("utilization_bucket").agg(
        _count().alias("customers"),
        F.avg(F.col("utilization_pct").cast("double")).alias("avg_utilization_pct"),
        F.count_if(F.col("has_delinquent_loan")).cast("long").alias("delinquent_customers"))


def delinquency_by_segment(credit_risk: DataFrame) -> DataFrame:
    per = credit_risk.groupBy("customer_segment").agg(
        _count().alias("customers"),
        F.count_if(F.col("has_delinquent_loan")).cast("long").alias("delinquent_customers"))
    return per.withColumn("delinquency_rate",
                          F.try_divide(F.col("delinquent_customers").cast("double"), F.col("customers")))


def portfolio_by_status(portfolio: DataFrame) -> DataFrame:
    per = portfolio.groupBy("loan_type", "loan_status").agg(
        _count().alias("loan_count"), _exact_sum("outstanding_balance_usd").alias("outstanding_usd"))
    totals = per.groupBy(F.col("loan_type").alias("type")).agg(F.sum("outstanding_usd").cast("double").alias("total"))
    return per.join(totals, F.col("loan_type").eqNullSafe(F.col("type"))).select(
        "loan_type", "loan_status", "loan_count", "outstanding_usd",
        F.try_divide(F.col("outstanding_usd").cast("double"), F.col("total")).alias("share_within_type"))


def loan_aging(portfolio: DataFrame) -> DataFrame:
    return portfolio.groupBy("dpd_bucket", "loan_type").agg(
        _count().alias("loan_count"), _exact_sum("outstanding_balance_usd").alias("outstanding_usd"))


def new_customers_by_month(profile: DataFrame) -> DataFrame:
    return count_by(profile, ["registration_month"], "customer_count")


def customers_by_city(profile: DataFrame) -> DataFrame:
    return count_by(profile, ["city"], "customer_count")


def customer_status_share(profile: DataFrame) -> DataFrame:
    per = count_by(profile, ["status"], "customer_count")
    return per.select("status", "customer_count", _share(per, "customer_count").alias("share"))


def segments_by_age(profile: DataFrame) -> DataFrame:
    return count_by(profile, ["customer_segment", "age_bucket"], "customer_count")


def kyc_by_country(profile: DataFrame) -> DataFrame:
    return count_by(profile, ["country", "kyc_status"], "customer_count")


def customers_by_country(profile: DataFrame) -> DataFrame:
    return count_by(profile, ["country"], "customer_count")


def monthly_transaction_volume(patterns: DataFrame) -> DataFrame:
    return patterns.groupBy("customer_country", F.date_format("transaction_date", "yyyy-MM").alias("year_month")).agg(
        _count().alias("transaction_count"), _exact_sum("amount_usd").alias("volume_usd"),
        F.count_if(F.col("status") == "Completed").cast("long").alias("completed_count"))


def customer_360(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """One row per customer: profile, product counts, balances, credit, engagement and revenue.

    Every child table is aggregated to one row per customer first, so each
    join is one-to-one on customer_id and no child row is multiplied.
    """
    cust = silver["dim_customer"].select("customer_id", "country", "customer_segment", "status", "risk_tier")
    acct = silver["fct_account"].where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        _count().alias("account_count"), F.sum("balance_usd").cast("decimal(38,10)").alias("total_balance_usd"))
    loans = silver["fct_loans"].where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        _count().alias("loan_count"),
        F.sum("outstanding_balance_usd").cast("decimal(38,10)").alias("outstanding_loans_usd"),
        F.bool_or(F.coalesce(F.col("status").isin("Delinquent", "Default"), F.lit(False))).alias("has_delinquent_loan"))
    txn = silver["fct_transactions"].where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        _count().alias("transaction_count"))
    credit = silver["dim_credit_info"].where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.first("credit_score_bucket").alias("credit_score_bucket"))
    engagement = gold["fct_digital_engagement"].groupBy("customer_id").agg(
        F.first("channel_preference").alias("channel_preference"))
    revenue = gold["fct_revenue"].groupBy("customer_id").agg(
        F.sum("total_revenue_usd").cast("decimal(38,2)").alias("total_revenue_usd"))
    j = cust
    for part in (acct, loans, txn, credit, engagement, revenue):
        j = j.join(part, "customer_id", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "customer_id", "country", "customer_segment", "status", "risk_tier",
        F.coalesce("account_count", zero).alias("account_count"),
        F.coalesce("loan_count", zero).alias("loan_count"),
        "total_balance_usd", "outstanding_loans_usd",
        F.coalesce("transaction_count", zero).alias("transaction_count"),
        "credit_score_bucket", "channel_preference",
        F.coalesce("total_revenue_usd", F.lit(0).cast("decimal(38,2)")).alias("total_revenue_usd"),
        F.coalesce("has_delinquent_loan", F.lit(False)).alias("has_delinquent_loan"),
    )


# -- the reports as SQL over the marts (tables named like the marts), used to cross-check the jobs ----

BALANCE_BY_COUNTRY_SQL = """
SELECT country, count(*) AS account_count, sum(balance_usd) AS total_balance_usd
FROM fct_product_summary GROUP BY country"""

TRANSACTIONS_BY_WEEKDAY_SQL = """
SELECT day_of_week_num, max(rtrim(day_of_week)) AS day_name, count(*) AS transaction_count,
       count(*) / sum(count(*)) OVER () AS share
FROM fct_transaction_patterns GROUP BY day_of_week_num"""

PRODUCT_MIX_SQL = """
SELECT account_type, count(*) AS account_count FROM fct_product_summary GROUP BY account_type"""

CUSTOMERS_BY_RISK_TIER_SQL = """
SELECT risk_tier, count(*) AS customer_count FROM fct_customer_profile GROUP BY risk_tier"""

PRODUCTS_PER_CUSTOMER_SQL = """
WITH per_customer AS (
  SELECT customer_id, min(customer_segment) AS customer_segment, min(total_product_count) AS total_product_count
  FROM fct_product_summary GROUP BY customer_id)
SELECT customer_segment, count(DISTINCT customer_id) AS customers, avg(total_product_count) AS avg_products
FROM per_customer GROUP BY customer_segment"""

CHANNEL_PREFERENCE_BY_AGE_SQL = """
SELECT age_bucket, count(*) FILTER (WHERE channel_preference = 'digital') AS digital,
       count(*) FILTER (WHERE channel_preference = 'branch/other') AS branch_other
FROM fct_digital_engagement GROUP BY age_bucket"""

TRANSACTIONS_BY_CHANNEL_SQL = """
SELECT channel, count(*) AS transaction_count, avg(CAST(amount_usd AS DOUBLE)) AS avg_amount_usd
FROM fct_transaction_patterns GROUP BY channel"""

CATEGORY_SPEND_RANKING_SQL = """
WITH per AS (SELECT category, sum(amount_usd) AS total_usd, count(*) AS transaction_count
             FROM fct_transaction_patterns GROUP BY category)
SELECT row_number() OVER (ORDER BY total_usd DESC NULLS LAST, category ASC NULLS LAST) AS spend_rank,
       category, total_usd, transaction_count FROM per"""

INTEREST_BY_LOAN_TYPE_SQL = """
WITH per AS (SELECT loan_type, count(*) AS loan_count, sum(monthly_interest_income) AS monthly_interest_usd
             FROM fct_loan_portfolio GROUP BY loan_type)
SELECT loan_type, loan_count, monthly_interest_usd,
       CASE WHEN sum(monthly_interest_usd) OVER () <> 0
            THEN CAST(monthly_interest_usd AS DOUBLE) / CAST(sum(monthly_interest_usd) OVER () AS DOUBLE) END AS share
FROM per"""

REVENUE_BY_SEGMENT_SQL = """
SELECT customer_segment, count(DISTINCT customer_id) AS customers, sum(total_revenue_usd) AS total_revenue_usd,
       CAST(sum(total_revenue_usd) AS DOUBLE) / count(DISTINCT customer_id) AS revenue_per_customer
FROM fct_revenue GROUP BY customer_segment"""

REVENUE_BY_SOURCE_SQL = """
SELECT channel, sum(total_revenue_usd) AS total_revenue_usd, sum(transaction_count) AS transaction_count,
       count(DISTINCT customer_id) AS customers
FROM fct_revenue GROUP BY channel"""

FEE_REVENUE_BY_CHANNEL_SQL = """
SELECT channel, count(*) AS fee_count, sum(amount_usd) AS fee_usd
FROM fct_transaction_patterns WHERE type = 'fee' AND status = 'Completed' GROUP BY channel"""

MOBILE_ADOPTION_SQL = """
SELECT customer_segment, count(*) AS customers, count(*) FILTER (WHERE is_mobile_user) AS mobile_users,
       count(*) FILTER (WHERE is_mobile_user) / count(*) AS adoption_rate
FROM fct_digital_engagement GROUP BY customer_segment"""

TRANSACTION_FAILURE_RATE_SQL = """
SELECT channel, count(*) AS total, count(*) FILTER (WHERE is_failed) AS failed,
       count(*) FILTER (WHERE is_failed) / count(*) AS failure_rate
FROM fct_transaction_patterns GROUP BY channel"""

CREDIT_BANDS_BY_COUNTRY_SQL = """
SELECT country, credit_score_bucket, count(*) AS customer_count
FROM fct_credit_risk GROUP BY country, credit_score_bucket"""

UTILIZATION_VS_DELINQUENCY_SQL = """
SELECT utilization_bucket, count(*) AS customers, avg(CAST(utilization_pct AS DOUBLE)) AS avg_utilization_pct,
       count(*) FILTER (WHERE has_delinquent_loan) AS delinquent_customers
FROM fct_credit_risk GROUP BY utilization_bucket"""

DELINQUENCY_BY_SEGMENT_SQL = """
SELECT customer_segment, count(*) AS customers, count(*) FILTER (WHERE has_delinquent_loan) AS delinquent_customers,
       count(*) FILTER (WHERE has_delinquent_loan) / count(*) AS delinquency_rate
FROM fct_credit_risk GROUP BY customer_segment"""

PORTFOLIO_BY_STATUS_SQL = """
WITH per AS (SELECT loan_type, loan_status, count(*) AS loan_count, sum(outstanding_balance_usd) AS outstanding_usd
             FROM fct_loan_portfolio GROUP BY loan_type, loan_status)
SELECT loan_type, loan_status, loan_count, outstanding_usd,
       CASE WHEN sum(outstanding_usd) OVER (PARTITION BY loan_type) <> 0
            THEN CAST(outstanding_usd AS DOUBLE) / CAST(sum(outstanding_usd) OVER (PARTITION BY loan_type) AS DOUBLE)
       END AS share_within_type
FROM per"""

LOAN_AGING_SQL = """
SELECT dpd_bucket, loan_type, count(*) AS loan_count, sum(outstanding_balance_usd) AS outstanding_usd
FROM fct_loan_portfolio GROUP BY dpd_bucket, loan_type"""

NEW_CUSTOMERS_BY_MONTH_SQL = """
SELECT registration_month, count(*) AS customer_count FROM fct_customer_profile GROUP BY registration_month"""

CUSTOMERS_BY_CITY_SQL = """
SELECT city, count(*) AS customer_count FROM fct_customer_profile GROUP BY city"""

CUSTOMER_STATUS_SHARE_SQL = """
SELECT status, count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS share
FROM fct_customer_profile GROUP BY status"""

SEGMENTS_BY_AGE_SQL = """
SELECT customer_segment, age_bucket, count(*) AS customer_count
FROM fct_customer_profile GROUP BY customer_segment, age_bucket"""

KYC_BY_COUNTRY_SQL = """
SELECT country, kyc_status, count(*) AS customer_count FROM fct_customer_profile GROUP BY country, kyc_status"""

CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, count(*) AS customer_count FROM fct_customer_profile GROUP BY country"""

MONTHLY_TRANSACTION_VOLUME_SQL = """
SELECT customer_country, strftime(transaction_date, '%Y-%m') AS year_month, count(*) AS transaction_count,
       sum(amount_usd) AS volume_usd, count(*) FILTER (WHERE status = 'Completed') AS completed_count
FROM fct_transaction_patterns GROUP BY customer_country, strftime(transaction_date, '%Y-%m')"""
