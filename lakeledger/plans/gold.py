"""Gold: seven denormalised marts over the silver star schema.

Per-customer counts and flags are aggregated before they are joined, which
keeps each mart at its grain and shuffles one row per customer rather than
every child row.  Tables with a row per customer are joined by shuffle: marts
that each broadcast their own copy would gather all of these on the driver.
Only transactions, the largest table, are spared that shuffle while customers
and accounts are few enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions import bands, dates
from lakeledger.storage import store

GOLD_TABLES = ["fct_customer_profile", "fct_product_summary", "fct_transaction_patterns",
               "fct_revenue", "fct_loan_portfolio", "fct_credit_risk", "fct_digital_engagement"]

# Revenue sources, in report order.
REVENUE_CHANNELS = ["loan", "credit_card", "fee"]


def interest_basis(balance, annual_rate_pct):
    """balance * annual %, exact (decimal(28,10) * decimal(7,4)); one month's interest is basis / 1200."""
    return (balance * annual_rate_pct).cast("decimal(38,14)")


def basis_to_cents(basis):
    """basis / 1200 rounded half away from zero to cents, in exact integer steps.

    round(|b| / 1200, 2) = floor((floor(|b|) + 6) / 12) cents, because
    (|b| + 6) / 12 can only cross an integer where |b| itself is an integer.
    Dividing by 1200 in decimal arithmetic first would round the quotient to
    the result type's scale before the final rounding.
    """
    cents = F.floor((F.floor(F.abs(basis)) + F.lit(6)) / F.lit(12))
    signed = F.when(basis < 0, -cents).otherwise(cents)
    return (signed.cast("decimal(38,0)") / F.lit(100)).cast("decimal(28,2)")


def fct_customer_profile(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "first_name", "last_name", "country", "city", "customer_segment", "status",
        "kyc_status", "gender", "registration_date",
        F.trunc("registration_date", "month").alias("registration_month"),
        "age", "age_bucket", "risk_score", "risk_tier",
    )


def loans_per_customer(loans: DataFrame) -> DataFrame:
    return loans.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.bool_or(bands.is_delinquent_status(F.col("status"))).alias("has_delinquent_loan"),
    )


def fct_product_summary(accounts: DataFrame, customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Each account of a known customer with the customer's account, loan and product counts."""
    account_counts = accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("account_count"))
    per_customer = customers.select("customer_id", "country", "customer_segment").join(
        account_counts.hint("merge"), "customer_id").join(
        loans_per_customer(loans).select("customer_id", "loan_count").hint("merge"), "customer_id", "left")
    # Stored first, so that accounts take part in a single join, in which Spark can split a customer with very many.
    j = accounts.join(store(per_customer).hint("merge"), "customer_id")
    loan_count = F.coalesce(F.col("loan_count"), F.lit(0)).cast("long")
    return j.select(
        "account_id", "customer_id", "country", "customer_segment", "account_type", "currency",
        "balance", "balance_usd", "credit_limit", "credit_limit_usd", "interest_rate",
        F.col("status").alias("account_status"), "opened_date",
        F.col("account_count").cast("long").alias("account_count"),
        loan_count.alias("loan_count"),
        (F.col("account_count") + loan_count).cast("long").alias("total_product_count"),
    )


def fct_transaction_patterns(transactions: DataFrame, customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions of known customers on known accounts, with weekday labels and flags.

    ``currency`` is the matched account's currency; ownership is not checked.
    """
    cust = customers.select("customer_id", F.col("country").alias("customer_country"), "customer_segment")
    acct = accounts.select("account_id", F.col("currency").alias("account_currency"))
    t = transactions.join(cust, "customer_id", "inner").join(acct, "account_id", "inner")
    d = F.col("date")
    return t.select(
        "transaction_id", "customer_id", "account_id", "customer_country", "customer_segment",
        d.alias("transaction_date"),
        dates.padded_day_name(d).alias("day_of_week"),
        dates.sunday_zero_weekday(d).alias("day_of_week_num"),
        F.col("amount_usd").alias("amount"),
        F.col("account_currency").alias("currency"),
        "amount_usd", "type", "category", "channel", "status", "merchant",
        (F.col("status") == "Failed").alias("is_failed"),
        (F.col("type") == "transfer").alias("is_transfer"),
    )


def revenue_sources(loans: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """(customer_id, channel, basis): one month's loan and card interest and completed fees, in 1/1200 US dollar."""
    loan = loans.where(F.col("outstanding_balance_usd").isNotNull() & F.col("interest_rate").isNotNull()).select(
        "customer_id", F.lit("loan").alias("channel"),
        interest_basis(F.col("outstanding_balance_usd"), F.col("interest_rate")).alias("basis"))
    card = accounts.where((F.col("account_type") == "credit_card") & F.col("balance_usd").isNotNull()
                          & F.col("interest_rate").isNotNull()).select(
        "customer_id", F.lit("credit_card").alias("channel"),
        interest_basis(F.col("balance_usd"), F.col("interest_rate")).alias("basis"))
    fee = transactions.where((F.col("type") == "fee") & (F.col("status") == "Completed")
                             & F.col("amount_usd").isNotNull()).select(
        "customer_id", F.lit("fee").alias("channel"),
        (F.col("amount_usd") * F.lit(1200)).cast("decimal(38,14)").alias("basis"))
    return loan.unionByName(card).unionByName(fee)


def fct_revenue(loans: DataFrame, accounts: DataFrame, transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """US-dollar revenue per customer and source, summed exactly and rounded once to cents.

    Sources are aggregated per (customer, channel) before the join to the
    customer dimension, so the join sees one row per customer and channel.
    """
    per = revenue_sources(loans, accounts, transactions).groupBy("customer_id", "channel").agg(
        F.sum("basis").alias("basis"), F.count(F.lit(1)).alias("transaction_count"))
    cust = customers.select("customer_id", "customer_segment", "country")
    return per.join(cust.hint("merge"), "customer_id", "inner").select(
        "customer_id", "customer_segment", "country", "channel",
        basis_to_cents(F.col("basis")).alias("total_revenue_usd"),
        F.col("transaction_count").cast("long").alias("transaction_count"),
    )


def fct_loan_portfolio(loans: DataFrame, customers: DataFrame) -> DataFrame:
    l = loans.join(customers.select("customer_id", "customer_segment").hint("merge"), "customer_id", "inner")
    basis = interest_basis(F.col("outstanding_balance_usd"), F.col("interest_rate"))
    return l.select(
        "loan_id", "customer_id", "customer_segment",
        F.col("type").alias("loan_type"),
        F.col("principal_usd").alias("principal"),
        "outstanding_balance_usd", "interest_rate", "monthly_payment", "term_months",
        F.col("status").alias("loan_status"),
        "days_past_due", "collateral_type", "start_date", "end_date",
        basis_to_cents(basis).alias("monthly_interest_income"),
        bands.is_delinquent_status(F.col("status")).alias("is_delinquent"),
        bands.dpd_bucket(F.col("days_past_due")).alias("dpd_bucket"),
    )


def fct_credit_risk(credit: DataFrame, customers: DataFrame, loans: DataFrame) -> DataFrame:
    cust = customers.select("customer_id", "country", "customer_segment", "risk_score", "risk_tier")
    flags = loans_per_customer(loans).select("customer_id", "has_delinquent_loan")
    j = credit.join(cust.hint("merge"), "customer_id", "inner").join(flags.hint("merge"), "customer_id", "left")
    return j.select(
        "customer_id", "country", "customer_segment", "risk_score", "risk_tier", "credit_score",
        "credit_score_bucket", "utilization_pct", "utilization_bucket", "total_limit", "total_used",
        "num_credit_accounts", "oldest_account_age_months", "late_payments_12m", "inquiries_6m",
        "bankruptcy_flag",
        F.coalesce(F.col("has_delinquent_loan"), F.lit(False)).alias("has_delinquent_loan"),
    )


def fct_digital_engagement(engagement: DataFrame, customers: DataFrame) -> DataFrame:
    e = engagement.join(
        customers.select("customer_id", "customer_segment", "age_bucket").hint("merge"), "customer_id", "inner")
    return e.select(
        "customer_id", "customer_segment", "age_bucket", "mobile_app_registered",
        "web_banking_registered", "preferred_channel", "avg_monthly_logins", "push_notifications",
        "paperless_statements", "last_login_date",
        F.col("mobile_app_registered").alias("is_mobile_user"),
        bands.channel_preference(F.col("preferred_channel")).alias("channel_preference"),
    )
