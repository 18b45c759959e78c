"""Servicing accounts and loans: monthly statements, and the cash that the loan book will bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.lookup import convert_to_usd

#: Statement columns by transaction type; all other types are summed as ``other_usd``.
STATEMENT_SUMS = {"payments_usd": "payment", "withdrawals_usd": "withdrawal", "deposits_usd": "deposit",
                  "transfers_usd": "transfer", "fees_usd": "fee", "refunds_usd": "refund"}


def account_statements(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per account with its completed transactions summed by type; ``transactions`` are those of one month.

    Transactions belong to the account they name, whoever made them.  Amounts without a US-dollar value add nothing and
    are counted as ``unconverted_count``; an account without transactions has zeros.
    """
    def total(of: Column) -> Column:
        return F.sum(F.when(of, F.col("amount_usd"))).cast("decimal(38,10)")

    known = F.coalesce(F.col("type").isin(*STATEMENT_SUMS.values()), F.lit(False))
    sums = {name: total(F.col("type") == kind) for name, kind in STATEMENT_SUMS.items()} | {"other_usd": total(~known)}
    totals = transactions.where("status = 'Completed' and account_id is not null").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transaction_count"), *(value.alias(name) for name, value in sums.items()),
        F.count_if(F.col("amount_usd").isNull()).alias("unconverted_count"))
    return accounts.select("account_id", "customer_id", "account_type", "currency").join(totals, "account_id", "left").select(
        "account_id", "customer_id", "account_type", "currency", F.coalesce("transaction_count", F.lit(0).cast("long")).alias("transaction_count"),
        *(F.coalesce(name, F.lit(0).cast("decimal(38,10)")).alias(name) for name in sums),
        F.coalesce("unconverted_count", F.lit(0).cast("long")).alias("unconverted_count"))


def loan_cash_flow_forecast(loans: DataFrame, rates: DataFrame, months: int = 12) -> DataFrame:
    """(month_number, loan_type, loan_status, loans, interest_usd, principal_usd, balance_usd) of the loans still owing.

    Each month a loan's interest is added and its payment, or all it owes if that is less, comes in; what the payment
    leaves of the interest is owed on.  Loans without a balance, rate or payment take no part.
    """
    owing = convert_to_usd(loans, rates, "currency_code", {"payment_usd": "monthly_payment"}).where(
        "outstanding_balance_usd > 0 and interest_rate is not null and payment_usd > 0").select(
        F.col("type").alias("loan_type"), F.col("status").alias("loan_status"), F.col("outstanding_balance_usd").cast("double").alias("balance"),
        (F.col("interest_rate").cast("double") / 1200).alias("rate"), F.col("payment_usd").cast("double").alias("payment"))

    def month(flows: Column, number: Column) -> Column:
        """The flows with the next month's added, unless nothing is owed any more."""
        balance = F.coalesce(F.get(flows, F.size(flows) - 1)["balance_usd"], F.col("balance"))
        interest = balance * F.col("rate")
        last = balance + interest <= F.col("payment")
        received = F.least(F.col("payment"), interest)
        principal = F.when(last, balance).otherwise(F.col("payment") - received)
        flow = F.struct(number.alias("month_number"), F.when(last, interest).otherwise(received).alias("interest_usd"), principal.alias("principal_usd"),
                        F.when(last, 0.0).otherwise(balance + interest - F.col("payment")).alias("balance_usd"))
        return F.when(balance > 0, F.concat(flows, F.array(flow))).otherwise(flows)

    none = F.array().cast("array<struct<month_number:int,interest_usd:double,principal_usd:double,balance_usd:double>>")
    flows = F.aggregate(F.sequence(F.lit(1), F.lit(months)), none, month)
    return owing.select("loan_type", "loan_status", F.inline(flows)).groupBy("month_number", "loan_type", "loan_status").agg(
        F.count(F.lit(1)).alias("loans"), *(F.sum(c).alias(c) for c in ("interest_usd", "principal_usd", "balance_usd")))
