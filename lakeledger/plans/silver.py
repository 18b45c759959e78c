"""Silver: the typed star schema built from the staging tables and lookups.

Four dimensions (customers, credit profiles, digital engagement, dates) and
three facts (accounts, transactions, loans).  Every rule is a built-in Spark
expression from ``lakeledger.functions``; nothing leaves the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions import bands, dates, numbers, text
from lakeledger.functions.text import trim_spaces
from lakeledger.operators.lookup import convert_to_usd, normalize_labels
from lakeledger.schemas import CREDIT_SCHEMA, ENGAGEMENT_SCHEMA

# Lookup used by each normalised staging column, per staging table.
LABEL_COLUMNS = {
    "stg_customers": {"city": "city", "country": "country", "status": "customer_status",
                      "kyc_status": "kyc_status", "customer_segment": "customer_segment"},
    "stg_accounts": {"status": "account_status"},
    "stg_loans": {"type": "loan_type", "status": "loan_status"},
    "stg_transactions": {"type": "transaction_type", "status": "transaction_status"},
}

# Payload texts that count as an empty object.
EMPTY_OBJECT_TEXTS = ["", "null", "{}"]

SILVER_TABLES = ["dim_customer", "dim_credit_info", "dim_digital_engagement",
                 "fct_account", "fct_transactions", "fct_loans", "dim_date"]


def _pct(c):
    return numbers.parse_number(c, "signed", 0, 100, 7, 4)


def dim_customer(stg_customers: DataFrame, maps: DataFrame, as_of: dt.date) -> DataFrame:
    """One cleaned, typed row per staged customer; no row is dropped."""
    c = normalize_labels(stg_customers, maps, LABEL_COLUMNS["stg_customers"])
    typed = c.select(
        "customer_id",
        text.clean_name(F.col("first_name")).alias("first_name"),
        text.clean_name(F.col("last_name")).alias("last_name"),
        text.clean_email(F.col("email")).alias("email"),
        text.clean_phone(F.col("phone_number")).alias("phone_number"),
        dates.parse_date(F.col("date_of_birth")).alias("date_of_birth"),
        text.clean_text(F.col("gender")).alias("gender"),
        text.clean_text(F.col("nationality")).alias("nationality"),
        "city", "country",
        text.clean_text(F.col("address")).alias("address"),
        numbers.parse_number(F.col("lat"), "signed", -90, 90).alias("lat"),
        numbers.parse_number(F.col("lon"), "signed", -180, 180).alias("lon"),
        dates.parse_date(F.col("registration_date")).alias("registration_date"),
        "kyc_status",
        _pct(F.col("risk_score")).alias("risk_score"),
        "customer_segment",
        text.clean_text(F.col("relationship_manager")).alias("relationship_manager"),
        "status",
    )
    age = dates.whole_years(F.col("date_of_birth"), as_of)
    return typed.select(
        "customer_id", "first_name", "last_name", "email",
        text.is_valid_email(F.col("email")).alias("is_email_valid"),
        "phone_number", "date_of_birth",
        age.alias("age"),
        bands.age_bucket(age).alias("age_bucket"),
        "gender", "nationality", "city", "country", "address", "lat", "lon",
        "registration_date",
        dates.date_key(F.col("registration_date")).alias("registration_date_key"),
        dates.whole_years(F.col("registration_date"), as_of).alias("tenure"),
        "kyc_status", "risk_score",
        bands.risk_tier(F.col("risk_score")).alias("risk_tier"),
        "customer_segment", "relationship_manager", "status",
    )


def _non_empty_payload(c):
    return c.isNotNull() & ~trim_spaces(c).isin(EMPTY_OBJECT_TEXTS)


def dim_credit_info(stg_customers: DataFrame) -> DataFrame:
    """Typed credit profile of every customer whose credit object is not empty."""
    p = stg_customers.where(_non_empty_payload(F.col("credit_info"))).select(
        "customer_id", F.from_json("credit_info", CREDIT_SCHEMA).alias("ci"))
    score = numbers.parse_number(F.col("ci.credit_score"), "integer", 350, 850)
    util = _pct(F.col("ci.utilization_pct"))
    ints = ["num_credit_accounts", "oldest_account_age_months", "late_payments_12m", "inquiries_6m"]
    return p.select(
        "customer_id",
        score.alias("credit_score"),
        bands.credit_score_bucket(score).alias("credit_score_bucket"),
        util.alias("utilization_pct"),
        bands.utilization_bucket(util).alias("utilization_bucket"),
        numbers.parse_money(F.col("ci.total_limit")).alias("total_limit"),
        numbers.parse_money(F.col("ci.total_used")).alias("total_used"),
        *[numbers.parse_number(F.col(f"ci.{c}"), "integer").alias(c) for c in ints],
        numbers.parse_boolean(F.col("ci.bankruptcy_flag")).alias("bankruptcy_flag"),
    )


def dim_digital_engagement(stg_customers: DataFrame) -> DataFrame:
    """Typed digital-engagement profile of every customer whose engagement object is not empty."""
    p = stg_customers.where(_non_empty_payload(F.col("digital_engagement"))).select(
        "customer_id", F.from_json("digital_engagement", ENGAGEMENT_SCHEMA).alias("de"))
    login = dates.parse_date(F.col("de.last_login_date"))
    flag = numbers.parse_boolean
    return p.select(
        "customer_id",
        flag(F.col("de.mobile_app_registered")).alias("mobile_app_registered"),
        flag(F.col("de.web_banking_registered")).alias("web_banking_registered"),
        login.alias("last_login_date"),
        dates.date_key(login).alias("last_login_date_key"),
        numbers.parse_number(F.col("de.avg_monthly_logins"), "unsigned").alias("avg_monthly_logins"),
        flag(F.col("de.push_notifications")).alias("push_notifications"),
        flag(F.col("de.paperless_statements")).alias("paperless_statements"),
        F.col("de.preferred_channel").alias("preferred_channel"),
    )


def fct_account(stg_accounts: DataFrame, maps: DataFrame, rates: DataFrame) -> DataFrame:
    """Typed accounts with balance and credit limit in local currency and US dollars."""
    a = normalize_labels(stg_accounts, maps, LABEL_COLUMNS["stg_accounts"])
    typed = a.select(
        "customer_id", "account_id",
        text.clean_text(F.col("account_type")).alias("account_type"),
        "currency",
        numbers.parse_money(F.col("balance")).alias("balance"),
        numbers.parse_money(F.col("credit_limit")).alias("credit_limit"),
        _pct(F.col("interest_rate")).alias("interest_rate"),
        dates.parse_date(F.col("opened_date")).alias("opened_date"),
        "status", "branch_code",
    )
    usd = convert_to_usd(typed, rates, "currency", {"balance_usd": "balance", "credit_limit_usd": "credit_limit"})
    return usd.select(
        "customer_id", "account_id", "account_type", "currency", "balance", "balance_usd",
        "credit_limit", "credit_limit_usd", "interest_rate", "opened_date",
        dates.date_key(F.col("opened_date")).alias("opened_date_key"),
        "status", "branch_code",
    )


def fct_transactions(stg_transactions: DataFrame, maps: DataFrame, rates: DataFrame) -> DataFrame:
    """Typed transactions; US dollars at the transaction's own currency; channel kept raw."""
    t = normalize_labels(stg_transactions, maps, LABEL_COLUMNS["stg_transactions"])
    typed = t.select(
        "customer_id", "transaction_id", "account_id",
        dates.parse_date(F.col("date")).alias("date"),
        numbers.parse_money(F.col("amount")).alias("amount"),
        "currency", "type",
        text.clean_text(F.col("category")).alias("category"),
        text.clean_text(F.col("merchant")).alias("merchant"),
        "channel", "status",
        text.clean_text(F.col("description")).alias("description"),
    )
    usd = convert_to_usd(typed, rates, "currency", {"amount_usd": "amount"})
    return usd.select(
        "customer_id", "transaction_id", "account_id", "date",
        dates.date_key(F.col("date")).alias("transaction_date_key"),
        "amount", "amount_usd", "currency", "type", "category", "merchant", "channel",
        "status", "description",
    )


def fct_loans(stg_loans: DataFrame, customers: DataFrame, maps: DataFrame, rates: DataFrame,
              country_currency: DataFrame) -> DataFrame:
    """Typed loans of known customers, in US dollars by the customer's country currency."""
    known = customers.select("customer_id", "country")
    l = normalize_labels(stg_loans.join(known.hint("merge"), "customer_id", "inner"), maps, LABEL_COLUMNS["stg_loans"])
    cc = country_currency.select(F.col("country").alias("_cc_country"), "currency_code")
    l = l.join(cc, F.col("country") == F.col("_cc_country"), "left").drop("_cc_country")
    typed = l.select(
        "customer_id", "loan_id", "type", "country", "currency_code",
        numbers.parse_money(F.col("principal")).alias("principal"),
        numbers.parse_money(F.col("outstanding_balance")).alias("outstanding_balance"),
        _pct(F.col("interest_rate")).alias("interest_rate"),
        numbers.parse_number(F.col("term_months"), "integer").alias("term_months"),
        numbers.parse_money(F.col("monthly_payment")).alias("monthly_payment"),
        dates.parse_date(F.col("start_date")).alias("start_date"),
        dates.parse_date(F.col("end_date")).alias("end_date"),
        "status",
        numbers.parse_number(F.col("days_past_due"), "integer").alias("days_past_due"),
        text.clean_text(F.col("collateral_type")).alias("collateral_type"),
    )
    usd = convert_to_usd(typed, rates, "currency_code",
                         {"principal_usd": "principal", "outstanding_balance_usd": "outstanding_balance"})
    return usd.select(
        "customer_id", "loan_id", "type", "country", "currency_code", "principal", "principal_usd",
        "outstanding_balance", "outstanding_balance_usd", "interest_rate", "term_months",
        "monthly_payment", "start_date", dates.date_key(F.col("start_date")).alias("start_date_key"),
        "end_date", dates.date_key(F.col("end_date")).alias("end_date_key"),
        "status", "days_past_due", "collateral_type",
    )


def dim_date(dim_customer_df: DataFrame, engagement: DataFrame, accounts: DataFrame,
             transactions: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per date observed in the silver tables (birth dates excluded), with calendar attributes.

    Each source is reduced to its distinct dates before the union, so the
    final distinct sees at most one row per date and source.
    """
    sources = [
        dim_customer_df.select(F.col("registration_date").alias("d")),
        engagement.select(F.col("last_login_date").alias("d")),
        accounts.select(F.col("opened_date").alias("d")),
        transactions.select(F.col("date").alias("d")),
        loans.select(F.col("start_date").alias("d")),
        loans.select(F.col("end_date").alias("d")),
    ]
    observed = None
    for s in sources:
        s = s.where(F.col("d").isNotNull()).distinct()
        observed = s if observed is None else observed.unionByName(s)
    d = F.col("d")
    wd = dates.iso_weekday(d)
    return observed.distinct().select(
        dates.date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year_number"),
        F.month(d).alias("month_number"),
        F.dayofmonth(d).alias("day_of_month"),
        F.quarter(d).alias("quarter_number"),
        dates.day_name(d).alias("day_name"),
        wd.alias("day_of_week"),
        (wd >= 6).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )
