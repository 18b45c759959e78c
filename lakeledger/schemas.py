"""Field lists of a customer export record and of the staging tables.

Every leaf is read as text so that malformed values survive parsing and are
judged later by the cleansing rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Top-level scalar fields of a customer record, in staging column order.
CUSTOMER_FIELDS = [
    "customer_id", "first_name", "last_name", "email", "phone_number", "address", "city",
    "country", "lat", "lon", "gender", "date_of_birth", "nationality", "registration_date",
    "status", "kyc_status", "risk_score", "customer_segment", "relationship_manager",
]

# Fields of the credit_info object.
CREDIT_FIELDS = [
    "credit_score", "utilization_pct", "total_limit", "total_used", "num_credit_accounts",
    "oldest_account_age_months", "late_payments_12m", "inquiries_6m", "bankruptcy_flag",
]

# Fields of the digital_engagement object.
ENGAGEMENT_FIELDS = [
    "mobile_app_registered", "web_banking_registered", "last_login_date", "avg_monthly_logins",
    "preferred_channel", "push_notifications", "paperless_statements",
]

# Fields of one element of the accounts array.
ACCOUNT_FIELDS = [
    "account_id", "account_type", "currency", "balance", "credit_limit", "interest_rate",
    "opened_date", "status", "branch_code",
]

# Fields of one element of the loans array.
LOAN_FIELDS = [
    "loan_id", "type", "principal", "outstanding_balance", "interest_rate", "term_months",
    "monthly_payment", "start_date", "end_date", "status", "days_past_due", "collateral_type",
]

# Fields of one element of the transactions array.
TRANSACTION_FIELDS = [
    "transaction_id", "account_id", "date", "amount", "currency", "type", "category",
    "merchant", "channel", "status", "description",
]


def text_struct(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


CREDIT_SCHEMA = text_struct(CREDIT_FIELDS)
ENGAGEMENT_SCHEMA = text_struct(ENGAGEMENT_FIELDS)
ACCOUNT_SCHEMA = text_struct(ACCOUNT_FIELDS)
LOAN_SCHEMA = text_struct(LOAN_FIELDS)
TRANSACTION_SCHEMA = text_struct(TRANSACTION_FIELDS)

RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in CUSTOMER_FIELDS]
    + [
        T.StructField("credit_info", CREDIT_SCHEMA),
        T.StructField("digital_engagement", ENGAGEMENT_SCHEMA),
        T.StructField("accounts", T.ArrayType(ACCOUNT_SCHEMA)),
        T.StructField("loans", T.ArrayType(LOAN_SCHEMA)),
        T.StructField("transactions", T.ArrayType(TRANSACTION_SCHEMA)),
    ]
)

# Staging tables: name -> ordered columns.  Children carry the owning record's
# customer_id first.
STAGING_COLUMNS = {
    "stg_customers": CUSTOMER_FIELDS + ["credit_info", "digital_engagement"],
    "stg_accounts": ["customer_id"] + ACCOUNT_FIELDS,
    "stg_loans": ["customer_id"] + LOAN_FIELDS,
    "stg_transactions": ["customer_id"] + TRANSACTION_FIELDS,
}

# Business key of each staging table.
STAGING_KEYS = {
    "stg_customers": "customer_id",
    "stg_accounts": "account_id",
    "stg_loans": "loan_id",
    "stg_transactions": "transaction_id",
}

# Nested array holding each child entity in a record.
CHILD_ARRAYS = {
    "stg_accounts": "accounts",
    "stg_loans": "loans",
    "stg_transactions": "transactions",
}

# Key columns of each silver table and gold mart.
TABLE_KEYS = {
    "dim_customer": ["customer_id"],
    "dim_credit_info": ["customer_id"],
    "dim_digital_engagement": ["customer_id"],
    "fct_account": ["account_id"],
    "fct_transactions": ["transaction_id"],
    "fct_loans": ["loan_id"],
    "dim_date": ["date_key"],
    "fct_customer_profile": ["customer_id"],
    "fct_product_summary": ["account_id"],
    "fct_transaction_patterns": ["transaction_id"],
    "fct_revenue": ["customer_id", "channel"],
    "fct_loan_portfolio": ["loan_id"],
    "fct_credit_risk": ["customer_id"],
    "fct_digital_engagement": ["customer_id"],
}
