"""The declared and hand-written checks of the silver and gold layers.

Declared checks follow from what each column must hold: unique or known values, no NULL, keys that exist in
another table.  Hand-written checks are business rules.  A report has one row per check with its failure count;
the rows behind the counts can be listed too.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.bands import DPD_BUCKETS
from lakeledger.operators import quality as Q
from lakeledger.schemas import TABLE_KEYS

# Fixed vocabularies.  Those of normalised labels come from the lookups (see vocabularies()).
AGE_BUCKETS = ["Under 18", "18-25", "26-35", "36-45", "46-55", "56-65", "66-75", "76+", "Unknown"]
RISK_TIERS = ["Low", "Medium", "High", "Critical", "Unknown"]
CREDIT_SCORE_BUCKETS = ["Poor", "Fair", "Good", "Very Good", "Excellent", "Unknown"]
UTILIZATION_BUCKETS = ["Low", "Moderate", "High", "Very High", "Unknown"]
GENDERS = ["M", "F", "Other"]
ACCOUNT_TYPES = ["savings", "checking", "investment", "credit_card"]
TRANSACTION_CHANNELS = ["mobile", "web", "atm", "branch", "pos"]
CHANNEL_PREFERENCES = ["digital", "branch/other"]
REVENUE_CHANNELS = ["loan", "credit_card", "fee"]
BOOLEANS = [True, False]

# Lookups whose normalised values are vocabularies.
LABEL_LOOKUPS = ["country", "kyc_status", "customer_segment", "customer_status", "account_status", "loan_type",
                 "loan_status", "transaction_type", "transaction_status"]

# Tables and columns that foreign keys point at.
CUSTOMER = ("dim_customer", "customer_id")
ACCOUNT = ("fct_account", "account_id")
DATE = ("dim_date", "date_key")


@dataclass(frozen=True)
class DeclaredChecks:
    """What the columns of one table must hold; ``accepted`` gives a list of values or the name of a vocabulary."""

    unique: list[str] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    accepted: dict[str, list | str] = field(default_factory=dict)
    parents: dict[str, tuple[str, str]] = field(default_factory=dict)

    def row_checks(self, vocab: dict[str, list[str]]) -> list[Q.RowCheck]:
        known = {c: vocab.get(v, []) if isinstance(v, str) else v for c, v in self.accepted.items()}
        return [Q.not_null(c) for c in self.not_null] + [Q.accepted_values(c, v) for c, v in known.items()]


SILVER_DECLARED = {
    "dim_customer": DeclaredChecks(
        unique=["customer_id"],
        not_null=["customer_id", "first_name", "last_name", "email", "date_of_birth", "age", "age_bucket",
                  "nationality", "country", "registration_date", "registration_date_key", "tenure", "kyc_status",
                  "risk_score", "risk_tier", "customer_segment", "status"],
        accepted={"age_bucket": AGE_BUCKETS, "gender": GENDERS, "nationality": "nationality", "country": "country",
                  "kyc_status": "kyc_status", "risk_tier": RISK_TIERS, "customer_segment": "customer_segment",
                  "status": "customer_status"},
        parents={"registration_date_key": DATE},
    ),
    "dim_credit_info": DeclaredChecks(
        unique=["customer_id"],
        not_null=["customer_id", "total_limit", "total_used", "num_credit_accounts", "oldest_account_age_months",
                  "late_payments_12m", "inquiries_6m", "bankruptcy_flag"],
        accepted={"credit_score_bucket": CREDIT_SCORE_BUCKETS, "utilization_bucket": UTILIZATION_BUCKETS,
                  "bankruptcy_flag": BOOLEANS},
        parents={"customer_id": CUSTOMER},
    ),
    "dim_digital_engagement": DeclaredChecks(
        unique=["customer_id"],
        not_null=["customer_id", "mobile_app_registered", "web_banking_registered", "last_login_date",
                  "last_login_date_key", "push_notifications", "paperless_statements", "preferred_channel"],
        accepted={"mobile_app_registered": BOOLEANS, "web_banking_registered": BOOLEANS,
                  "push_notifications": BOOLEANS, "paperless_statements": BOOLEANS},
        parents={"customer_id": CUSTOMER, "last_login_date_key": DATE},
    ),
    "fct_account": DeclaredChecks(
        unique=["account_id"],
        not_null=["customer_id", "account_id", "account_type", "currency", "balance", "opened_date",
                  "opened_date_key", "status", "branch_code"],
        accepted={"account_type": ACCOUNT_TYPES, "status": "account_status"},
        parents={"customer_id": CUSTOMER, "opened_date_key": DATE},
    ),
    "fct_transactions": DeclaredChecks(
        unique=["transaction_id"],
        not_null=["customer_id", "transaction_id", "account_id", "date", "transaction_date_key", "amount",
                  "amount_usd", "currency", "type", "channel", "status"],
        accepted={"type": "transaction_type", "channel": TRANSACTION_CHANNELS, "status": "transaction_status"},
        parents={"customer_id": CUSTOMER, "account_id": ACCOUNT, "transaction_date_key": DATE},
    ),
    "fct_loans": DeclaredChecks(
        unique=["loan_id"],
        not_null=["customer_id", "loan_id", "type", "principal", "outstanding_balance", "interest_rate",
                  "term_months", "monthly_payment", "start_date", "start_date_key", "end_date", "end_date_key",
                  "status", "days_past_due"],
        accepted={"type": "loan_type", "status": "loan_status"},
        parents={"customer_id": CUSTOMER, "start_date_key": DATE, "end_date_key": DATE},
    ),
    "dim_date": DeclaredChecks(
        unique=["date_key", "full_date"],
        not_null=["date_key", "full_date"],
    ),
}

GOLD_DECLARED = {
    "fct_customer_profile": DeclaredChecks(
        unique=["customer_id"],
        not_null=["customer_id", "country", "customer_segment", "status", "kyc_status", "age", "age_bucket",
                  "risk_score", "risk_tier"],
        accepted={"country": "country", "customer_segment": "customer_segment", "status": "customer_status",
                  "kyc_status": "kyc_status", "age_bucket": AGE_BUCKETS, "risk_tier": RISK_TIERS},
    ),
    "fct_product_summary": DeclaredChecks(
        unique=["account_id"],
        not_null=["account_id", "customer_id", "country", "customer_segment", "account_type", "account_status",
                  "account_count", "loan_count", "total_product_count"],
        accepted={"customer_segment": "customer_segment", "account_type": ACCOUNT_TYPES,
                  "account_status": "account_status"},
        parents={"customer_id": CUSTOMER},
    ),
    "fct_transaction_patterns": DeclaredChecks(
        unique=["transaction_id"],
        not_null=["transaction_id", "customer_id", "account_id", "customer_segment", "transaction_date",
                  "day_of_week_num", "amount_usd", "type", "channel", "status", "is_failed", "is_transfer"],
        accepted={"type": "transaction_type", "channel": TRANSACTION_CHANNELS, "status": "transaction_status",
                  "is_failed": BOOLEANS, "is_transfer": BOOLEANS},
        parents={"customer_id": CUSTOMER, "account_id": ACCOUNT},
    ),
    "fct_revenue": DeclaredChecks(
        not_null=["customer_id", "channel", "total_revenue_usd", "transaction_count"],
        accepted={"channel": REVENUE_CHANNELS},
        parents={"customer_id": CUSTOMER},
    ),
    "fct_loan_portfolio": DeclaredChecks(
        unique=["loan_id"],
        not_null=["loan_id", "customer_id", "loan_type", "loan_status", "days_past_due", "monthly_interest_income",
                  "is_delinquent", "dpd_bucket"],
        accepted={"loan_type": "loan_type", "loan_status": "loan_status", "is_delinquent": BOOLEANS,
                  "dpd_bucket": DPD_BUCKETS},
        parents={"customer_id": CUSTOMER},
    ),
    "fct_credit_risk": DeclaredChecks(
        unique=["customer_id"],
        not_null=["customer_id", "country", "customer_segment", "risk_tier", "bankruptcy_flag",
                  "has_delinquent_loan"],
        accepted={"customer_segment": "customer_segment", "risk_tier": RISK_TIERS,
                  "credit_score_bucket": CREDIT_SCORE_BUCKETS, "utilization_bucket": UTILIZATION_BUCKETS, "bankruptcy_flag": BOOLEANS,
                  "has_delinquent_loan": BOOLEANS},
        parents={"customer_id": CUSTOMER},
    ),
    "fct_digital_engagement": DeclaredChecks(
        unique=["customer_id"],
        not_null=["customer_id", "customer_segment", "age_bucket", "mobile_app_registered", "web_banking_registered",
                  "preferred_channel", "is_mobile_user", "channel_preference"],
        accepted={"customer_segment": "customer_segment", "mobile_app_registered": BOOLEANS,
                  "web_banking_registered": BOOLEANS, "is_mobile_user": BOOLEANS, "channel_preference": CHANNEL_PREFERENCES},
        parents={"customer_id": CUSTOMER},
    ),
}

# Business rules on single rows; NULL values pass.
SILVER_RULES = {
    "dim_customer": [
        Q.in_range("age_range", "age", 0, 120),
        Q.in_range("latitude_range", "lat", -90, 90),
        Q.in_range("longitude_range", "lon", -180, 180),
        Q.in_range("risk_score_range", "risk_score", 0, 100),
        Q.RowCheck("tenure_non_negative", "tenure", "tenure < 0"),
    ],
    "dim_credit_info": [
        Q.in_range("credit_score_range", "credit_score", 350, 850),
        Q.in_range("utilization_pct_range", "utilization_pct", 0, 100),
        Q.RowCheck("credit_used_vs_limit", "total_used", "total_used > total_limit", ("total_used", "total_limit")),
    ],
    "fct_account": [Q.RowCheck("balance_non_negative", "balance", "balance < 0")],
    "fct_transactions": [Q.RowCheck("amount_positive", "amount", "amount <= 0")],
    "fct_loans": [
        Q.RowCheck("principal_positive", "principal", "principal <= 0"),
        Q.in_range("interest_rate_range", "interest_rate", 0, 100),
        Q.RowCheck("dates_consistency", "start_date", "start_date > end_date", ("start_date", "end_date")),
    ],
}

DPD_BUCKET_FAILS = (
    "(days_past_due = 0 AND dpd_bucket != 'current')"
    " OR (days_past_due BETWEEN 1 AND 30 AND dpd_bucket != '1-30 days')"
    " OR (days_past_due BETWEEN 31 AND 60 AND dpd_bucket != '31-60 days')"
    " OR (days_past_due BETWEEN 61 AND 90 AND dpd_bucket != '61-90 days')"
    " OR (days_past_due > 90 AND dpd_bucket != '90+ days')"
)
DELINQUENCY_FAILS = "is_delinquent != (loan_status IN ('Delinquent', 'Default'))"

GOLD_RULES = {
    "fct_credit_risk": [Q.in_range("credit_score_range", "credit_score", 350, 850)],
    "fct_transaction_patterns": [Q.in_range("day_of_week_range", "day_of_week_num", 0, 6)],
    "fct_loan_portfolio": [
        Q.RowCheck("dpd_bucket_consistency", "dpd_bucket", DPD_BUCKET_FAILS, ("days_past_due", "dpd_bucket")),
        Q.RowCheck("loan_delinquency_consistency", "is_delinquent", DELINQUENCY_FAILS, ("is_delinquent", "loan_status")),
    ],
    "fct_product_summary": [Q.RowCheck("product_count_positive", "total_product_count", "total_product_count < 1")],
    "fct_revenue": [Q.RowCheck("revenue_non_negative", "total_revenue_usd", "total_revenue_usd < 0")],
}
REVENUE_GRAIN = ("revenue_grain_unique", ["customer_id", "channel"])


def vocabularies(maps: DataFrame) -> dict[str, list[str]]:
    """Normalised values of the lookups that checks use, plus the two-letter country codes as nationalities."""
    values = maps.where(F.col("lookup_name").isin(LABEL_LOOKUPS)).select("lookup_name", "normalized_value")
    codes = maps.where((F.col("lookup_name") == "country") & F.col("raw_key").rlike("^[a-z]{2}$")).select(
        F.lit("nationality"), F.upper("raw_key"))
    vocab: dict[str, list[str]] = {}
    for name, value in values.unionAll(codes).distinct().collect():
        vocab.setdefault(name, []).append(value)
    return {name: sorted(listed) for name, listed in vocab.items()}


def _children(spec: dict[str, DeclaredChecks], tables: dict[str, DataFrame]) -> dict[tuple[str, str], list]:
    """The declared foreign keys by the column that they point at."""
    by_parent: dict[tuple[str, str], list] = {}
    for table, declared in spec.items():
        for column, parent in declared.parents.items():
            by_parent.setdefault(parent, []).append((table, tables[table], column))
    return by_parent


def declared_checks(spec: dict[str, DeclaredChecks], tables: dict[str, DataFrame], silver: dict[str, DataFrame],
                    vocab: dict[str, list[str]]) -> DataFrame:
    parts = []
    for table, declared in spec.items():
        parts.append(Q.row_checks(table, tables[table], declared.row_checks(vocab)))
        parts += [Q.unique(table, tables[table], column) for column in declared.unique]
    for (parent, parent_column), children in _children(spec, tables).items():
        parts.append(Q.relationships(silver[parent], parent_column, children))
    return Q.union_reports(parts)


def silver_rules(silver: dict[str, DataFrame]) -> DataFrame:
    """The 13 hand-written silver rules."""
    return Q.union_reports([Q.row_checks(t, silver[t], checks) for t, checks in SILVER_RULES.items()])


def gold_rules(gold: dict[str, DataFrame]) -> DataFrame:
    """The 7 hand-written gold rules; in the grain check NULLs count as equal."""
    return Q.union_reports([Q.row_checks(t, gold[t], checks) for t, checks in GOLD_RULES.items()]
                           + [Q.grain("fct_revenue", gold["fct_revenue"], *REVENUE_GRAIN)])


def rule_summary(report: DataFrame) -> DataFrame:
    """(table_name, check_name, failures, passed) from a check report."""
    return report.select("table_name", "check_name", "failures", (F.col("failures") == 0).alias("passed"))


def quality_report(layer: str, declared: DataFrame, rules: DataFrame) -> DataFrame:
    """Declared and hand-written checks of one layer, one row per check."""
    tagged = declared.unionByName(rules)
    return tagged.select(F.lit(layer).alias("layer"), *Q.REPORT_COLUMNS,
                         (F.col("failures") == 0).alias("passed"))


def orphan_report(silver: dict[str, DataFrame]) -> DataFrame:
    """One row per declared silver foreign key: orphan rows and distinct orphan values."""
    parts = [Q.orphans(silver[parent], parent_column, children).select(
        F.col("table_name").alias("child_table"), F.col("column_name").alias("child_column"),
        F.lit(parent).alias("parent_table"), F.lit(parent_column).alias("parent_column"), "orphans", "distinct_orphans")
        for (parent, parent_column), children in _children(SILVER_DECLARED, silver).items()]
    return reduce(DataFrame.unionByName, parts)


def failing_rule_rows(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """The rows behind the failures of the hand-written rules and of the silver foreign keys."""
    parts = [Q.failing_rows(table, tables[table], TABLE_KEYS[table], checks)
             for rules, tables in ((SILVER_RULES, silver), (GOLD_RULES, gold)) for table, checks in rules.items()]
    parts.append(Q.repeated_keys("fct_revenue", gold["fct_revenue"], *REVENUE_GRAIN))
    return reduce(DataFrame.unionByName, parts + _orphan_rows(SILVER_DECLARED, silver, silver))


def failing_declared_rows(silver: dict[str, DataFrame], gold: dict[str, DataFrame],
                          vocab: dict[str, list[str]]) -> DataFrame:
    """The rows behind the failures of all other declared checks."""
    parts = _orphan_rows(GOLD_DECLARED, gold, silver)
    for spec, tables in ((SILVER_DECLARED, silver), (GOLD_DECLARED, gold)):
        for table, declared in spec.items():
            df = tables[table]
            parts.append(Q.failing_rows(table, df, TABLE_KEYS[table], declared.row_checks(vocab)))
            parts += [Q.repeated_keys(table, df.where(F.col(c).isNotNull()), "unique", [c]) for c in declared.unique]
    return reduce(DataFrame.unionByName, parts)


def _orphan_rows(spec: dict[str, DeclaredChecks], tables: dict[str, DataFrame],
                 silver: dict[str, DataFrame]) -> list[DataFrame]:
    return [Q.orphan_rows(silver[parent], parent_column, children, TABLE_KEYS)
            for (parent, parent_column), children in _children(spec, tables).items()]
