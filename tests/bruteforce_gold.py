"""Plain-Python versions of the gold marts, built from the plain-Python silver tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

CENT = Decimal("0.01")


def cents(x):
    return None if x is None else x.quantize(CENT, ROUND_HALF_UP)


def dpd_bucket(d):
    if d == 0:
        return "current"
    if d is not None and 1 <= d <= 30:
        return "1-30 days"
    if d is not None and 31 <= d <= 60:
        return "31-60 days"
    if d is not None and 61 <= d <= 90:
        return "61-90 days"
    return "90+ days"


def gold(s):
    cust = {c["customer_id"]: c for c in s["dim_customer"] if c["customer_id"] is not None}
    out = {}
    out["fct_customer_profile"] = [dict(
        customer_id=c["customer_id"], first_name=c["first_name"], last_name=c["last_name"], country=c["country"],
        city=c["city"], customer_segment=c["customer_segment"], status=c["status"], kyc_status=c["kyc_status"],
        gender=c["gender"], registration_date=c["registration_date"],
        registration_month=None if c["registration_date"] is None else c["registration_date"].replace(day=1),
        age=c["age"], age_bucket=c["age_bucket"], risk_score=c["risk_score"], risk_tier=c["risk_tier"])
        for c in s["dim_customer"]]
    accounts_of, loans_of = defaultdict(int), defaultdict(int)
    delinquent = defaultdict(bool)
    for a in s["fct_account"]:
        accounts_of[a["customer_id"]] += 1
    for ln in s["fct_loans"]:
        loans_of[ln["customer_id"]] += 1
        delinquent[ln["customer_id"]] |= ln["status"] in ("Delinquent", "Default")
    out["fct_product_summary"] = [dict(
        account_id=a["account_id"], customer_id=a["customer_id"], country=cust[a["customer_id"]]["country"],
        customer_segment=cust[a["customer_id"]]["customer_segment"], account_type=a["account_type"],
        currency=a["currency"], balance=a["balance"], balance_usd=a["balance_usd"], credit_limit=a["credit_limit"],
        credit_limit_usd=a["credit_limit_usd"], interest_rate=a["interest_rate"], account_status=a["status"],
        opened_date=a["opened_date"], account_count=accounts_of[a["customer_id"]],
        loan_count=loans_of[a["customer_id"]],
        total_product_count=accounts_of[a["customer_id"]] + loans_of[a["customer_id"]])
        for a in s["fct_account"] if a["customer_id"] in cust]
    acct_ccy = {a["account_id"]: a["currency"] for a in s["fct_account"]}
    patterns = []
    for t in s["fct_transactions"]:
        if t["customer_id"] not in cust or t["account_id"] not in acct_ccy:
            continue
        d = t["date"]
        patterns.append(dict(
            transaction_id=t["transaction_id"], customer_id=t["customer_id"], account_id=t["account_id"],
            customer_country=cust[t["customer_id"]]["country"], customer_segment=cust[t["customer_id"]]["customer_segment"],
            transaction_date=d, day_of_week=None if d is None else d.strftime("%A").ljust(9),
            day_of_week_num=None if d is None else d.isoweekday() % 7, amount=t["amount_usd"],
            currency=acct_ccy[t["account_id"]], amount_usd=t["amount_usd"], type=t["type"], category=t["category"],
            channel=t["channel"], status=t["status"], merchant=t["merchant"],
            is_failed=None if t["status"] is None else t["status"] == "Failed",
            is_transfer=None if t["type"] is None else t["type"] == "transfer"))
    out["fct_transaction_patterns"] = patterns
    sums, counts = defaultdict(Decimal), defaultdict(int)
    for ln in s["fct_loans"]:
        if ln["outstanding_balance_usd"] is not None and ln["interest_rate"] is not None:
            sums[(ln["customer_id"], "loan")] += ln["outstanding_balance_usd"] * ln["interest_rate"] / 1200
            counts[(ln["customer_id"], "loan")] += 1
    for a in s["fct_account"]:
        if a["account_type"] == "credit_card" and a["balance_usd"] is not None and a["interest_rate"] is not None:
            sums[(a["customer_id"], "credit_card")] += a["balance_usd"] * a["interest_rate"] / 1200
            counts[(a["customer_id"], "credit_card")] += 1
    for t in s["fct_transactions"]:
        if t["type"] == "fee" and t["status"] == "Completed" and t["amount_usd"] is not None:
            sums[(t["customer_id"], "fee")] += t["amount_usd"]
            counts[(t["customer_id"], "fee")] += 1
    out["fct_revenue"] = [dict(
        customer_id=k[0], customer_segment=cust[k[0]]["customer_segment"], country=cust[k[0]]["country"],
        channel=k[1], total_revenue_usd=cents(v), transaction_count=counts[k])
        for k, v in sums.items() if k[0] in cust]
    out["fct_loan_portfolio"] = [dict(
        loan_id=ln["loan_id"], customer_id=ln["customer_id"], customer_segment=cust[ln["customer_id"]]["customer_segment"],
        loan_type=ln["type"], principal=ln["principal_usd"], outstanding_balance_usd=ln["outstanding_balance_usd"],
        interest_rate=ln["interest_rate"], monthly_payment=ln["monthly_payment"], term_months=ln["term_months"],
        loan_status=ln["status"], days_past_due=ln["days_past_due"], collateral_type=ln["collateral_type"],
        start_date=ln["start_date"], end_date=ln["end_date"],
        monthly_interest_income=None if ln["outstanding_balance_usd"] is None or ln["interest_rate"] is None
        else cents(ln["outstanding_balance_usd"] * ln["interest_rate"] / 1200),
        is_delinquent=ln["status"] in ("Delinquent", "Default"), dpd_bucket=dpd_bucket(ln["days_past_due"]))
        for ln in s["fct_loans"] if ln["customer_id"] in cust]
    out["fct_credit_risk"] = [dict(
        customer_id=c["customer_id"], country=cust[c["customer_id"]]["country"],
        customer_segment=cust[c["customer_id"]]["customer_segment"], risk_score=cust[c["customer_id"]]["risk_score"],
        risk_tier=cust[c["customer_id"]]["risk_tier"],
        **{k: c[k] for k in ["credit_score", "credit_score_bucket", "utilization_pct", "utilization_bucket",
                             "total_limit", "total_used", "num_credit_accounts", "oldest_account_age_months",
                             "late_payments_12m", "inquiries_6m", "bankruptcy_flag"]},
        has_delinquent_loan=delinquent[c["customer_id"]])
        for c in s["dim_credit_info"] if c["customer_id"] in cust]
    out["fct_digital_engagement"] = [dict(
        customer_id=e["customer_id"], customer_segment=cust[e["customer_id"]]["customer_segment"],
        age_bucket=cust[e["customer_id"]]["age_bucket"], mobile_app_registered=e["mobile_app_registered"],
        web_banking_registered=e["web_banking_registered"], preferred_channel=e["preferred_channel"],
        avg_monthly_logins=e["avg_monthly_logins"], push_notifications=e["push_notifications"],
        paperless_statements=e["paperless_statements"], last_login_date=e["last_login_date"],
        is_mobile_user=e["mobile_app_registered"],
        channel_preference="digital" if e["preferred_channel"] in ("mobile", "web") else "branch/other")
        for e in s["dim_digital_engagement"] if e["customer_id"] in cust]
    return out
