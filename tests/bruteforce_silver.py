"""Plain-Python versions of the silver rules, applied to the plain-Python staging tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

SENTINELS = {"", "N/A", "NA", "null", "nan"}
WS = " \t\n\x0b\f\r"
EMAIL = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+[.][a-zA-Z]{2,}")
GRAMMAR = {"unsigned": re.compile(r"[0-9]+(\.[0-9]+)?"), "signed": re.compile(r"[+-]?[0-9]+(\.[0-9]+)?"),
           "integer": re.compile(r"[+-]?[0-9]+")}
MONEY = re.compile(r"-?[0-9]+(\.[0-9]+)?([Ee][+-]?[0-9]+)?")


def text(s):
    if s is None:
        return None
    t = s.strip(" ")
    return None if t in SENTINELS else t


def _word(c):
    import unicodedata
    return c.isalpha() or unicodedata.category(c) == "Nd"


def name(s):
    t = text(s)
    if t is None:
        return None
    t = re.sub(f"[{WS}]+", " ", t)
    out, run = [], ""
    for ch in t + "\0":
        if ch != "\0" and _word(ch):
            run += ch
            continue
        if run:
            out.append(run[0].upper() + run[1:].lower())
            run = ""
        if ch != "\0":
            out.append(ch)
    return "".join(out)


def email(s):
    if s is None or s.strip(" ") in SENTINELS:
        return None
    e = re.sub(f"[{WS}]+", "", s.strip(" ").lower()).replace("#", "")
    return re.sub("@+", "@", e).strip(".")


def email_valid(e):
    if e is None or any(c in WS for c in e) or e[:1] in (".", "@") or e[-1:] in (".", "@"):
        return False
    return e.count("@") == 1 and EMAIL.fullmatch(e) is not None


def phone(s):
    if s is None or s.strip(" ") in SENTINELS:
        return None
    p = re.sub(f"[{WS}\\-()]", "", s.strip(" "))
    return p if re.fullmatch(r"\+[0-9]{10,15}", p) else None


def number(s, grammar="signed", lo=None, hi=None, precision=18, scale=8):
    if s is None:
        return None
    t = s.strip(" ")
    if not GRAMMAR[grammar].fullmatch(t):
        return None
    if grammar == "integer":
        v = int(t)
        if not -2**31 <= v < 2**31:
            return None
        exact = Decimal(v)
    else:
        exact = Decimal(t)
    if (lo is not None and exact < lo) or (hi is not None and exact > hi):
        return None
    if grammar == "integer":
        return v
    q = exact.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** (precision - scale) else None


def money(s):
    if s is None:
        return None
    m = re.sub(f"\\$|([{WS}]*USD[{WS}]*)", "", s.strip(" ")).replace(",", ".")
    if not MONEY.fullmatch(m):
        return None
    try:
        q = Decimal(m).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) < Decimal(10) ** 14 else None


def boolean(s):
    if s is None:
        return None
    b = s.strip(" ").lower()
    return True if b in {"true", "1", "si", "y", "yes"} else False if b in {"false", "0", "no", "n"} else None


def date(s):
    if s is None:
        return None
    shapes = [(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", (0, 5, 8)), (r"[0-9]{8}", (0, 4, 6)),
              (r"[0-9]{2}-[0-9]{2}-[0-9]{4}", (6, 0, 3)), (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", (6, 3, 0))]
    for shape, (y, m, d) in shapes:
        if re.fullmatch(shape, s):
            try:
                if shape == r"[0-9]{8}":
                    return dt.date(int(s[0:4]), int(s[4:6]), int(s[6:8]))
                return dt.date(int(s[y:y + 4]), int(s[m:m + 2]), int(s[d:d + 2]))
            except ValueError:
                return None
    return None


def whole_years(d, as_of):
    if d is None:
        return None
    if d > as_of:
        return -whole_years(as_of, d)
    years = as_of.year - d.year
    return years - 1 if (as_of.month, as_of.day) < (d.month, d.day) else years


def date_key(d):
    return None if d is None else d.year * 10000 + d.month * 100 + d.day


def band(value, limits, top):
    if value is None:
        return "Unknown"
    for op, bound, label in limits:
        if (value < bound) if op == "<" else (value <= bound):
            return label
    return top


def age_bucket(a):
    return band(a, [("<", 18, "Under 18"), ("<=", 25, "18-25"), ("<=", 35, "26-35"), ("<=", 45, "36-45"),
                    ("<=", 55, "46-55"), ("<=", 65, "56-65"), ("<=", 75, "66-75")], "76+")


def risk_tier(v):
    return band(v, [("<=", 25, "Low"), ("<=", 50, "Medium"), ("<=", 75, "High")], "Critical")


def credit_bucket(v):
    return band(v, [("<", 580, "Poor"), ("<", 670, "Fair"), ("<", 740, "Good"), ("<", 800, "Very Good")], "Excellent")


def utilization_bucket(v):
    return band(v, [("<=", 30, "Low"), ("<=", 50, "Moderate"), ("<=", 75, "High")], "Very High")


class Lookups:
    def __init__(self, label_rows, rates, country_currency):
        self.maps = {}
        for r in sorted(label_rows, key=lambda r: r["seq"]):
            self.maps.setdefault(r["lookup_name"], {}).setdefault(r["raw_value"].lower(), r["normalized_value"])
        self.rates = {r["currency_code"]: r["usd_per_unit"] for r in rates}
        self.currency = {r["country"]: r["currency_code"] for r in country_currency}

    def label(self, s, lookup):
        if s is None:
            return None
        t = s.strip(" ")
        return self.maps.get(lookup, {}).get(t.lower(), t)

    def usd(self, amount, ccy):
        if amount is None or ccy is None:
            return None
        rate = self.rates.get(ccy.strip(" ").upper())
        return None if rate is None else amount * rate


def pct(s):
    return number(s, "signed", 0, 100, 7, 4)


def _obj(payload, keys):
    if payload is None or payload.strip(" ") in ("", "null", "{}"):
        return None
    o = json.loads(payload)
    return {k: o.get(k) for k in keys}


def silver(staging, lk: Lookups, as_of):
    out = {}
    cust = []
    for c in staging["stg_customers"]:
        dob, reg = date(c["date_of_birth"]), date(c["registration_date"])
        e = email(c["email"])
        risk = pct(c["risk_score"])
        age = whole_years(dob, as_of)
        cust.append(dict(
            customer_id=c["customer_id"], first_name=name(c["first_name"]), last_name=name(c["last_name"]),
            email=e, is_email_valid=email_valid(e), phone_number=phone(c["phone_number"]), date_of_birth=dob,
            age=age, age_bucket=age_bucket(age), gender=text(c["gender"]), nationality=text(c["nationality"]),
            city=lk.label(c["city"], "city"), country=lk.label(c["country"], "country"), address=text(c["address"]),
            lat=number(c["lat"], "signed", -90, 90), lon=number(c["lon"], "signed", -180, 180),
            registration_date=reg, registration_date_key=date_key(reg), tenure=whole_years(reg, as_of),
            kyc_status=lk.label(c["kyc_status"], "kyc_status"), risk_score=risk, risk_tier=risk_tier(risk),
            customer_segment=lk.label(c["customer_segment"], "customer_segment"),
            relationship_manager=text(c["relationship_manager"]), status=lk.label(c["status"], "customer_status")))
    out["dim_customer"] = cust
    credit, engagement = [], []
    for c in staging["stg_customers"]:
        ci = _obj(c["credit_info"], ["credit_score", "utilization_pct", "total_limit", "total_used",
                                     "num_credit_accounts", "oldest_account_age_months", "late_payments_12m",
                                     "inquiries_6m", "bankruptcy_flag"])
        if ci is not None:
            score, util = number(ci["credit_score"], "integer", 350, 850), pct(ci["utilization_pct"])
            credit.append(dict(
                customer_id=c["customer_id"], credit_score=score, credit_score_bucket=credit_bucket(score),
                utilization_pct=util, utilization_bucket=utilization_bucket(util),
                total_limit=money(ci["total_limit"]), total_used=money(ci["total_used"]),
                **{k: number(ci[k], "integer") for k in ["num_credit_accounts", "oldest_account_age_months",
                                                         "late_payments_12m", "inquiries_6m"]},
                bankruptcy_flag=boolean(ci["bankruptcy_flag"])))
        de = _obj(c["digital_engagement"], ["mobile_app_registered", "web_banking_registered", "last_login_date",
                                            "avg_monthly_logins", "preferred_channel", "push_notifications",
                                            "paperless_statements"])
        if de is not None:
            login = date(de["last_login_date"])
            engagement.append(dict(
                customer_id=c["customer_id"], mobile_app_registered=boolean(de["mobile_app_registered"]),
                web_banking_registered=boolean(de["web_banking_registered"]), last_login_date=login,
                last_login_date_key=date_key(login), avg_monthly_logins=number(de["avg_monthly_logins"], "unsigned"),
                push_notifications=boolean(de["push_notifications"]),
                paperless_statements=boolean(de["paperless_statements"]), preferred_channel=de["preferred_channel"]))
    out["dim_credit_info"], out["dim_digital_engagement"] = credit, engagement
    accounts = []
    for a in staging["stg_accounts"]:
        bal, lim, opened = money(a["balance"]), money(a["credit_limit"]), date(a["opened_date"])
        accounts.append(dict(
            customer_id=a["customer_id"], account_id=a["account_id"], account_type=text(a["account_type"]),
            currency=a["currency"], balance=bal, balance_usd=lk.usd(bal, a["currency"]), credit_limit=lim,
            credit_limit_usd=lk.usd(lim, a["currency"]), interest_rate=pct(a["interest_rate"]), opened_date=opened,
            opened_date_key=date_key(opened), status=lk.label(a["status"], "account_status"),
            branch_code=a["branch_code"]))
    out["fct_account"] = accounts
    txns = []
    for t in staging["stg_transactions"]:
        d, amt = date(t["date"]), money(t["amount"])
        txns.append(dict(
            customer_id=t["customer_id"], transaction_id=t["transaction_id"], account_id=t["account_id"], date=d,
            transaction_date_key=date_key(d), amount=amt, amount_usd=lk.usd(amt, t["currency"]),
            currency=t["currency"], type=lk.label(t["type"], "transaction_type"), category=text(t["category"]),
            merchant=text(t["merchant"]), channel=t["channel"], status=lk.label(t["status"], "transaction_status"),
            description=text(t["description"])))
    out["fct_transactions"] = txns
    countries = {c["customer_id"]: c["country"] for c in cust if c["customer_id"] is not None}
    loans = []
    for ln in staging["stg_loans"]:
        if ln["customer_id"] not in countries:
            continue
        country = countries[ln["customer_id"]]
        ccy = lk.currency.get(country)
        p, ob = money(ln["principal"]), money(ln["outstanding_balance"])
        sd, ed = date(ln["start_date"]), date(ln["end_date"])
        loans.append(dict(
            customer_id=ln["customer_id"], loan_id=ln["loan_id"], type=lk.label(ln["type"], "loan_type"),
            country=country, currency_code=ccy, principal=p, principal_usd=lk.usd(p, ccy), outstanding_balance=ob,
            outstanding_balance_usd=lk.usd(ob, ccy), interest_rate=pct(ln["interest_rate"]),
            term_months=number(ln["term_months"], "integer"), monthly_payment=money(ln["monthly_payment"]),
            start_date=sd, start_date_key=date_key(sd), end_date=ed, end_date_key=date_key(ed),
            status=lk.label(ln["status"], "loan_status"), days_past_due=number(ln["days_past_due"], "integer"),
            collateral_type=text(ln["collateral_type"])))
    out["fct_loans"] = loans
    days = {c["registration_date"] for c in cust} | {e["last_login_date"] for e in engagement}
    days |= {a["opened_date"] for a in accounts} | {t["date"] for t in txns}
    days |= {ln["start_date"] for ln in loans} | {ln["end_date"] for ln in loans}
    out["dim_date"] = [dict(
        date_key=date_key(d), full_date=d, year_number=d.year, month_number=d.month, day_of_month=d.day,
        quarter_number=(d.month - 1) // 3 + 1, day_name=d.strftime("%A"), day_of_week=d.isoweekday(),
        is_weekend=d.isoweekday() >= 6, year_month=d.strftime("%Y-%m")) for d in days if d is not None]
    return out
