"""Banding of ages, scores, utilisation and days past due into labelled groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def _bands(value: Column, limits: list[tuple[str, object, str]], top: str, if_null: str | None = UNKNOWN) -> Column:
    """``limits`` are (operator, bound, label) tried in order; ``top`` is the label above them all."""
    out = F.when(value.isNull(), F.lit(if_null)) if if_null is not None else None
    for op, bound, label in limits:
        test = value < F.lit(bound) if op == "<" else value <= F.lit(bound)
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    return out.otherwise(F.lit(top))


def age_bucket(age: Column) -> Column:
    return _bands(age, [("<", 18, "Under 18"), ("<=", 25, "18-25"), ("<=", 35, "26-35"),
                        ("<=", 45, "36-45"), ("<=", 55, "46-55"), ("<=", 65, "56-65"),
                        ("<=", 75, "66-75")], "76+")


def risk_tier(score: Column) -> Column:
    return _bands(score, [("<=", 25, "Low"), ("<=", 50, "Medium"), ("<=", 75, "High")], "Critical")


def credit_score_bucket(score: Column) -> Column:
    return _bands(score, [("<", 580, "Poor"), ("<", 670, "Fair"), ("<", 740, "Good"),
                          ("<", 800, "Very Good")], "Excellent")


def utilization_bucket(pct: Column) -> Column:
    return _bands(pct, [("<=", 30, "Low"), ("<=", 50, "Moderate"), ("<=", 75, "High")], "Very High")


# Days-past-due labels in band order.
DPD_BUCKETS = ["current", "1-30 days", "31-60 days", "61-90 days", "90+ days"]


def dpd_bucket(days: Column) -> Column:
    """0 current, 1-30, 31-60, 61-90; anything else, NULL and negatives included, 90+ days."""
    return (
        F.when(days == 0, F.lit("current"))
        .when(days.between(1, 30), F.lit("1-30 days"))
        .when(days.between(31, 60), F.lit("31-60 days"))
        .when(days.between(61, 90), F.lit("61-90 days"))
        .otherwise(F.lit("90+ days"))
    )


def channel_preference(channel: Column) -> Column:
    """Exactly 'mobile' or 'web' is digital; anything else, NULL included, branch/other."""
    return F.when(channel.isin("mobile", "web"), F.lit("digital")).otherwise(F.lit("branch/other"))


def is_delinquent_status(status: Column) -> Column:
    """Loan status Delinquent or Default; NULL counts as not delinquent."""
    return F.coalesce(status.isin("Delinquent", "Default"), F.lit(False))
