"""Unusual transactions against a plain search through each customer's year; all amounts are made up."""

import datetime as dt
import random
from decimal import Decimal
from statistics import median

import pytest

from lakeledger import jobs
from lakeledger.plans.monitoring import unusual_transactions

SCHEMA = "transaction_id string, customer_id string, date date, amount_usd decimal(28,10)"


def by_hand(rows, min_history, factor):
    out = {}
    for name, customer, date, amount in rows:
        if customer is None or date is None or amount is None or amount <= 0:
            continue
        history = [a for _, c, d, a in rows if c == customer and d and a and a > 0 and 1 <= (date - d).days <= 365]
        if len(history) >= min_history and amount > Decimal(str(factor)) * median(history):
            out[name] = (customer, date, amount, len(history), float(median(history)))
    return out


@pytest.mark.parametrize("slice_rows, min_history, factor", [(1 << 18, 5, 10), (7, 5, 10), (3, 1, 2.5)])
def test_against_a_plain_search(spark, slice_rows, min_history, factor):
    draw = random.Random(3)
    rows = [(f"T{i}", draw.choice(["hot"] * 6 + ["b", "c", "", None]), draw.choice([None] + [dt.date(2023, 1, 1) + dt.timedelta(draw.randrange(900))] * 20),
             draw.choice([None, Decimal(0), Decimal(-5)] + [Decimal(draw.choice([1, 2, 2, 3, 3, 40, 1000])) / 3] * 20)) for i in range(500)]
    rows = [(*r[:3], r[3] and r[3].quantize(Decimal("1e-10"))) for r in rows]
    # Exactly ten times the median is not unusual; a year and a day is too long ago.
    rows += [(f"E{i}", "edge", dt.date(2024, 1, 1), Decimal(i)) for i in range(1, 7)] + [
        ("at", "edge", dt.date(2024, 12, 31), Decimal(35)), ("over", "edge", dt.date(2024, 12, 31), Decimal("35.0000000001")),
        ("late", "edge", dt.date(2025, 1, 1), Decimal(10 ** 12))]
    found = unusual_transactions(spark.createDataFrame(rows, SCHEMA), min_history, factor, slice_rows).collect()
    expected = by_hand(rows, min_history, factor)
    assert {r.transaction_id: tuple(r)[1:6] for r in found} == expected and len(found) == len(expected) > 5
    assert all(r.times_usual == pytest.approx(float(r.amount_usd) / r.usual_usd) for r in found)
    assert unusual_transactions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_unusual_transactions_of_the_marts(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in jobs.fct_transactions(spark, source).select("transaction_id", "customer_id", "date", "amount_usd").collect()]
    assert {r.transaction_id: tuple(r)[1:6] for r in jobs.unusual_transactions(spark, source).collect()} == by_hand(rows, 5, 10)
