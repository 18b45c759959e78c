"""Value-level rules checked on literal edge cases; every value here is made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeledger.functions import bands, dates, numbers, text


def apply(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def check(spark, fn, cases, type_="string"):
    inputs = [c[0] for c in cases]
    assert apply(spark, fn, inputs, type_) == [c[1] for c in cases]


def test_clean_text(spark):
    check(spark, text.clean_text, [[" a ", "a"], [" N/A ", None], ["", None], ["nan", None],
                                   ["NULL", "NULL"], ["n/a", "n/a"], [None, None]])


def test_clean_name(spark):
    check(spark, text.clean_name, [["  aNA   maría ", "Ana María"], ["o'BRIEN-díaz", "O'Brien-Díaz"],
                                   ["NA", None], ["na", "Na"], ["jean\t\tpaul", "Jean Paul"]])


def test_clean_email(spark):
    check(spark, text.clean_email, [[" .Ana #P@@Example. com. ", "anap@example.com"], ["a@#@b.co", "a@b.co"],
                                    ["a@b@c.co", "a@b@c.co"], ["#", ""], ["null", None], [None, None]])


def test_is_valid_email(spark):
    check(spark, text.is_valid_email, [["a@b.co", True], ["a..b@c.co", True], [".a@b.co", False],
                                       ["a@b.c", False], ["a@b@c.co", False], ["josé@b.co", False],
                                       [None, False], ["a@b.co\n", False]])


def test_clean_phone(spark):
    check(spark, text.clean_phone, [["+1 (202) 555-0100", "+12025550100"], ["2025550100", None],
                                    ["+123456789", None], ["+1.202.555.0100", None], [" N/A ", None]])


def test_unsigned_numbers(spark):
    def fn(c):
        return numbers.parse_number(c, "unsigned")
    check(spark, fn, [[" 12.50 ", Decimal("12.5")], ["-1", None], ["+1", None], [".5", None], ["5.", None],
                      ["1e3", None], ["12\n", None]])


def test_signed_numbers(spark):
    def fn(c):
        return numbers.parse_number(c, "signed")
    check(spark, fn, [["-4.25", Decimal("-4.25")], ["+3", Decimal("3")], ["5.0E-4", None], ["1,5", None]])


def test_integers(spark):
    def fn(c):
        return numbers.parse_number(c, "integer")
    check(spark, fn, [["+12", 12], ["-3", -3], ["007", 7], ["abc", None], ["12.5", None], ["12.0", None],
                      ["99999999999", None]])


def test_ranges(spark):
    def pct(c):
        return numbers.parse_number(c, "signed", 0, 100, 7, 4)
    check(spark, pct, [["0", Decimal("0")], ["100", Decimal("100")], ["100.00001", None], ["-0.1", None],
                       ["45%", None], ["99.99995", Decimal("100.0000")]])
    def score(c):
        return numbers.parse_number(c, "integer", 350, 850)
    check(spark, score, [["349", None], ["350", 350], ["850", 850], ["851", None]])


def test_money(spark):
    check(spark, numbers.parse_money, [["$12.50", Decimal("12.5")], ["12,50 USD", Decimal("12.5")],
                                       ["-$5", Decimal("-5")], ["1.5E3", Decimal("1500")], ["1,234", Decimal("1.234")],
                                       ["1,234.56", None], ["$ 5", None], ["5 usd", None], ["+5", None], ["12.", None],
                                       ["0.00005", Decimal("0.0001")], ["99999999999999.99995", None]])


def test_booleans(spark):
    check(spark, numbers.parse_boolean, [[" SI ", True], ["Y", True], ["0", False], ["No", False],
                                         ["sí", None], ["t", None], [None, None]])


def test_dates(spark):
    check(spark, dates.parse_date, [["2024-03-04", dt.date(2024, 3, 4)], ["20240304", dt.date(2024, 3, 4)],
                                    ["03-04-2024", dt.date(2024, 3, 4)], ["03/04/2024", dt.date(2024, 4, 3)],
                                    [" 2024-03-04", None], ["2024-3-4", None], ["2024-03-04 10:00:00", None],
                                    ["2024-02-30", None], ["15-03-2024", None], ["2024.03.04", None]])


def test_whole_years(spark):
    def fn(c):
        return dates.whole_years(c, dt.date(2025, 2, 28))
    check(spark, fn, [[dt.date(2000, 2, 28), 25], [dt.date(2000, 2, 29), 24], [dt.date(2025, 6, 1), 0],
                      [dt.date(2026, 6, 1), -1], [None, None]], "date")


def test_date_key_and_weekdays(spark):
    d = [dt.date(2024, 3, 4), dt.date(2024, 3, 10)]
    assert apply(spark, dates.date_key, d, "date") == [20240304, 20240310]
    assert apply(spark, dates.iso_weekday, d, "date") == [1, 7]
    assert apply(spark, dates.sunday_zero_weekday, d, "date") == [1, 0]
    assert apply(spark, dates.padded_day_name, d, "date") == ["Monday   ", "Sunday   "]


@pytest.mark.parametrize("fn,cases,type_", [
    (bands.age_bucket, [[-1, "Under 18"], [17, "Under 18"], [18, "18-25"], [75, "66-75"], [76, "76+"],
                        [None, "Unknown"]], "int"),
    (bands.risk_tier, [[25, "Low"], [25.5, "Medium"], [75, "High"], [75.01, "Critical"], [None, "Unknown"]],
     "decimal(7,4)"),
    (bands.credit_score_bucket, [[579, "Poor"], [580, "Fair"], [670, "Good"], [740, "Very Good"],
                                 [800, "Excellent"], [None, "Unknown"]], "int"),
    (bands.utilization_bucket, [[30, "Low"], [30.5, "Moderate"], [75, "High"], [76, "Very High"],
                                [None, "Unknown"]], "decimal(7,4)"),
    (bands.dpd_bucket, [[0, "current"], [30, "1-30 days"], [90, "61-90 days"], [91, "90+ days"],
                        [-1, "90+ days"], [None, "90+ days"]], "int"),
])
def test_bands(spark, fn, cases, type_):
    cases = [[Decimal(str(c[0])) if (c[0] is not None and type_.startswith("decimal")) else c[0], c[1]]
             for c in cases]
    check(spark, fn, cases, type_)


def test_channel_preference(spark):
    check(spark, bands.channel_preference, [["web", "digital"], ["Mobile", "branch/other"],
                                            [None, "branch/other"], [" web", "branch/other"]])
