"""The JSON rewrite that keeps bare numbers as written; every text here is made up for the test."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeledger.functions import dates, numbers, text
from lakeledger.functions.json import quote_bare_scalars

CASES = [
    ('{"a": 12345678.90, "b": -1.5E+03, "c": true, "d": false, "e": null, "f": 0}',
     '{"a": "12345678.90", "b": "-1.5E+03", "c": "true", "d": "false", "e": null, "f": "0"}'),
    ('{"s": "x: 12, y: true", "t": "quote \\" 5 , 7"}', '{"s": "x: 12, y: true", "t": "quote \\" 5 , 7"}'),
    ('{"o": {"k": 1.50, "l": [2, {"m": -0.0}]}}', '{"o": {"k": "1.50", "l": ["2", {"m": "-0.0"}]}}'),
    ('[1, "2", 3e-2]', '["1", "2", "3e-2"]'),
]
# Invalid texts stay invalid: leading zeros, dotted numbers, a number as a key, truncation, NaN.
INVALID = ['{"a": 01}', '{"a": 1.2.3}', '{1: "a"}', '{"a": 12', '{"a": NaN}', '{"a": "x\\u0001"} \u0001']


def _rewrite(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(quote_bare_scalars(F.col("t"))).collect()]


def test_bare_scalars_are_quoted_as_written(spark):
    got = _rewrite(spark, [c[0] for c in CASES])
    assert got == [c[1] for c in CASES]


def test_text_is_rewritten_in_one_pass():
    assert str(quote_bare_scalars(F.col("t"))).count("regexp_replace") == 1


def test_invalid_text_stays_invalid(spark):
    def reject(token):
        raise ValueError(token)

    for rewritten in _rewrite(spark, INVALID):
        with pytest.raises(ValueError):
            json.loads(rewritten, parse_constant=reject)


def test_long_strings_do_not_exhaust_the_stack(spark):
    long_text = '{"d": "' + "ab 12, " * 20000 + '", "n": 7}'
    assert _rewrite(spark, [long_text])[0].endswith('"n": "7"}')


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=30))
def test_rules_never_raise(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    c = F.col("v")
    out = df.select(
        text.clean_text(c), text.clean_name(c), text.clean_email(c), text.is_valid_email(text.clean_email(c)),
        text.clean_phone(c), numbers.parse_number(c, "signed", -90, 90), numbers.parse_number(c, "integer"),
        numbers.parse_number(c, "unsigned"), numbers.parse_money(c), numbers.parse_boolean(c), dates.parse_date(c),
        quote_bare_scalars(c),
    ).collect()
    assert len(out) == len(values)
