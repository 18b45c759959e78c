"""Only strict JSON objects count as records.  The texts are made up for the test, some of them deliberately broken."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.functions.json import json_kind, parse_object
from lakeledger.operators.quality import accepted_values
from lakeledger.plans.records import json_paths, profile_duplicates
from lakeledger.plans.staging import parse_bronze

KINDS = {
    "{'customer_id': 'SQ'}": None,
    '{"customer_id":"TR"} trailing}': None,
    '{"customer_id":"BR"}}': None,
    '{"customer_id":"C1"}{"customer_id":"C2"}': None,
    '{"a":1},"b":{"c":2}': None,
    '{"a":1},{"b":2}': None,
    '{"a":1}],"b":[{"c":2}': None,
    "": None,
    "{": None,
    '{"a":1,"a":2}': "object",
    ' {"a":{"b":[1,{}]}}\n': "object",
    "{}": "object",
    "[1,2]": "array",
    "null": "null",
    "12.5": "scalar",
    '"text"': "scalar",
}


def test_kinds(spark):
    rows = spark.createDataFrame([(t,) for t in KINDS], "data string").select("data", json_kind(F.col("data")).alias("kind"))
    assert {r["data"]: r["kind"] for r in rows.collect()} == KINDS


def test_only_one_whole_object_is_read(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.ArrayType(T.StructType([T.StructField("c", T.StringType())])))])
    shapes = {'{"a":1.50,"b":[{"c":2}]}': ("1.50", [("2",)]), '{"a":"x","b":"text"}': ("x", None), '{"a":{"d":1},"b":[{"c":"y"},{"e":1}]}': ('{"d":"1"}', [("y",), (None,)]),
              '{"a":"x","b":[3,{"c":"y"}]}': None, '{"a":"x","b":[{"c":': None, '{"a":"x"},{"_end_of_text":"1"}]': None}
    rows = spark.createDataFrame([(t,) for t in [*KINDS, *shapes]], "data string").select("data", parse_object(F.col("data"), schema).alias("r"))
    found = {r["data"]: r["r"] for r in rows.collect()}
    assert {t for t in KINDS if found[t] is not None} == {t for t, kind in KINDS.items() if kind == "object"}
    for text, expected in shapes.items():
        if expected:
            assert (found[text].a, found[text].b and [tuple(x) for x in found[text].b]) == expected
    assert all(found[t] is None for t in list(shapes)[-2:])


def test_paths_ignore_text_that_is_no_object(spark):
    rows = [(1, '{"b":1} trailing}'), (2, '{"c":1}{"d":2}'), (3, '{"e":1}'), (4, "[]")]
    assert [tuple(r) for r in json_paths(spark.createDataFrame(rows, "id long, data string")).collect()] == [("e", 1)]


def test_entities_without_rows_are_reported(spark):
    parsed = parse_bronze(spark.createDataFrame([(1, '{"customer_id":"C1","accounts":[{"account_id":"A"},{"account_id":"A"}]}')], "id long, data string"))
    assert {tuple(r) for r in profile_duplicates(parsed).collect()} == {
        ("customer", 1, 1, 0), ("account", 2, 1, 1), ("loan", 0, 0, 0), ("transaction", 0, 0, 0)}


def test_paths_at_any_depth_count_records_once(spark):
    deep = '{"k":' * 40 + "1" + "}" * 40
    rows = [(1, deep), (2, '{"a.b":1,"a":{"b":2}}'), (3, '{"x":1,"x":2}')]
    found = {r["path"]: r["records"] for r in json_paths(spark.createDataFrame(rows, "id long, data string")).collect()}
    assert found[".".join("k" * 40)] == 1 and found["a.b"] == 1 and found["x"] == 1


def test_no_accepted_value_means_all_fail(spark):
    check = accepted_values("c", [])
    rows = spark.createDataFrame([("a",), (None,)], "c string").selectExpr(f"count_if(coalesce({check.fails}, false)) n")
    assert rows.first()["n"] == 1
