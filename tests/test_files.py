"""Export files of any shape, cut into blocks of any size; their content is made up."""

import json
import random

import pytest
from pyspark.errors import PythonException

from lakeledger import jobs
from lakeledger.plans.pipeline import warehouse_of
from lakeledger.sources.files import BrokenExportError, read_json_array_files

ELEMENTS = ['{"a":1.0,"b":"x}, ]\\" {","c":[1,{"d":[]}]}', "null", '"text, with ] and \\\\"', "-1.50E+3", "{}", "[]", '[[1,2],{"é":"漢\\u00e9 🙂"}]',
            '{ "b" : 2 ,\n "a" : "\\"" }', '""', "true", '{"long":"' + "},{" * 300 + '"}']


@pytest.fixture(params=[64, 1000, 128 << 20])
def block_bytes(spark, request):
    settings = {"spark.sql.files.maxPartitionBytes": str(request.param), "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def test_elements_keep_their_text_and_place(spark, tmp_path, block_bytes):
    made_up = random.Random(2)
    files = {"one.json": ["{}"], "none.json": [], "many.json": [made_up.choice(ELEMENTS) for _ in range(60)], "all.json": ELEMENTS}
    for name, elements in files.items():
        def space():
            return "".join(made_up.choices(" \n\r\t", k=made_up.randint(0, 2)))

        text = space() + "[" + ",".join(space() + e + space() for e in elements) + (space() if not elements else "") + "]" + space()
        assert len(json.loads(text)) == len(elements)
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    found = read_json_array_files(spark, str(tmp_path)).collect()
    assert sorted((r.file_name.split("/")[-1], r.record_pos, r.data) for r in found) == sorted(
        (name, i, e) for name, elements in files.items() for i, e in enumerate(elements))


@pytest.mark.parametrize("text", ["", " ", "{}", '{"a":1}', "[1", "1]", "[1]]", "[1] 2", "0 [1]", "[1,]", "[,1]", "[1,,2]", "[1 2]", "[1}", '["a]', "[NaN]",
                                  '[{"a":1}', '[{"a":01}]', "[1][2]", '[{"a":1},{"a":1]', "[\"a\nb\"]"])
def test_broken_files_fail(spark, tmp_path, text):
    (tmp_path / "broken.json").write_text(text)
    with pytest.raises((BrokenExportError, PythonException), match="JSON array|empty file"):
        read_json_array_files(spark, str(tmp_path)).collect()


def test_broken_export_keeps_the_earlier_bronze_table(spark, tmp_path):
    export = tmp_path / "export.json"
    export.write_text('[{"a": 1},\n 2.0]')
    assert [tuple(r)[:2] for r in jobs.single_export_load(spark, str(export)).orderBy("id").collect()] == [(1, '{"a": 1}'), (2, "2.0")]
    export.write_text('[{"a": 1}, 2.0')
    with pytest.raises(BrokenExportError):
        jobs.single_export_load(spark, str(export))
    assert spark.table("bronze_bronze").count() == warehouse_of(spark, str(export)).read("bronze", "bronze").count() == 2
