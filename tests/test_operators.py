"""Table operators against plain-Python versions, with small slices to force many pieces."""

import random

import pyarrow.parquet as pq

from pyspark.sql import functions as F

import bruteforce
from lakeledger.operators.components import connected_components
from lakeledger.operators.dedup import keep_latest, keep_latest_placed
from lakeledger.operators.ranking import rank_in_groups
from lakeledger.operators.sequence import arrival_ids


def test_arrival_ids_with_small_slices(spark, data_dir):
    source = f"{data_dir}/sf0.01/landed_records.parquet"
    got = arrival_ids(spark.read.parquet(source), slice_width=3).select("id", "data").orderBy("id").collect()
    want = bruteforce.bronze_rows(pq.read_table(source).to_pylist())
    assert [r["id"] for r in got] == [w[0] for w in want]
    assert [r["data"] for r in got] == [w[1] for w in want]


def test_arrival_ids_sort_the_records_once(spark, data_dir):
    landed = spark.read.parquet(f"{data_dir}/sf0.001/landed_records.parquet")
    plan = arrival_ids(landed)._jdf.queryExecution().executedPlan().toString()
    # Numbered before they meet their base offset, so the join needs no sort and no memory of its own for whole records.
    assert "Join" in plan.split("Window [row_number()")[0]


def test_rank_in_groups_matches_sorting(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b", None]), i * 3 + rng.randint(0, 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, o long")
    got = {(r["g"], r["o"]): (r["rank"], r["size"]) for r in rank_in_groups(df, "g", "o", "rank", "size", slice_width=7).collect()}
    for g in {r[0] for r in rows}:
        ordered = sorted(o for gg, o in rows if gg == g)
        for i, o in enumerate(ordered):
            assert got[(g, o)] == (i + 1, len(ordered))


def test_keep_latest(spark):
    rows = [("k1", 1, 0, "a"), ("k1", 2, 0, "b"), ("k1", 2, 1, "c"), (None, 1, 0, "n1"), (None, 3, 0, "n2"), ("k2", 5, 0, "z")]
    df = spark.createDataFrame(rows, "k string, id long, pos long, v string")
    got = {r["k"]: r["v"] for r in keep_latest(df, ["k"], ["id", "pos"]).collect()}
    assert got == {"k1": "c", None: "n2", "k2": "z"}


def test_keep_latest_placed_sorts_no_rows_to_aggregate_them(spark):
    rows = [("k1", 1, "a"), ("k1", 3, "b"), ("k1", 2, "c"), (None, 4, "n1"), (None, 6, "n2"), ("k2", 5, "z")]
    kept = keep_latest_placed(spark.createDataFrame(rows, "k string, id long, v string"), "k", F.col("id"))
    assert {tuple(r) for r in kept.collect()} == {("k1", 3, "b"), (None, 6, "n2"), ("k2", 5, "z")}
    assert "SortAggregate" not in kept._jdf.queryExecution().executedPlan().toString()


def test_connected_components(spark):
    rng = random.Random(11)
    edges = [(f"c{rng.randint(0, 60):02d}", f"x{rng.randint(0, 40)}") for _ in range(70)]
    edges += [(f"c{i:02d}", "hub") for i in range(61, 70)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for e, a in edges:
        parent[find(e)] = find(a)
    groups = {}
    for e, _ in edges:
        groups.setdefault(find(e), set()).add(e)
    want = {e: min(members) for members in groups.values() for e in members}
    df = spark.createDataFrame(edges, "entity string, attribute string")
    got = {r["entity"]: r["component"] for r in connected_components(df).collect()}
    assert got == want


def test_keep_first(spark):
    from lakeledger.operators.dedup import keep_first
    rows = [("k1", 1, "a"), ("k1", 2, "b"), (None, 3, "n2"), (None, 1, "n1")]
    df = spark.createDataFrame(rows, "k string, id long, v string")
    assert {r["k"]: r["v"] for r in keep_first(df, ["k"], ["id"]).collect()} == {"k1": "a", None: "n1"}


def test_lookup_csv(spark, tmp_path):
    from lakeledger.sources.landing import read_lookup_csv
    # A made-up two-column label map.
    (tmp_path / "loan_status.csv").write_text("raw_value,normalized_value\nlate,Delinquent\nLATE,Default\n")
    rows = read_lookup_csv(spark, str(tmp_path), ["raw_value", "normalized_value"]).orderBy("seq").collect()
    assert [(r["raw_value"], r["seq"]) for r in rows] == [("late", 1), ("LATE", 2)]


def test_global_row_number(spark):
    from pyspark.sql import functions as F

    from lakeledger.operators.ranking import global_row_number
    rng = random.Random(3)
    rows = [(f"c{i:03d}" if i % 17 else None, rng.choice([None, 1.0, 2.0, 2.0, 3.5, rng.random()])) for i in range(300)]
    df = spark.createDataFrame(rows, "c string, v double")
    order = [F.col("v").desc_nulls_last(), F.col("c").asc_nulls_last()]
    got = [(r["c"], r["v"]) for r in global_row_number(df, order, "n", partitions=7).orderBy("n").collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""))
    assert got == want
    numbers = sorted(r["n"] for r in global_row_number(df, order, "n", partitions=7).collect())
    assert numbers == list(range(1, 301))
