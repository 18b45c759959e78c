"""Refreshing the layers delivery by delivery gives the tables of a full build and leaves untouched buckets alone."""

import datetime as dt

import pytest

from lakeledger.plans.pipeline import REPORTING_DATE, Lakehouse
from lakeledger.plans.refresh import RefreshedLayers
from lakeledger.sources.landing import ParquetSource
from lakeledger.storage import Warehouse
from made_up_exports import T0, customer, write_source


def assert_equal_to_full_build(spark, layers, source):
    full = Lakehouse(spark, source, warehouse=Warehouse(spark), stamp="full")
    built = {f"staging/{n}": t for n, t in full.staging().items()} | {f"silver/{n}": t for n, t in full.silver().items()} | {
        f"gold/{n}": t for n, t in full.gold().items()} | {"bronze/bronze": full.bronze()}
    assert built.keys() == layers.state.tables.keys()
    for name, table in built.items():
        refreshed = layers.read(name)
        assert refreshed.dtypes == table.dtypes
        columns = [c for c in table.columns if c != "load_timestamp"]
        table, refreshed = table.select(columns), refreshed.select(columns)
        assert table.exceptAll(refreshed).count() == refreshed.exceptAll(table).count() == 0, name


def test_small_delivery_rewrites_what_it_touches(spark):
    # Made-up records: C1's account moves to C2, whose currency C3's transaction then shows; C4 and C9 stay as they are.
    def account(name, currency):
        return {"account_id": name, "currency": currency, "balance": "10", "account_type": "credit_card", "interest_rate": "12"}

    def transaction(name, on):
        return {"transaction_id": name, "account_id": on, "amount": "5", "currency": "USD", "date": "2025-05-05"}

    first = [customer("C1", accounts=[account("A1", "USD")], transactions=[transaction("T1", "A1")]), customer("C2"), customer(None),
             customer("C3", transactions=[transaction("T3", "A1"), transaction("T4", "A4")]), *(customer(f"C{i}") for i in range(4, 40)),
             customer("C4", accounts=[account("A4", "EUR")], loans=[{"loan_id": "L4", "outstanding_balance": "7", "interest_rate": "3"}]), "no JSON"]
    second = [customer("C2", accounts=[account("A1", "EUR")], country="XX"), customer(None, city="New")]
    source = ParquetSource(spark, write_source([("f1.json", first), ("f2.json", second), ("f3.json", [])]))
    layers = RefreshedLayers(source, Warehouse(spark), REPORTING_DATE, buckets=50)
    layers.refresh(T0 + dt.timedelta(minutes=1))
    before = layers.state
    early = layers.read("silver/dim_customer")
    rewritten = layers.refresh()
    assert_equal_to_full_build(spark, layers, source)
    for name, table in layers.state.tables.items():
        kept = {b: f for b, f in table.folders.items() if b not in rewritten.get(name, set())}
        assert kept.items() <= before.tables[name].folders.items()
        assert name in ("bronze/bronze", "silver/dim_date") or len(rewritten.get(name, set())) <= 4
    assert early.where("country = 'XX'").count() == 0  # the earlier state is still there
    counts = {r.table_name: tuple(r)[2:] for r in layers.changes(before, rewritten).collect()}
    assert counts["dim_customer"] == (40, 40, 0, 0, 2) and counts["fct_account"] == (2, 2, 0, 0, 1)
    assert counts["fct_transaction_patterns"] == (3, 3, 0, 0, 2)

    assert layers.refresh() == {}  # nothing new
    again = RefreshedLayers(source, layers.warehouse, REPORTING_DATE, buckets=50)  # as a later session finds it
    assert again.state == layers.state and again.refresh() == {}


@pytest.mark.parametrize("cuts", [[20, 45, 46]])
def test_refreshes_equal_a_full_build(spark, data_dir, cuts):
    source = ParquetSource(spark, f"{data_dir}/sf0.001")
    layers = RefreshedLayers(source, Warehouse(spark), REPORTING_DATE, buckets=8)
    for days in cuts:
        layers.refresh(T0 + dt.timedelta(days=days))
    layers.refresh()
    assert_equal_to_full_build(spark, layers, source)


def test_changed_history_is_built_anew(spark):
    source = write_source([("f1.json", [customer("C1")]), ("f2.json", [customer("C2")])])
    layers = RefreshedLayers(ParquetSource(spark, source), Warehouse(spark), REPORTING_DATE, buckets=4)
    layers.refresh()
    layers.source = ParquetSource(spark, write_source([("f0.json", [customer("C0"), customer("C1")]), ("f2.json", [customer("C2")])]))
    assert layers.refresh()["silver/dim_customer"] == {0, 1, 2, 3}
    assert_equal_to_full_build(spark, layers, layers.source)
