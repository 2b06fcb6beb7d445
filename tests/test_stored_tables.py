"""Tables that are kept over many loads: keys, changed partitions, deleted rows."""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from store import make_store
from stockroom.plans import invoicing, order_load, sales, totals
from stockroom.plans.model import Store
from stockroom.session import new_work_dir
from stockroom.sinks.keys import keep_keys
from stockroom.sinks.blocks import NewestRows
from stockroom.sinks.partitioned import PartitionedTable

D, T = dt.date, dt.datetime
OPEN = T(9999, 12, 31, 23, 59, 59, 999999)


def city(i, name, since, until=OPEN):
    return {"city_id": i, "city_name": name, "country_id": 1, "valid_from": since, "valid_to": until}


def customer(i, city_id, since):
    return {"customer_id": i, "customer_name": f"C{i}", "bill_to_customer_id": i, "delivery_city_id": city_id, "valid_from": since}


def order(i, customer_id, day, edited):
    return {"order_id": i, "customer_id": customer_id, "order_date": day, "last_edited_when": edited}


def line(i, order_id, quantity, edited, text="x"):
    return {"order_line_id": i, "order_id": order_id, "stock_item_id": 1, "description": text, "quantity": quantity,
            "unit_price": Decimal(2), "tax_rate": Decimal(10), "last_edited_when": edited}


def test_keys_once_given_stay(spark):
    at = new_work_dir(spark, "keys")
    members = lambda *names: spark.createDataFrame([(n,) for n in names], "name string")
    first = dict(map(tuple, keep_keys(members("m", "t"), ["name"], "key", at).collect()))
    assert first == {"m": 1, "t": 2}
    later = dict(map(tuple, keep_keys(members("a", "t", "z", "z"), ["name"], "key", at).collect()))
    assert later == {"m": 1, "t": 2, "a": 3, "z": 4}
    assert keep_keys(members("a"), ["name"], "key", at).count() == 4


def test_facts_keep_their_members_when_the_store_grows(spark):
    early, late = T(2014, 3, 1), T(2015, 3, 1)
    root = make_store(spark, {
        # City 1 comes later but sorts before city 5.
        "cities": [city(5, "Old", T(2013, 1, 1), late), city(5, "New name", late), city(1, "New", late)],
        "customers": [customer(7, 5, T(2013, 1, 1)), customer(7, 1, late), customer(2, 1, late)],
        "sales_orders": [order(1, 7, D(2014, 2, 1), early), order(2, 7, D(2014, 2, 2), early), order(3, 2, D(2015, 4, 1), T(2015, 4, 1)),
                         order(2, 7, D(2014, 5, 2), late)],
        "order_lines": [line(1, 1, 5, early), line(2, 2, 1, early), line(3, 3, 1, T(2015, 4, 1)), line(4, 1, 1, early),
                        line(4, 1, 1, late, "y" * 101)],
    })
    warehouse = new_work_dir(spark, "warehouse")

    def load(lineage, until=None):
        s = Store.load(spark, root, until)
        facts = order_load.load_order_changes(s, warehouse, lineage)
        cities = order_load.dimension(s, "city", f"{warehouse}/city_dimension").read().select("city_key", "city_name")
        rows = facts.read().join(cities, "city_key", "left").select("order_line_id", "lineage_key", "city_key", "city_name", "order_month")
        return {r[0]: tuple(r)[1:] for r in rows.collect()}

    first = load(8, T(2015, 1, 1))
    assert {i: r[3] for i, r in first.items()} == {1: D(2014, 2, 1), 2: D(2014, 2, 1), 4: D(2014, 2, 1)}
    second = load(9)
    # Line 1 is untouched; order 2 moved to another month; line 4 no longer fits and goes.
    assert second[1] == first[1] == (8, first[1][1], "Old", D(2014, 2, 1))
    assert second[2] == (9, first[1][1], "Old", D(2014, 5, 1))
    assert second[3][0] == 9 and second[3][2] == "New" and second[3][1] > first[1][1]
    assert set(second) == {1, 2, 3}
    assert load(10) == second


def test_a_load_stages_only_lines_that_changed(spark):
    early, late = T(2014, 3, 1), T(2015, 3, 1)
    root = make_store(spark, {
        "cities": [city(5, "Old", T(2013, 1, 1))],
        "customers": [customer(7, 5, T(2013, 1, 1))],
        "sales_orders": [order(1, 7, D(2014, 2, 1), early), order(2, 7, D(2014, 5, 2), early)],
        # Line 2 moves from order 1 to order 2; line 3 comes twice.
        "order_lines": [line(1, 1, 5, early), line(2, 1, 1, early), line(2, 2, 1, late), line(3, 2, 1, early), line(3, 2, 1, early)],
    })
    warehouse = new_work_dir(spark, "warehouse")

    def load(lineage, until=None):
        facts = order_load.load_order_changes(Store.load(spark, root, until), warehouse, lineage)
        staged = spark.read.parquet(f"{warehouse}/order_line_staging").where("NOT gone")
        return {tuple(r) for r in facts.read().select("order_line_id", "order_id", "lineage_key").collect()}, {r["order_line_id"] for r in staged.collect()}

    assert load(8, T(2015, 1, 1)) == ({(1, 1, 8), (2, 1, 8), (3, 2, 8)}, {1, 2, 3})
    assert load(9) == ({(1, 1, 8), (2, 2, 9), (3, 2, 8)}, {2})
    assert load(10) == ({(1, 1, 8), (2, 2, 9), (3, 2, 8)}, set())


def files(path):
    return {str(f): f.stat().st_mtime_ns for f in Path(path.removeprefix("file:")).rglob("*.parquet")}


def test_a_purge_rewrites_only_the_months_it_meets(spark):
    days = [D(2013, 12, 30), D(2014, 1, 5), D(2014, 1, 20), D(2014, 2, 1), None]
    edited = T(2014, 3, 1)
    root = make_store(spark, {
        "sales_orders": [order(i, 1, day, edited) for i, day in enumerate(days)],
        "order_lines": [line(i, i, 1, edited) for i in range(len(days))],
    })
    table = totals.store_order_totals(spark, root, new_work_dir(spark, "totals"))
    before = files(table.path)
    assert totals.purge_order_totals(table, "2014-01-20") == {D(2013, 12, 1), D(2014, 1, 1)}
    assert sorted(r["order_id"] for r in table.read().collect()) == [2, 3, 4]
    after = files(table.path)
    untouched = {f for f in before if "2014-02" in f or "HIVE_DEFAULT" in f}
    assert len(untouched) == 2 and all(after[f] == before[f] for f in untouched)
    assert totals.purge_order_totals(table, "2014-01-20") == set()
    assert files(table.path) == after


def test_deleting_where_the_condition_is_unknown_keeps_the_row(spark):
    rows = spark.createDataFrame([(1, 5, 1), (2, None, 1), (3, 1, None), (4, 9, None)], "id int, v int, part int")
    table = PartitionedTable(spark, new_work_dir(spark, "parts"), rows.schema, "part")
    table.upsert(rows, "id")
    assert table.delete_where(F.col("v") > 4) == {1, None}
    assert sorted(r["id"] for r in table.read().collect()) == [2, 3]
    table.upsert(spark.createDataFrame([(2, 7, 3)], rows.schema), "id")
    assert sorted(map(tuple, table.read().collect())) == [(2, 7, 3), (3, 1, None)]


def test_a_renamed_or_retyped_column_stops_the_read(spark):
    root = make_store(spark, {"people": [{"person_id": 1}]})
    Store.load(spark, root).people.count()
    people = spark.read.parquet(f"{root}/people.parquet").withColumnRenamed("full_name", "name")
    people.withColumn("person_id", F.col("person_id").cast("string")).write.parquet(f"{root}/changed/people.parquet")
    with pytest.raises(ValueError, match="person_id is string, not bigint; full_name is missing"):
        Store.load(spark, f"{root}/changed").people


def test_a_backslash_in_a_name_pattern_is_itself(spark):
    names = ["a\\b mug", "ab mug", "A\\B MUG"]
    root = make_store(spark, {"stock_items": [{"stock_item_id": i, "stock_item_name": n} for i, n in enumerate(names)]})
    found = sales.items_matching_pattern(spark, root, pattern="a\\b%").collect()
    assert sorted(r["stock_item_id"] for r in found) == [0, 2]


def test_dates_whose_invoices_have_no_lines_get_an_empty_document(spark):
    invoice = lambda i, day, customer_id=1: {"invoice_id": i, "customer_id": customer_id, "invoice_date": day}
    root = make_store(spark, {
        "invoices": [invoice(1, D(2014, 1, 1)), invoice(2, D(2014, 1, 2)), invoice(3, D(2014, 1, 2), 2), invoice(4, D(2014, 1, 3), 2), invoice(5, D(2014, 1, 4))],
        "invoice_lines": [{"invoice_line_id": 1, "invoice_id": 3}],
    })
    rows = sorted((r["id"], r["del_date"].day, json.loads(r["table_value"])) for r in invoicing.daily_invoice_documents(spark, root).collect())
    assert [(i, day, [d["invoice_id"] for d in doc]) for i, day, doc in rows] == [(1, 1, []), (2, 2, [3]), (3, 4, [])]


def test_a_merge_rewrites_only_the_blocks_it_meets(spark):
    rows = lambda *values: spark.createDataFrame(values, "id long, edited int, value string")
    table = NewestRows(spark, new_work_dir(spark, "newest"), rows((1, 1, "")).schema, "id", "edited", width=10)
    assert table.merge(rows((1, 5, "a"), (12, 5, "b"), (12, 4, "old"), (25, 5, "c"), (None, 1, "no id"))) == {0, 1, 2}
    files = lambda: {file for file in table.read().inputFiles()}
    before = files()
    assert table.merge(rows((12, 3, "older"), (13, None, "d"))) == {1}
    assert len(before & files()) == len(before) - 1
    assert table.merge(rows((None, 2, "no id yet"), (12, 6, "newer"))) == {0, 1}
    assert table.merge(rows((1, 1, "")).where("false")) == set()
    assert table.current_version() == 3
    found = {(r["id"], r["value"]) for r in table.read().collect()}
    assert found == {(1, "a"), (12, "newer"), (13, "d"), (25, "c"), (None, "no id yet")}
    assert {r["value"] for r in table.read(1).collect()} == {"a", "b", "c", "no id"} and table.read(0).count() == 0
    # A table keeps its blocks when it is opened with another width.
    again = NewestRows(spark, table.path, table.schema, "id", "edited", width=1_000)
    assert again.merge(rows((25, 9, "last"))) == {2} and again.read().count() == 5
