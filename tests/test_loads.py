"""Write paths: all-or-nothing loads, restartable ranges, upserts, streams."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import as_bag, duckdb_rows
from store import make_store
from stockroom.plans import ingest, totals, warehouse
from stockroom.plans.oracles import reference_sql
from stockroom.sinks.tables import append_checked, create_table, read_table
from stockroom.streaming import jobs as streams
from stockroom.sources import schemas

T0 = dt.datetime(2014, 7, 1, 8, 0)


def order(i, day, customer=1):
    return {"order_id": i, "customer_id": customer, "salesperson_person_id": 1, "contact_person_id": 1,
            "is_undersupply_backordered": False, "order_date": day, "last_edited_when": T0}


def line(i, order_id, q, price):
    return {"order_line_id": i, "order_id": order_id, "stock_item_id": 1, "package_type": "Each", "quantity": q,
            "unit_price": price, "tax_rate": Decimal("15.000"), "picked_quantity": q, "last_edited_when": T0}


def small_store(spark):
    d = dt.date
    orders = [order(1, d(2014, 7, 1)), order(2, d(2014, 7, 2)), order(3, d(2014, 7, 8)), order(4, d(2014, 7, 9)), order(5, d(2014, 7, 2))]
    lines = [line(1, 1, 2, Decimal("1.50")), line(2, 2, 3, Decimal("10.55")), line(3, 3, 1, None), line(4, 4, 1, Decimal("2.00")),
             line(5, 2, 1, Decimal("0.99"))]
    return make_store(spark, {"sales_orders": orders, "order_lines": lines})


def test_next_week_window_excludes_the_day_itself(spark):
    root = small_store(spark)
    got = {r["order_id"]: r["total"] for r in totals.next_week_order_totals(spark, root, day="2014-07-01", days=7).collect()}
    # Order 5 has no lines; order 3 has only an unpriced line; order 4 is on day 8.
    assert got == {2: Decimal("32.64"), 3: None}


def test_daily_load_rejects_a_repeated_day_whole(spark):
    root = small_store(spark)
    target = tempfile.mkdtemp(prefix="stockroom-test-") + "/daily"
    outcomes = totals.load_order_days(spark, root, target, ["2014-07-02", "2014-07-01", "2014-07-02", "2017-06-01"])
    assert [o.accepted for o in outcomes] == [True, True, False, True]
    assert "already loaded" in outcomes[2].reason
    rows = sorted(map(tuple, totals.loaded_totals(spark, target).collect()))
    assert rows == [(1, dt.date(2014, 7, 1), 3, 1), (2, dt.date(2014, 7, 2), 32, 1)]
    again = totals.load_order_days(spark, root, target, ["2014-07-02"])
    assert not again[0].accepted
    assert totals.loaded_totals(spark, target).count() == 2


def test_backfill_resumes_without_doubling(spark, monkeypatch):
    root = small_store(spark)
    target = tempfile.mkdtemp(prefix="stockroom-test-") + "/daily"
    days = [dt.date(2014, 7, 1) + dt.timedelta(days=i) for i in range(10)]
    append = totals.append_rows

    def stop_on_second_day(entry, path):
        if entry.first()["order_date"] == days[1]:
            raise RuntimeError("stopped")
        append(entry, path)

    # The second day's rows are written but not recorded when the run stops.
    monkeypatch.setattr(totals, "append_rows", stop_on_second_day)
    with pytest.raises(RuntimeError):
        totals.load_order_days(spark, root, target, days, resume=True)
    assert [r["order_id"] for r in totals.loaded_totals(spark, target).collect()] == [1]
    monkeypatch.undo()
    second = totals.load_order_days(spark, root, target, days, resume=True)
    assert [o.accepted for o in second] == [False] + [True] * 9
    # Days without orders are recorded too.
    assert not any(o.accepted for o in totals.load_order_days(spark, root, target, days, resume=True))
    assert sorted(r["order_id"] for r in totals.loaded_totals(spark, target).collect()) == [1, 2, 3, 4]


def test_only_the_newest_version_decides_whether_an_order_or_line_counts(spark):
    day, later = dt.date(2014, 7, 1), T0 + dt.timedelta(days=1)
    moved = {**order(1, dt.date(2014, 8, 1)), "last_edited_when": later}
    rebooked = {**line(2, 3, 5, Decimal("1.00")), "last_edited_when": later}
    root = make_store(spark, {
        "sales_orders": [order(1, day), moved, order(2, day), order(3, dt.date(2014, 9, 1))],
        "order_lines": [line(1, 1, 1, Decimal("7.00")), line(2, 2, 5, Decimal("1.00")), rebooked, line(3, 2, 1, Decimal("4.00"))],
    })
    got = totals.next_week_order_totals(spark, root, day="2014-06-30").collect()
    assert [(r["order_id"], r["total"]) for r in got] == [(2, Decimal("4.00"))]
    assert totals.order_total_for_order(spark, root, 3).first()["total"] == Decimal("5.00")


def test_append_checked_writes_nothing_on_a_clash(spark):
    path = tempfile.mkdtemp(prefix="stockroom-test-") + "/t"
    schema = "k long, v string"
    create_table(spark, path, spark.createDataFrame([], schema).schema)
    assert append_checked(spark.createDataFrame([(1, "a")], schema), path, ["k"]).accepted
    outcome = append_checked(spark.createDataFrame([(1, "b"), (2, "c")], schema), path, ["k"])
    assert not outcome.accepted and "already loaded" in outcome.reason
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a")]
    nulls = append_checked(spark.createDataFrame([(None, "x")], schema), path, ["k"])
    assert not nulls.accepted and "NULL" in nulls.reason


def test_customer_merge_ignores_order_and_repeats(spark, sf001):
    rows = spark.read.schema(schemas.CUSTOMERS).parquet(f"{sf001}/customers.parquet")
    old = rows.where(F.col("valid_from") < F.lit(dt.datetime(2015, 1, 1)))
    new = rows.where(F.col("valid_from") >= F.lit(dt.datetime(2015, 1, 1)))
    a = ingest.merge_customer_versions_into(spark, [new, old, new], tempfile.mkdtemp(prefix="stockroom-test-") + "/c")
    b = ingest.merge_customer_versions_into(spark, [old, new], tempfile.mkdtemp(prefix="stockroom-test-") + "/c")
    assert as_bag(a.collect()) == as_bag(b.collect())
    _, expected = duckdb_rows(sf001, reference_sql("merge_customer_versions"))
    assert as_bag(a.collect()) == as_bag(expected)


def test_order_stream_restart_changes_nothing(spark, sf001):
    work = tempfile.mkdtemp(prefix="stockroom-test-")
    first = streams.run_current_orders(spark, sf001, f"{work}/t", f"{work}/cp")
    n = first.count()
    again = streams.run_current_orders(spark, sf001, f"{work}/t", f"{work}/cp")
    assert again.count() == n
    _, expected = duckdb_rows(sf001, reference_sql("current_orders_stream"))
    assert as_bag(again.collect()) == as_bag(expected)


def test_fact_lineage_published_once_after_a_stopped_run(spark, sf001):
    wh = tempfile.mkdtemp(prefix="stockroom-test-")
    staged = warehouse.load_order_staging(spark, sf001, wh, lineage=8)
    n = staged.count()
    # A stopped run: part of the lineage written, nothing recorded.
    staged.limit(10).select(*warehouse.FACT_COLUMNS).write.partitionBy("lineage_key").parquet(f"{wh}/order_fact")
    assert warehouse.publish_lineage(spark, wh, 8)
    assert not warehouse.publish_lineage(spark, wh, 8)
    assert warehouse.read_order_fact(spark, wh).count() == n


def test_staging_amounts_reconcile_with_fact(spark, sf001):
    wh = tempfile.mkdtemp(prefix="stockroom-test-")
    staged = warehouse.load_order_staging(spark, sf001, wh, lineage=3)
    fact = warehouse.append_order_fact(spark, wh)
    def total(df):
        return df.agg(F.sum("total_including_tax")).first()[0]

    assert total(staged) == total(fact)
    assert fact.count() == staged.count()
    # Publishing the same lineage afterwards leaves one copy.
    warehouse.publish_lineage(spark, wh, 3)
    assert warehouse.read_order_fact(spark, wh).count() == staged.count()
    assert staged.where(F.char_length("description") > 100).count() == 0
