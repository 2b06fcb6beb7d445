"""Loads, matches and views on small rows made up for these tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from store import make_store
from stockroom.functions.dates import OPEN_END
from stockroom.plans import  order_load, receivables, reports
from stockroom.session import new_work_dir

D, T = dt.date, dt.datetime


def customer(valid_from, city):
    return {"customer_id": 1, "customer_name": "Shop", "bill_to_customer_id": 1, "delivery_city_id": city, "valid_from": valid_from}


def order(order_id, day, picker=None):
    return {"order_id": order_id, "customer_id": 1, "salesperson_person_id": 7, "picked_by_person_id": picker,
            "order_date": day, "last_edited_when": T(2016, 1, 1)}


def line(line_id, order_id, price=Decimal("2.00"), description="thing"):
    return {"order_line_id": line_id, "order_id": order_id, "stock_item_id": 1, "quantity": 3, "unit_price": price,
            "description": description, "tax_rate": Decimal("15.000"), "last_edited_when": T(2016, 1, 1)}


@pytest.fixture(scope="module")
def root(spark):
    city = {"city_id": 5, "city_name": "Here", "country_id": 1}
    return make_store(spark, {
        "customers": [customer(T(2014, 1, 1), 5), customer(T(2015, 1, 1, 12), 6)],
        "cities": [
            {**city, "valid_from": T(2013, 1, 1), "valid_to": T(2014, 6, 1)},
            {**city, "valid_from": T(2014, 5, 1), "valid_to": OPEN_END},
        ],
        "people": [{"person_id": 7, "full_name": "Seller", "is_employee": True, "valid_from": T(2013, 1, 1)}],
        "stock_items": [{"stock_item_id": 1, "stock_item_name": "Mug", "valid_from": T(2013, 1, 1)}],
        "sales_orders": [order(1, D(2014, 5, 15), 7), order(2, D(2015, 1, 1)), order(3, D(2013, 5, 1)), order(4, None)],
        "order_lines": [line(1, 1), line(2, 2, None), line(3, 3), line(4, 4), line(5, 1, description="x" * 101), line(6, 99)],
    })


def test_each_order_line_is_loaded_once_with_the_versions_of_its_day(spark, root):
    warehouse = new_work_dir(spark, "warehouse")
    order_load.load_order_lines(spark, root, warehouse)
    rows = {r["order_line_id"]: r for r in order_load.load_order_lines(spark, root, warehouse, lineage=9).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    # Both city versions hold on the day of order 1; the later one counts.
    assert (rows[1]["city_valid_from"], rows[1]["customer_valid_from"]) == (T(2014, 5, 1), T(2014, 1, 1))
    assert rows[1]["picker_key"] == rows[1]["salesperson_key"] is not None
    assert (rows[1]["total_including_tax"], rows[1]["lineage_key"]) == (Decimal("6.90"), 9)
    # The customer moved on the day of order 2, to a city that isn't known; nobody has picked it.
    assert (rows[2]["customer_valid_from"], rows[2]["city_id"], rows[2]["city_key"]) == (T(2015, 1, 1, 12), 6, None)
    assert (rows[2]["picker_id"], rows[2]["picker_key"], rows[2]["total_excluding_tax"]) == (None, None, None)
    for early_or_undated in (rows[3], rows[4]):
        assert (early_or_undated["customer_key"], early_or_undated["city_id"], early_or_undated["customer_id"]) == (None, None, 1)
    assert order_load.load_order_lines(spark, root, warehouse).count() == 4


def test_order_total_in_sql_has_no_row_without_lines(spark, root):
    receivables.register_order_total(spark, root)
    totals = lambda i: [tuple(r) for r in spark.sql(f"SELECT * FROM order_total({i})").collect()]
    assert (totals(1), totals(2), totals(50)) == ([(1, Decimal("12.00"))], [(2, None)], [])


def test_both_report_views_agree(spark, sf001):
    rows = reports.sales_report_views(spark, sf001)
    assert rows.where("view_name = 'year_group_units'").count() == 50
    both = rows.groupBy("stock_group", "year").agg(F.count("*").alias("views"), F.countDistinct("units").alias("values"))
    assert both.where("views = 2").count() > 0
    assert both.where("values != 1").count() == 0
