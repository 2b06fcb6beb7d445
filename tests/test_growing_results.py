"""Running totals, ledgers, statements and other results that must not depend on how large a group is."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from compare import as_bag, duckdb_rows
from store import make_store
from stockroom.operators.running import running_totals
from stockroom.plans import contacts, document_profile, ledger, published, reach, statements
from stockroom.plans.common import order_totals
from stockroom.plans.model import Store
from stockroom.session import new_work_dir

D, T = dt.date, dt.datetime


def test_running_totals_of_one_huge_and_many_small_groups(spark):
    draw = random.Random(4)
    rows = [(1 if i % 3 else draw.randrange(2, 40), i, draw.randrange(-5, 9)) for i in range(3000)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "g int, at int, v int").repartition(5)
    grouped = running_totals(table, ["g"], ["at"], ["v"])
    seen, expected = defaultdict(int), {}
    for g, at, v in sorted(rows, key=lambda row: row[1]):
        expected[at] = seen[g]
        seen[g] += v
    assert {r["at"]: r["v_before"] for r in grouped.collect()} == expected
    whole = {r["at"]: r["v_before"] for r in running_totals(table, [], [F.desc("at")], ["v"]).collect()}
    assert whole == {at: sum(v for _, later, v in rows if later > at) for _, at, _ in rows[:200]} | {
        at: before for at, before in whole.items() if at not in {row[1] for row in rows[:200]}
    }
    assert running_totals(table.where("false"), ["g"], ["at"], ["v"]).collect() == []


def order(i, day, edited, customer=1):
    return {"order_id": i, "customer_id": customer, "order_date": day, "last_edited_when": edited}


def line(i, order_id, quantity, edited, item=1):
    return {"order_line_id": i, "order_id": order_id, "stock_item_id": item, "quantity": quantity, "unit_price": Decimal(2), "last_edited_when": edited}


def test_a_late_edit_is_booked_in_its_own_month_and_only_once(spark):
    root = make_store(spark, {
        # The order moves from January to February in April; its line is changed in March.
        "sales_orders": [order(1, D(2014, 1, 5), T(2014, 1, 5)), order(1, D(2014, 2, 5), T(2014, 4, 1))],
        "order_lines": [line(1, 1, 3, T(2014, 1, 5)), line(1, 1, 5, T(2014, 3, 31, 23, 59))],
    })
    book, s = ledger.SalesLedger(spark, new_work_dir(spark, "ledger")), Store.load(spark, root)
    jan, feb, mar, apr = (D(2014, m, 1) for m in range(1, 5))
    entries = lambda: sorted((r["posting_month"], r["sales_month"], r["units_change"], int(r["net_change"])) for r in book.entries.read().collect())
    balances = lambda: {r["sales_month"]: r["units"] for r in book.balances.read().collect() if r["units"]}
    book.post(s, jan, mar)
    assert (entries(), balances()) == ([(jan, jan, 3, 6), (mar, jan, 2, 4)], {jan: 5})
    for _ in range(2):
        book.post(s, apr, apr)
        assert entries() == [(jan, jan, 3, 6), (mar, jan, 2, 4), (apr, jan, -5, -10), (apr, feb, 5, 10)]
        assert balances() == {feb: 5}


def test_stored_customer_sets_answer_any_run_of_months(spark, sf001):
    sets = reach.write_customer_sets(spark, sf001, new_work_dir(spark, "sets"))
    got = reach.customers_between(sets, "2014-02-01", "2014-06-01").collect()
    _, expected = duckdb_rows(sf001, """
        WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
        l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
        SELECT stock_item_id, count(DISTINCT customer_id) FROM l JOIN o USING (order_id) JOIN stock_items USING (stock_item_id)
        WHERE order_date >= DATE '2014-02-01' AND order_date < DATE '2014-07-01' GROUP BY 1""")
    assert as_bag(got) == as_bag(expected)


def test_statement_pages_carry_their_sums(spark):
    invoice = lambda i, day, credit=False, account=1: {
        "invoice_id": i, "customer_id": 2, "bill_to_customer_id": account, "invoice_date": D(2014, 1, day), "is_credit_note": credit}
    root = make_store(spark, {
        "customers": [{"customer_id": 1, "customer_name": "Old name", "valid_from": T(2013, 1, 1)}, {"customer_id": 1, "customer_name": "Name", "valid_from": T(2014, 1, 1)}],
        "invoices": [invoice(5, 1), invoice(4, 2), invoice(3, 2, credit=True), invoice(2, 30), invoice(1, 31), invoice(1, 31), invoice(9, 1, account=7)],
        "invoice_lines": [{"invoice_line_id": 10 + i, "invoice_id": i, "extended_price": Decimal(i)} for i in (1, 1, 3, 4, 5)],
    })
    pages = {(r["bill_to_customer_id"], r["page"]): r for r in statements.account_statements(spark, root, per_page=2).collect()}
    listed = {key: [doc["invoice_id"] for doc in json.loads(r["document"])] for key, r in pages.items()}
    assert listed == {(1, 1): [5, 3], (1, 2): [4, 2], (1, 3): [1], (7, 1): [9]}
    assert [(int(pages[1, n]["brought_forward"]), int(pages[1, n]["carried_forward"])) for n in (1, 2, 3)] == [(0, 2), (2, 6), (6, 7)]
    assert (pages[1, 1]["account_name"], pages[7, 1]["account_name"]) == ("Name", None)
    assert json.loads(pages[7, 1]["document"])[0]["il"] == []


def test_document_profile_equals_a_plain_walk(spark):
    # Made-up documents, some deliberately damaged.
    bodies = ['{"a":[1,{"b":null},{"b":"x"}],"A":true,"c.d":{}}', "[[],[1.5]]", '"text"', " null ", "{", '{"a":1} {"a":2}', '{"a":[1,2]}', "", '{"a":1,"a":2}']
    root = make_store(spark, {"invoices": [{"invoice_id": i, "returned_delivery_data": body} for i, body in enumerate(bodies)] + [{"invoice_id": 0, "returned_delivery_data": bodies[0]}]})
    values = Counter()
    names = {type(None): "null", bool: "boolean", str: "string", list: "array", dict: "object", int: "number", float: "number"}

    def walk(i, path, value):
        values[path, names[type(value)], i] += 1
        inner = [("[]", v) for v in value] if isinstance(value, list) else [(f".{k}", v) for k, v in value.items()] if isinstance(value, dict) else []
        for step, v in inner:
            walk(i, path + step, v)

    for i, body in enumerate(bodies[:-1]):
        try:
            walk(i, "$", json.loads(body))
        except ValueError:
            values["$", "malformed", i] += 1
    values["$", "object", len(bodies) - 1] += 1
    expected = {key: (sum(k[:2] == key for k in values), sum(n for k, n in values.items() if k[:2] == key)) for key in {k[:2] for k in values}}
    documents = document_profile.load_documents(spark, root, new_work_dir(spark, "documents"))
    assert {(r["path"], r["type"]): (r["documents"], r["occurrences"]) for r in document_profile.member_profile(documents).collect()} == expected
    assert sorted(map(tuple, document_profile.malformed_documents(documents).collect())) == [("invoices", 4), ("invoices", 5), ("invoices", 7)]


def test_contacts_differ_by_accent_but_not_by_case_or_trailing_space(spark):
    person = lambda i, name, email, phone=None, since=2013: {
        "person_id": i, "full_name": name, "email_address": email, "phone_number": phone, "is_employee": i == 3, "valid_from": T(since, 1, 1)}
    root = make_store(spark, {
        "people": [person(1, "Zoé Ash", "Z@x"), person(2, "ZOÉ ASH  ", "z@X ", "new", 2015), person(3, "Zoé ash", "z@x", "old"), person(4, "Zoe Ash", "z@x"),
                   person(5, "Kim", None), person(6, "Kim", None)],
        "customers": [{"customer_id": 1, "primary_contact_person_id": 2, "alternate_contact_person_id": 3, "valid_from": T(2013, 1, 1)}],
    })
    rows = {r["contact_id"]: tuple(r)[1:] for r in contacts.merged_contacts(spark, root).collect()}
    assert rows[1] == ("Zoé Ash", 3, "new", True, 1, 0)
    assert set(rows) == {1, 4, 5, 6}


def test_published_orders_meet_their_lines_without_a_shuffle(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        store = published.publish_orders(spark, sf001, new_work_dir(spark, "published"), "test_published", buckets=4)
        joined = store.orders.join(order_totals(store.order_lines), "order_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        raw = Store.load(spark, sf001)
        assert joined.count() == raw.orders.join(order_totals(raw.order_lines), "order_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    files = list(Path(f"{store.spark.sql('DESCRIBE EXTENDED test_published_orders').where(F.col('col_name') == 'Location').first()['data_type']}".removeprefix("file:")).glob("*.parquet"))
    assert len(files) == 4
