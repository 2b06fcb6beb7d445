"""Approximate and learned outputs against exact answers; plan shape checks."""

import math

from pyspark.sql import functions as F

from stockroom.plans import approx, contacts, delivery, learning, sales, stock, totals
from stockroom.plans.model import Store


def test_distinct_customer_estimates_within_bounds(spark, sf001):
    s = Store.load(spark, sf001)
    exact = {
        r["stock_item_id"]: r["n"]
        for r in s.order_lines.join(s.item_ids, "stock_item_id", "left_semi")
        .join(s.orders.select("order_id", "customer_id"), "order_id")
        .groupBy("stock_item_id").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    est = {r["stock_item_id"]: r["approx_customers"] for r in approx.approx_distinct_customers_per_item(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= max(0.05 * exact[k], 2) for k in exact)


def test_quantiles_are_terms_near_the_exact_rank(spark, sf001):
    terms = delivery.delivery_terms(Store.load(spark, sf001)).where(F.col("term").isNotNull())
    by_state = {}
    for r in terms.select("state_id", "term").collect():
        by_state.setdefault(r["state_id"], []).append(r["term"])
    for r in approx.approx_delivery_days_quantiles(spark, sf001).collect():
        values = sorted(by_state[r["state_id"]])
        n = len(values)
        assert r["terms"] == n
        for q, got in ((0.5, r["median_days"]), (0.9, r["p90_days"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack + 1


def test_delivery_model_beats_the_mean_on_held_out_invoices(spark, sf001):
    every = learning.delivery_days_model(spark, sf001).collect()
    assert len(every) == Store.load(spark, sf001).invoices.count() and all(r["predicted_days"] is not None for r in every)
    scored = [r for r in every if r["held_out"] and r["actual_days"] is not None]
    actual = [r["actual_days"] for r in scored]
    mean = sum(actual) / len(actual)
    model_err = sum((r["predicted_days"] - r["actual_days"]) ** 2 for r in scored)
    base_err = sum((a - mean) ** 2 for a in actual)
    assert scored and model_err < base_err


def test_lapse_scores_rank_held_out_customers(spark, sf001):
    s = Store.load(spark, sf001)
    import datetime as dt

    cutoff = dt.date(2016, 1, 1)
    rows = learning.lapse_training_rows(s, [dt.date(2014, 1, 1), dt.date(2015, 1, 1)])
    model = learning.lapse_pipeline().fit(rows)
    test = learning.lapse_training_rows(s, [cutoff])
    scored = model.transform(test).select("label", learning.vector_to_array("probability")[1].alias("p")).collect()
    pos = [r["p"] for r in scored if r["label"] == 1.0]
    neg = [r["p"] for r in scored if r["label"] == 0.0]
    if pos and neg:
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert wins / (len(pos) * len(neg)) > 0.5
    scores = learning.customer_lapse_scores(spark, sf001).collect()
    assert len(scores) == s.customers.count() and all(0.0 <= r["lapse_score"] <= 1.0 for r in scores)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_or_nested_loop_joins(spark, sf001):
    for job in (contacts.contact_directory, sales.monthly_sales_by_state, delivery.order_details_for_day,
                stock.stock_group_balance, sales.light_buyers_of_pattern):
        plan = plan_text(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_year_filter_reaches_the_purchase_scan(spark, sf001):
    df = sales.item_outers_purchased_in_year(spark, sf001, year=2013)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_filters_reach_the_scans_of_versioned_tables(spark, sf001):
    one_order = plan_text(totals.order_total_for_order(spark, sf001, order_id=1))
    assert "EqualTo(order_id,1)" in one_order
    assert "EqualTo(order_date,2014-07-01)" in plan_text(delivery.order_details_for_day(spark, sf001, day="2014-07-01"))
