"""Invoicing and delivery reports: delivery times, lateness, reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import as_date, days_between, in_year
from stockroom.functions.numeric import int_mean
from stockroom.functions.text import concat_skip_null, fold
from stockroom.plans.common import zero_if_null
from stockroom.plans.model import Store


def items_not_invoiced_in_states(
    spark: SparkSession,
    root: str,
    year: int = 2014,
    states: Sequence[str] = ("Halvoria", "Brenmark"),
) -> DataFrame:
    """Stock items never invoiced in ``year`` to customers delivered in ``states``."""
    s = Store.load(spark, root)
    wanted = [st.rstrip(" ").lower() for st in states]
    state_customers = s.customer_states.where(fold("state_province_name").isin(wanted)).select("customer_id")
    invoices = (
        s.invoices.where(in_year("invoice_date", year))
        .select("invoice_id", "customer_id")
        .join(state_customers, "customer_id", "left_semi")
        .select("invoice_id")
    )
    excluded = s.invoice_lines.select("invoice_id", "stock_item_id").join(invoices, "invoice_id", "left_semi")
    return s.stock_items.join(excluded, "stock_item_id", "left_anti").select("stock_item_id", "stock_item_name")


def delivery_terms(s: Store) -> DataFrame:
    """One row per distinct invoice with its order date, delivery state and
    whole days from order to confirmed delivery (``term``, may be NULL)."""
    orders = s.orders.select("order_id", "order_date")
    return (
        s.invoices.select("invoice_id", "order_id", "customer_id", "confirmed_delivery_time")
        .join(orders, "order_id")
        .join(s.customer_states.select("customer_id", "state_province_id"), "customer_id")
        .select(
            "invoice_id",
            "order_date",
            F.col("state_province_id").alias("state_id"),
            days_between(F.col("order_date"), F.col("confirmed_delivery_time")).alias("term"),
        )
    )


def delivery_days_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Integer mean of days from order to confirmed delivery per delivery state."""
    terms = delivery_terms(Store.load(spark, root))
    return terms.groupBy("state_id").agg(int_mean(F.col("term")).alias("avg_days"))


def delivery_days_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    """Integer mean delivery days per delivery state and order month, years pooled."""
    terms = delivery_terms(Store.load(spark, root))
    return (
        terms.groupBy("state_id", F.month("order_date").alias("month"))
        .agg(int_mean(F.col("term")).alias("avg_days"))
        .orderBy(F.col("state_id").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Invoices delivered after their order's expected delivery date."""
    s = Store.load(spark, root)
    orders = s.orders.where(F.col("expected_delivery_date").isNotNull()).select(
        "order_id", "expected_delivery_date"
    )
    return (
        s.invoices.where(F.col("confirmed_delivery_time").isNotNull())
        .select("invoice_id", "order_id", F.to_date("confirmed_delivery_time").alias("delivered_date"))
        .join(orders, "order_id")
        .where(F.col("delivered_date") > F.col("expected_delivery_date"))
        .select(
            "invoice_id",
            "order_id",
            "expected_delivery_date",
            "delivered_date",
            F.datediff("delivered_date", "expected_delivery_date").alias("days_late"),
        )
    )


def picking_lag_by_picker(spark: SparkSession, root: str) -> DataFrame:
    """Orders picked and whole days from order to picking completion, per picker."""
    s = Store.load(spark, root)
    picked = s.orders.where(
        F.col("picked_by_person_id").isNotNull()
        & F.col("order_date").isNotNull()
        & F.col("picking_completed_when").isNotNull()
    ).select("picked_by_person_id", days_between(F.col("order_date"), F.col("picking_completed_when")).alias("lag"))
    per_picker = picked.groupBy("picked_by_person_id").agg(
        F.count(F.lit(1)).alias("orders"),
        int_mean(F.col("lag")).alias("avg_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )
    people = s.people.select(F.col("person_id").alias("picked_by_person_id"), F.col("full_name").alias("picker_name"))
    return per_picker.join(people, "picked_by_person_id", "left").select(
        "picked_by_person_id", "picker_name", "orders", "avg_lag_days", "max_lag_days"
    )


def order_details_for_day(spark: SparkSession, root: str, day="2014-07-01") -> DataFrame:
    """Line-level delivery details of one day's orders (postal geography)."""
    s = Store.load(spark, root)
    orders = s.orders_where(F.col("order_date") == F.lit(as_date(day)))
    lines = (
        s.lines_of(orders)
        .select("order_id", "stock_item_id", "quantity")
        .join(s.stock_items.select("stock_item_id", "stock_item_name"), "stock_item_id")
    )
    invoices = s.invoices.select("invoice_id", "order_id", "customer_id", "contact_person_id")
    customers = s.customers.select(
        "customer_id",
        "customer_name",
        F.col("phone_number").alias("customer_phone"),
        "postal_city_id",
        concat_skip_null("delivery_address_line1", "delivery_address_line2").alias("delivery_address"),
    )
    cities = s.cities.select(
        F.col("city_id").alias("postal_city_id"),
        "city_name",
        F.col("state_province_name").alias("state_name"),
        "country_id",
    )
    countries = s.countries.select("country_id", "country_name")
    people = s.people.select(F.col("person_id").alias("contact_person_id"), F.col("phone_number").alias("contact_phone"))
    return (
        lines.join(invoices, "order_id")
        .join(customers, "customer_id")
        .join(cities, "postal_city_id")
        .join(countries, "country_id")
        .join(people, "contact_person_id")
        .select(
            "stock_item_name",
            "delivery_address",
            "state_name",
            "city_name",
            "country_name",
            "customer_name",
            "customer_phone",
            "quantity",
            "contact_phone",
        )
    )


def order_invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ordered against invoiced units per order, classified."""
    s = Store.load(spark, root)
    ordered = s.order_lines.groupBy("order_id").agg(F.sum("quantity").alias("ordered_units"))
    invoice_units = s.invoice_lines.groupBy("invoice_id").agg(F.sum("quantity").alias("units"))
    invoiced = (
        s.invoices.select("invoice_id", "order_id")
        .join(invoice_units, "invoice_id", "left")
        .groupBy("order_id")
        .agg(
            F.countDistinct("invoice_id").alias("invoices"),
            F.sum("units").alias("invoiced_units"),
        )
    )
    both = (
        ordered.join(invoiced, "order_id", "full")
        .join(s.orders.select("order_id"), "order_id", "left_semi")
        .select(
            "order_id",
            zero_if_null("ordered_units").alias("ordered_units"),
            zero_if_null("invoices").alias("invoices"),
            zero_if_null("invoiced_units").alias("invoiced_units"),
        )
    )
    status = (
        F.when(F.col("invoices") == 0, "not invoiced")
        .when(F.col("invoiced_units") < F.col("ordered_units"), "short")
        .when(F.col("invoiced_units") == F.col("ordered_units"), "matched")
        .otherwise("over")
    )
    return both.withColumn("status", status)


def orders_with_multiple_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Orders invoiced more than once."""
    s = Store.load(spark, root)
    return (
        s.raw.invoices.select("order_id", "invoice_id")
        .groupBy("order_id")
        .agg(F.countDistinct("invoice_id").alias("n"))
        .where(F.col("n") >= 2)
        .select("order_id")
    )
