"""Invoiced value against credit limits and against what was ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.numeric import TOTAL, priced_total
from stockroom.plans.model import Store
from stockroom.plans.totals import orders_with_totals


def customer_credit_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced value that each customer has not yet received, and what that leaves of the credit limit."""
    s = Store.load(spark, root)
    # Copies of an invoice are equal, so the filter may come first and reach the scan.
    waiting = (
        s.raw.invoices.where(F.col("confirmed_delivery_time").isNull() & ~F.col("is_credit_note"))
        .select("invoice_id", "customer_id")
        .distinct()
    )
    values = s.invoice_lines.groupBy("invoice_id").agg(F.sum("extended_price").alias("value"))
    exposure = waiting.join(values, "invoice_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_invoices"), priced_total(F.col("value")).alias("exposure")
    )
    owed = F.coalesce("exposure", F.lit(0)).cast(TOTAL)
    return s.customers.join(exposure, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "is_on_credit_hold",
        "credit_limit",
        F.coalesce("open_invoices", F.lit(0)).cast("long").alias("open_invoices"),
        owed.alias("exposure"),
        (F.col("credit_limit") - owed).cast(TOTAL).alias("credit_left"),
    )


def register_order_total(spark: SparkSession, root: str) -> None:
    """Offer ``order_total(order_id)`` to SQL: the order's total before tax, or no row without lines."""
    s = Store.load(spark, root)
    orders_with_totals(s.orders, s.order_lines).select("order_id", "total").createOrReplaceTempView("order_totals")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION order_total(wanted BIGINT)
        RETURNS TABLE (order_id BIGINT, total DECIMAL(38,2))
        RETURN SELECT order_id, total FROM order_totals WHERE order_id = wanted
    """)


def invoiced_value_check(spark: SparkSession, root: str) -> DataFrame:
    """Ordered and invoiced value before tax of every invoiced order."""
    s = Store.load(spark, root)
    register_order_total(spark, root)
    invoices = s.raw.invoices.where(~F.col("is_credit_note")).select("invoice_id", "order_id").distinct()
    values = s.invoice_lines.groupBy("invoice_id").agg(F.sum(F.col("extended_price") - F.col("tax_amount")).alias("value"))
    invoiced = invoices.join(values, "invoice_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("invoices"), priced_total(F.col("value")).alias("invoiced_net")
    )
    return spark.sql(
        """
        SELECT i.order_id, t.total AS ordered_net, i.invoices, i.invoiced_net,
               CAST(i.invoiced_net - t.total AS DECIMAL(38,2)) AS difference
        FROM {invoiced} i LEFT JOIN LATERAL order_total(i.order_id) t
        """,
        invoiced=invoiced,
    )
