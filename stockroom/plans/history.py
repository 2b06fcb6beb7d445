"""What was known when: prices in force by month, and closed months restated by late edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.dates import month_start
from stockroom.functions.numeric import TOTAL, line_amount, priced_total
from stockroom.plans.model import Store


def stock_item_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Prices that order lines carried, per stock item and order month, beside the list price."""
    s = Store.load(spark, root)
    lines = s.order_lines.where(F.col("unit_price").isNotNull()).select("order_id", "stock_item_id", "quantity", "unit_price")
    orders = s.orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    prices = (
        lines.join(orders, "order_id")
        .groupBy("stock_item_id", month_start("order_date").alias("month_start"), "unit_price")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    items = s.stock_items.select("stock_item_id", F.col("unit_price").alias("list_price"))
    return prices.join(items, "stock_item_id").select(
        "stock_item_id", "month_start", "unit_price", "list_price", "lines", "units", "first_order_date", "last_order_date"
    )


def _with_replacement(versions: DataFrame, key: str) -> DataFrame:
    """Add ``replaced``, the time of the next version; of exact copies all but one are replaced at once."""
    return versions.withColumn("replaced", F.lead("last_edited_when").over(Window.partitionBy(key).orderBy("last_edited_when")))


def _known_at(side: str, moment: Column) -> Column:
    replaced = F.col(f"{side}.replaced")
    return (F.col(f"{side}.last_edited_when") < moment) & (replaced.isNull() | (replaced >= moment))


def closed_month_restatements(spark: SparkSession, root: str, days: int = 5) -> DataFrame:
    """Order lines and sales of each month as known when it closed, and as known now.

    A month closes ``days`` days into the next one.  Each version of an order
    or line holds from its edit to the next, so one join tells both states.
    """
    raw = Store.load(spark, root).raw
    month = month_start("order_date")
    orders = (
        _with_replacement(raw.sales_orders.select("order_id", "order_date", "last_edited_when"), "order_id")
        .where(F.col("order_date").isNotNull())
        .withColumns({"month_start": month, "closes": F.date_add(F.add_months(month, 1), days).cast("timestamp_ntz")})
    )
    lines = _with_replacement(
        raw.order_lines.select("order_line_id", "order_id", "quantity", "unit_price", "last_edited_when"), "order_line_id"
    )
    closes, amount = F.col("closes"), line_amount("quantity", "unit_price")
    states = (
        lines.alias("l")
        .join(orders.alias("o"), "order_id")
        .select(
            "month_start",
            amount.alias("amount"),
            (_known_at("l", closes) & _known_at("o", closes)).alias("then"),
            (F.col("l.replaced").isNull() & F.col("o.replaced").isNull()).alias("now"),
        )
        .where("then OR now")
    )
    months = states.groupBy("month_start").agg(
        F.count_if("then").alias("closed_lines"),
        priced_total(F.when(F.col("then"), F.col("amount"))).alias("closed_net"),
        F.count_if("now").alias("current_lines"),
        priced_total(F.when(F.col("now"), F.col("amount"))).alias("current_net"),
    )
    return months.withColumn("net_change", (F.col("current_net") - F.col("closed_net")).cast(TOTAL))
