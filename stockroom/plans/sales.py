"""Sales reports: items sold, customers, salespeople and money by period.

Each job takes the Spark session and the folder of a store extract and
returns a lazy DataFrame; parameters have the defaults of the store's
standing reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.dates import as_date, in_year, month_start
from stockroom.functions.numeric import (
    TOTAL,
    gross_amount,
    net_amount,
    priced_total,
    tax_amount,
)
from stockroom.functions.text import contains_ci, like_ci, trimmed_length
from stockroom.plans.common import order_totals, zero_if_null
from stockroom.plans.model import Store


def item_units_sold_in_year(spark: SparkSession, root: str, year: int = 2013) -> DataFrame:
    """Units ordered per stock item over orders dated in ``year``."""
    s = Store.load(spark, root)
    orders = s.orders.where(in_year("order_date", year)).select("order_id")
    per_item = (
        s.order_lines.join(orders, "order_id", "left_semi")
        .groupBy("stock_item_id")
        .agg(F.sum("quantity").cast("long").alias("total_quantity"))
    )
    return per_item.join(s.stock_items.select("stock_item_id", "stock_item_name"), "stock_item_id").select(
        "stock_item_id", "stock_item_name", "total_quantity"
    )


def item_outers_purchased_in_year(spark: SparkSession, root: str, year: int = 2013) -> DataFrame:
    """Outer packs purchased per stock item over purchase orders dated in ``year``."""
    s = Store.load(spark, root)
    per_item = (
        s.purchase_order_lines.where(in_year("order_date", year))
        .groupBy("stock_item_id")
        .agg(F.sum("ordered_outers").cast("long").alias("total_quantity"))
    )
    return per_item.join(s.stock_items.select("stock_item_id", "stock_item_name"), "stock_item_id").select(
        "stock_item_id", "stock_item_name", "total_quantity"
    )


def _names_of_items_with_long_lines(items: DataFrame, lines: DataFrame, min_len: int) -> DataFrame:
    long_lines = lines.where(
        (trimmed_length("description") >= min_len) & (F.col("description") != "")
    ).select("stock_item_id")
    return items.join(long_lines, "stock_item_id", "left_semi").select("stock_item_name").distinct()


def items_with_long_purchase_descriptions(spark: SparkSession, root: str, min_len: int = 10) -> DataFrame:
    """Distinct item names with a purchase line description of ``min_len`` or more."""
    s = Store.load(spark, root)
    return _names_of_items_with_long_lines(s.stock_items, s.purchase_order_lines, min_len)


def items_with_long_sales_descriptions(spark: SparkSession, root: str, min_len: int = 10) -> DataFrame:
    """Distinct item names with an order line description of ``min_len`` or more."""
    s = Store.load(spark, root)
    return _names_of_items_with_long_lines(s.stock_items, s.order_lines, min_len)


def lapsed_customers(spark: SparkSession, root: str, cutoff="2016-01-01") -> DataFrame:
    """Customers who ordered before ``cutoff`` and never on or after it."""
    s = Store.load(spark, root)
    last = (
        s.orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
        .where(F.col("last_order_date") < F.lit(as_date(cutoff)))
    )
    return s.customers.join(last, "customer_id", "left_semi").select("customer_id", "customer_name")


def items_matching_pattern(spark: SparkSession, root: str, pattern: str = "%mug%") -> DataFrame:
    """Stock items whose whole name matches a LIKE pattern, ignoring case."""
    s = Store.load(spark, root)
    return s.stock_items.where(like_ci("stock_item_name", pattern)).select(
        "stock_item_id", "stock_item_name"
    )


def light_buyers_of_pattern(
    spark: SparkSession, root: str, pattern: str = "mug", year: int = 2016, below: int = 10
) -> DataFrame:
    """Customers with at least one and fewer than ``below`` matching order lines."""
    s = Store.load(spark, root)
    items = s.stock_items.where(contains_ci("stock_item_name", pattern)).select("stock_item_id")
    orders = s.orders.where(in_year("order_date", year)).select("order_id", "customer_id")
    counts = (
        s.order_lines.join(items, "stock_item_id", "left_semi")
        .select("order_id")
        .join(orders, "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("matching_lines"))
        .where((F.col("matching_lines") >= 1) & (F.col("matching_lines") < below))
    )
    people = s.people.select(
        F.col("person_id").alias("primary_contact_person_id"),
        F.col("full_name").alias("primary_person_name"),
    )
    return (
        s.customers.join(counts, "customer_id", "left_semi")
        .join(people, "primary_contact_person_id")
        .select("customer_name", "customer_id", "phone_number", "primary_person_name")
    )


def monthly_sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and net sales per delivery state and calendar month."""
    return sales_by_state(Store.load(spark, root))


def sales_by_state(s: Store) -> DataFrame:
    """Monthly sales per delivery state of any store, raw or published."""
    per_order = order_totals(s.order_lines)
    orders = (
        s.orders.where(F.col("order_date").isNotNull())
        .select("order_id", "customer_id", "order_date")
        .join(per_order, "order_id")
        .join(s.customer_states, "customer_id")
    )
    return (
        orders.groupBy(
            "state_province_id",
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
        )
        .agg(
            F.max("state_province_name").alias("state_province_name"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("units").cast("long").alias("units"),
            priced_total(F.col("net")).alias("net_amount"),
        )
    )


def salesperson_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, units and net sales per salesperson and month."""
    s = Store.load(spark, root)
    per_order = order_totals(s.order_lines)
    orders = (
        s.orders.where(F.col("order_date").isNotNull())
        .select("order_id", "salesperson_person_id", month_start("order_date").alias("month_start"))
        .join(per_order, "order_id", "left")
    )
    summary = orders.groupBy("salesperson_person_id", "month_start").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(zero_if_null("line_count")).cast("long").alias("lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        priced_total(F.col("net")).alias("net_amount"),
    )
    people = s.people.select(
        F.col("person_id").alias("salesperson_person_id"), F.col("full_name").alias("salesperson_name")
    )
    return summary.join(people, "salesperson_person_id", "left").select(
        "salesperson_person_id", "month_start", "salesperson_name", "orders", "lines", "units", "net_amount"
    )


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, lines, units, net sales, first and last order date."""
    s = Store.load(spark, root)
    per_order = order_totals(s.order_lines)
    per_customer = (
        s.orders.select("order_id", "customer_id", "order_date")
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(zero_if_null("line_count")).cast("long").alias("lines"),
            F.sum("units").cast("long").alias("units"),
            F.sum("net").cast(TOTAL).alias("net"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return s.customers.select("customer_id", "customer_name").join(per_customer, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        zero_if_null("orders").alias("orders"),
        zero_if_null("lines").alias("lines"),
        zero_if_null("units").alias("units"),
        F.coalesce("net", F.lit(0).cast(TOTAL)).alias("net_amount"),
        "first_order_date",
        "last_order_date",
    )


def top_salespeople_per_year(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` best-ranked salespeople per order year by net sales; ties share a rank."""
    s = Store.load(spark, root)
    per_order = order_totals(s.order_lines).where(F.col("priced_lines") > 0)
    net = (
        s.orders.where(F.col("order_date").isNotNull())
        .select("order_id", "salesperson_person_id", F.year("order_date").alias("year"))
        .join(per_order, "order_id")
        .groupBy("year", "salesperson_person_id")
        .agg(F.sum("net").cast(TOTAL).alias("net_amount"))
    )
    w = Window.partitionBy("year").orderBy(F.col("net_amount").desc())
    ranked = net.withColumn("sales_rank", F.rank().over(w)).where(F.col("sales_rank") <= k)
    people = s.people.select(
        F.col("person_id").alias("salesperson_person_id"), F.col("full_name").alias("salesperson_name")
    )
    return ranked.join(people, "salesperson_person_id", "left").select(
        "year", "salesperson_person_id", "salesperson_name", "net_amount", F.col("sales_rank").cast("int")
    )


def customer_order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days between each customer's consecutive distinct order dates.

    Orders are first reduced to distinct (customer, date) pairs, so even the
    busiest account contributes at most one row per calendar day to its
    window partition.
    """
    s = Store.load(spark, root)
    days = (
        s.orders.where(F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .join(s.customers.select("customer_id"), "customer_id", "left_semi")
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("order_date")
    prev = F.lag("order_date").over(w)
    return days.select(
        "customer_id",
        "order_date",
        prev.alias("previous_order_date"),
        F.datediff("order_date", prev).alias("gap_days"),
    )


def head_office_sales(spark: SparkSession, root: str) -> DataFrame:
    """Net sales per billed account and order year (one billing step)."""
    s = Store.load(spark, root)
    per_order = order_totals(s.order_lines)
    orders = (
        s.orders.where(F.col("order_date").isNotNull())
        .select("order_id", "customer_id", F.year("order_date").alias("year"))
        .join(s.customers.select("customer_id", "bill_to_customer_id"), "customer_id")
        .join(per_order.select("order_id", "net"), "order_id", "left")
    )
    summary = orders.groupBy("bill_to_customer_id", "year").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        priced_total(F.col("net")).alias("net_amount"),
    )
    names = s.customers.select(
        F.col("customer_id").alias("bill_to_customer_id"), F.col("customer_name").alias("head_office_name")
    )
    return summary.join(names, "bill_to_customer_id", "left").select(
        "bill_to_customer_id", "year", "head_office_name", "customers", "orders", "net_amount"
    )


def off_list_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """How often and how far order line prices depart from the item's list price."""
    s = Store.load(spark, root)
    items = s.stock_items.select("stock_item_id", F.col("unit_price").alias("list_price"))
    lines = s.order_lines.where(F.col("unit_price").isNotNull()).select("stock_item_id", "unit_price")
    per_item = lines.groupBy("stock_item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    # Price-level counts are joined with the list price before the ratio is
    # taken; lines of one item at one price collapse into one row first.
    by_price = lines.groupBy("stock_item_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    stats = (
        by_price.join(items, "stock_item_id")
        .groupBy("stock_item_id", "list_price")
        .agg(
            F.sum(F.when(F.col("unit_price") != F.col("list_price"), F.col("n")).otherwise(0))
            .cast("long")
            .alias("off_price_lines"),
            (
                F.sum(F.col("n") * F.try_divide(F.col("unit_price").cast("double"), F.col("list_price").cast("double")))
                / F.sum("n")
            ).alias("avg_ratio"),
        )
    )
    return stats.join(per_item, "stock_item_id").select(
        "stock_item_id",
        "list_price",
        "lines",
        "off_price_lines",
        "min_price",
        "max_price",
        F.when(F.col("list_price") != 0, F.col("avg_ratio")).alias("avg_ratio"),
    )


def tax_summary_by_rate(spark: SparkSession, root: str) -> DataFrame:
    """Net, tax and gross sales per order year and tax rate, rounded per line."""
    s = Store.load(spark, root)
    orders = s.orders.where(F.col("order_date").isNotNull()).select(
        "order_id", F.year("order_date").alias("year")
    )
    lines = s.order_lines.where(F.col("unit_price").isNotNull()).join(orders, "order_id")
    return lines.groupBy("year", "tax_rate").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(net_amount("quantity", "unit_price")).cast(TOTAL).alias("total_excluding_tax"),
        F.sum(tax_amount("quantity", "unit_price", "tax_rate")).cast(TOTAL).alias("tax_amount"),
        F.sum(gross_amount("quantity", "unit_price", "tax_rate")).cast(TOTAL).alias("total_including_tax"),
    )

