"""Stock reports: purchases against sales, stock groups, movements, pivots.

Line-level data is always aggregated per stock item (and period) before it
meets the item-to-group bridge, so the many-to-many expansion runs over
item totals, never over lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.dates import as_date, in_year, month_start
from stockroom.functions.numeric import int_mean
from stockroom.operators.pivot import pivot_filled
from stockroom.plans.common import zero_if_null
from stockroom.plans.model import Store

# The stock groups of the year-by-group report, in report column order.
REPORT_GROUPS = (
    "Desk Gadgets",
    "Travel Goods",
    "Kitchen Mugs",
    "Party Supplies",
    "Garden Tools",
    "Outdoor Apparel",
    "Warm Socks",
    "Packing Supplies",
    "Plush Toys",
    "Tie-Dye Tops",
)
REPORT_YEARS = (2013, 2014, 2015, 2016, 2017)


def _sold_in_year(s: Store, year: int) -> DataFrame:
    orders = s.orders.where(in_year("order_date", year)).select("order_id")
    return (
        s.order_lines.join(orders, "order_id", "left_semi")
        .join(s.item_ids, "stock_item_id", "left_semi")
        .groupBy("stock_item_id")
        .agg(F.sum("quantity").cast("long").alias("sold"))
    )


def _purchased_in_year(s: Store, year: int, in_units: bool) -> DataFrame:
    """Outers (or units) purchased per existing item on purchase orders of ``year``."""
    items = s.stock_items.select("stock_item_id", "quantity_per_outer")
    per_item = (
        s.purchase_order_lines.where(in_year("order_date", year))
        .groupBy("stock_item_id")
        .agg(F.sum("ordered_outers").alias("outers"))
    )
    factor = F.col("quantity_per_outer") if in_units else F.lit(1)
    return per_item.join(items, "stock_item_id").select(
        "stock_item_id", (F.col("outers") * factor).cast("long").alias("purchased")
    )


def overstocked_items_as_written(spark: SparkSession, root: str, year: int = 2015) -> DataFrame:
    """Items with more outers purchased than units sold in ``year``; both sides required."""
    s = Store.load(spark, root)
    sold = _sold_in_year(s, year)
    purchased = _purchased_in_year(s, year, in_units=False)
    return (
        sold.join(purchased, "stock_item_id")
        .where(F.col("sold") < F.col("purchased"))
        .select(
            F.col("stock_item_id").alias("sold_id"),
            F.col("sold").alias("sold_quantity"),
            F.col("stock_item_id").alias("purchased_id"),
            F.col("purchased").alias("purchased_quantity"),
        )
    )


def overstocked_items(spark: SparkSession, root: str, year: int = 2015) -> DataFrame:
    """Items whose purchased units exceed sold units in ``year``, a missing side read as 0."""
    s = Store.load(spark, root)
    sold = _sold_in_year(s, year)
    purchased = _purchased_in_year(s, year, in_units=True)
    return (
        s.item_ids.join(sold, "stock_item_id", "left")
        .join(purchased, "stock_item_id", "left")
        .select("stock_item_id", zero_if_null("sold").alias("sold_units"), zero_if_null("purchased").alias("purchased_units"))
        .where(F.col("sold_units") < F.col("purchased_units"))
    )


def _group_balance(s: Store, in_units: bool) -> DataFrame:
    sold = s.order_lines.groupBy("stock_item_id").agg(
        F.sum("quantity").alias("sold"), F.count(F.lit(1)).alias("sold_lines")
    )
    items = s.stock_items.select("stock_item_id", "quantity_per_outer")
    purchased = (
        s.purchase_order_lines.groupBy("stock_item_id")
        .agg(F.sum("ordered_outers").alias("outers"), F.count(F.lit(1)).alias("purchased_lines"))
        .join(items, "stock_item_id")
        .select(
            "stock_item_id",
            "purchased_lines",
            (F.col("outers") * (F.col("quantity_per_outer") if in_units else F.lit(1))).alias("purchased"),
        )
    )
    per_group = (
        s.item_groups.join(sold, "stock_item_id", "left")
        .join(purchased, "stock_item_id", "left")
        .groupBy(F.col("stock_group").alias("group_name"))
        .agg(
            F.sum("sold").cast("long").alias("sold"),
            F.sum("purchased").cast("long").alias("purchased"),
            F.sum("sold_lines").alias("sold_lines"),
            F.sum("purchased_lines").alias("purchased_lines"),
        )
        .where((F.col("sold_lines") > 0) & (F.col("purchased_lines") > 0))
    )
    return per_group.select(
        "group_name", "sold", "purchased", (F.col("purchased") - F.col("sold")).alias("remaining_stock")
    )


def stock_group_balance_as_written(spark: SparkSession, root: str) -> DataFrame:
    """All-time purchased outers minus sold units per stock group having both."""
    return _group_balance(Store.load(spark, root), in_units=False)


def stock_group_balance(spark: SparkSession, root: str) -> DataFrame:
    """All-time purchased units minus sold units per stock group having both."""
    return _group_balance(Store.load(spark, root), in_units=True)


def item_stock_movement_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly units received and sold per item with a running balance."""
    s = Store.load(spark, root)
    items = s.stock_items.select("stock_item_id", "quantity_per_outer")
    received = (
        s.purchase_order_lines.where(F.col("last_receipt_date").isNotNull())
        .groupBy("stock_item_id", month_start("last_receipt_date").alias("month_start"))
        .agg(F.sum("received_outers").alias("outers"))
        .join(items, "stock_item_id")
        .select("stock_item_id", "month_start", (F.col("outers") * F.col("quantity_per_outer")).cast("long").alias("received_units"))
    )
    orders = s.orders.where(F.col("order_date").isNotNull()).select("order_id", month_start("order_date").alias("month_start"))
    sold = (
        s.order_lines.select("order_id", "stock_item_id", "quantity")
        .join(s.item_ids, "stock_item_id", "left_semi")
        .join(orders, "order_id")
        .groupBy("stock_item_id", "month_start")
        .agg(F.sum("quantity").cast("long").alias("sold_units"))
    )
    moves = received.join(sold, ["stock_item_id", "month_start"], "full").select(
        "stock_item_id",
        "month_start",
        zero_if_null("received_units").alias("received_units"),
        zero_if_null("sold_units").alias("sold_units"),
    )
    moves = moves.withColumn("net_units", F.col("received_units") - F.col("sold_units"))
    running = Window.partitionBy("stock_item_id").orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return moves.withColumn("balance", F.sum("net_units").over(running).cast("long"))


def _units_by_item_year(s: Store) -> DataFrame:
    orders = s.orders.where(F.col("order_date").isNotNull()).select("order_id", F.year("order_date").alias("year"))
    return (
        s.order_lines.select("order_id", "stock_item_id", "quantity")
        .join(s.item_ids, "stock_item_id", "left_semi")
        .join(orders, "order_id")
        .groupBy("stock_item_id", "year")
        .agg(F.sum("quantity").alias("units"))
    )


def stock_group_year_share(spark: SparkSession, root: str) -> DataFrame:
    """Units per stock group and year and the group's share of the year's units."""
    s = Store.load(spark, root)
    per_item = _units_by_item_year(s)
    year_units = per_item.groupBy("year").agg(F.sum("units").cast("long").alias("year_units"))
    per_group = (
        per_item.join(s.item_groups, "stock_item_id")
        .groupBy("stock_group", "year")
        .agg(F.sum("units").cast("long").alias("units"))
    )
    return per_group.join(year_units, "year").select(
        "stock_group",
        "year",
        "units",
        "year_units",
        F.when(F.col("year_units") != 0, F.col("units") / F.col("year_units")).alias("share"),
    )


def supplier_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Purchasing per supplier and year: orders, lines, outers and units."""
    s = Store.load(spark, root)
    items = s.stock_items.select("stock_item_id", "quantity_per_outer")
    lines = s.purchase_order_lines.join(items, "stock_item_id")
    summary = lines.groupBy("supplier_id", F.year("order_date").alias("year")).agg(
        F.countDistinct("purchase_order_id").alias("purchase_orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("ordered_outers").cast("long").alias("ordered_outers"),
        F.sum("received_outers").cast("long").alias("received_outers"),
        F.sum(F.col("ordered_outers") * F.col("quantity_per_outer")).cast("long").alias("ordered_units"),
    )
    suppliers = s.suppliers.select("supplier_id", "supplier_name")
    return summary.join(suppliers, "supplier_id", "left").select(
        "supplier_id", "year", "supplier_name", "purchase_orders", "lines", "ordered_outers", "received_outers", "ordered_units"
    )


def supplier_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Days that received purchases took per supplier and item, beside the item's planned lead time."""
    s = Store.load(spark, root)
    days = F.datediff("last_receipt_date", "order_date")
    late = F.col("last_receipt_date") > F.col("expected_delivery_date")
    taken = (
        s.purchase_order_lines.where(F.col("last_receipt_date").isNotNull())
        .groupBy("supplier_id", "stock_item_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            int_mean(days).alias("avg_days"),
            F.max(days).alias("max_days"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
        )
    )
    return (
        taken.join(s.stock_items.select("stock_item_id", "lead_time_days"), "stock_item_id")
        .join(s.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
        .select(
            "supplier_id", "stock_item_id", "supplier_name", "lead_time_days", "lines", "avg_days", "max_days", "late_lines"
        )
    )


def _group_names(s: Store) -> DataFrame:
    return s.item_groups.select("stock_group").distinct()


def group_year_pivot_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Group-by-year pivot as the store's original view computes it.

    Every group shows the grand total of each year and the last year is a
    constant zero.  The totals are one global aggregate row, joined to the
    group names on a constant key, so the join side has a proven size of one
    row.
    """
    s = Store.load(spark, root)
    years = [2013, 2014, 2015, 2016]
    per_year = _units_by_item_year(s).where(F.col("year").isin(years))
    totals = (
        per_year.groupBy()
        .pivot("year", years)
        .agg(F.sum("units").cast("long"))
        .withColumn("_one", F.lit(1))
    )
    groups = _group_names(s).withColumn("_one", F.lit(1))
    return groups.join(F.broadcast(totals), "_one").select(
        "stock_group", *[F.col(str(y)).cast("long").alias(str(y)) for y in years], F.lit(0).alias("2017")
    )


def group_year_units_pivot(
    spark: SparkSession, root: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Units sold per stock group and year, one zero-filled column per year."""
    s = Store.load(spark, root)
    years = list(years)
    per_group_year = (
        _units_by_item_year(s)
        .where(F.col("year").isin(years))
        .join(s.item_groups, "stock_item_id")
        .groupBy("stock_group", "year")
        .agg(F.sum("units").cast("long").alias("units"))
    )
    return pivot_filled(_group_names(s), per_group_year, "stock_group", "year", years, "units")


def year_group_units_pivot(
    spark: SparkSession,
    root: str,
    years: Sequence[int] = REPORT_YEARS,
    groups: Sequence[str] = REPORT_GROUPS,
) -> DataFrame:
    """The transpose: one row per year, one zero-filled column per named group."""
    s = Store.load(spark, root)
    years = list(years)
    groups = list(groups)
    per_group_year = (
        _units_by_item_year(s)
        .where(F.col("year").isin(years))
        .join(s.item_groups.where(F.col("stock_group").isin(groups)), "stock_item_id")
        .groupBy("stock_group", "year")
        .agg(F.sum("units").cast("long").alias("units"))
    )
    all_years = spark.createDataFrame([(y,) for y in years], "year int")
    pivot = pivot_filled(all_years, per_group_year, "year", "stock_group", groups, "units")
    return pivot.withColumnRenamed("year", "years").orderBy("years")


def reorder_proposals(spark: SparkSession, root: str, day="2016-12-31", days: int = 90) -> DataFrame:
    """Outers of each stock item to buy now.

    Demand of the last ``days`` up to ``day``, stretched over the lead time, less
    what is in stock or on order, in whole outers; NULL where units are needed
    but an outer holds none.
    """
    s = Store.load(spark, root)
    last = F.lit(as_date(day))
    recent = (F.col("order_date") > F.date_sub(last, days)) & (F.col("order_date") <= last)
    sold = (
        s.order_lines.select("order_id", "stock_item_id", "quantity")
        .join(s.orders.select("order_id", "order_date"), "order_id")
        .groupBy("stock_item_id")
        .agg(F.sum("quantity").alias("sold"), F.sum(F.when(recent, F.col("quantity"))).alias("demand"))
    )
    missing = F.greatest(F.col("ordered_outers") - F.col("received_outers"), F.lit(0))
    bought = s.purchase_order_lines.groupBy("stock_item_id").agg(
        F.sum("received_outers").alias("received"), F.sum(F.when(~F.col("is_order_line_finalized"), missing)).alias("coming")
    )
    per_outer = F.col("quantity_per_outer")
    units = s.stock_items.join(sold, "stock_item_id", "left").join(bought, "stock_item_id", "left").select(
        "stock_item_id", "supplier_id", "quantity_per_outer", "lead_time_days",
        (zero_if_null("received") * per_outer - zero_if_null("sold")).alias("stock_units"),
        (zero_if_null("coming") * per_outer).alias("on_order_units"),
        zero_if_null("demand").alias("demand_units"),
    )
    # Both sides times ``days``, so that all numbers stay whole.
    needed = F.col("demand_units") * F.col("lead_time_days") - (F.col("stock_units") + F.col("on_order_units")) * days
    outer = per_outer.cast("long") * days
    proposed = F.when(needed <= 0, 0).when(per_outer > 0, F.call_function("div", needed + outer - 1, outer))
    return units.select(
        "stock_item_id", "supplier_id", "stock_units", "on_order_units", "demand_units", proposed.cast("long").alias("proposed_outers")
    )
