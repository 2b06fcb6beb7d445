"""Exact numbers of different customers over any run of months.

Numbers of distinct customers can't be added up, but sets of customers can be
united.  Each item and month keeps its customers as bitmaps, one bit a
customer, in buckets of 32,768 ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.dates import as_date, month_start
from stockroom.plans.model import Store
from stockroom.session import new_work_dir
from stockroom.sinks.tables import overwrite_table


def write_customer_sets(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Write the customers of each stock item and month as bitmaps: stock_item_id, month_start, bucket, customers."""
    s = Store.load(spark, root)
    orders = s.orders.where(F.col("order_date").isNotNull()).select("order_id", "customer_id", month_start("order_date").alias("month_start"))
    lines = s.order_lines.select("order_id", "stock_item_id").join(s.item_ids, "stock_item_id", "left_semi")
    sets = (
        lines.join(orders, "order_id")
        .groupBy("stock_item_id", "month_start", F.bitmap_bucket_number("customer_id").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("customers"))
    )
    return overwrite_table(sets, table)


def customers_between(sets: DataFrame, first, last) -> DataFrame:
    """Different customers of each item in the months from ``first`` to ``last``, from the stored sets alone."""
    months = F.col("month_start").between(F.lit(as_date(first)), F.lit(as_date(last)))
    united = sets.where(months).groupBy("stock_item_id", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("customers"))
    return united.groupBy("stock_item_id").agg(F.sum("customers").alias("customers"))


def rolling_reach(sets: DataFrame, spans: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Customers of each item in the last months up to each month, for each of ``spans``.

    Months without customers are listed as long as the longest span still reaches some.
    """
    longest = max(spans)
    last = sets.agg(F.max("month_start")).scalar()
    number = F.year("month_start") * 12 + F.month("month_start")
    later = F.explode(F.sequence(F.col("month_start"), F.add_months("month_start", longest - 1), F.expr("INTERVAL 1 MONTH")))
    months = sets.select("stock_item_id", "bucket", later.alias("month_start")).where(F.col("month_start") <= last).distinct()
    filled = months.join(sets, ["stock_item_id", "bucket", "month_start"], "left")
    by_month = Window.partitionBy("stock_item_id", "bucket").orderBy(number)
    name = lambda span: f"customers_{span}_month{'s' if span > 1 else ''}"
    counts = filled.select(
        "stock_item_id", "month_start",
        *[F.bitmap_count(F.bitmap_or_agg("customers").over(by_month.rangeBetween(1 - span, 0))).alias(name(span)) for span in spans],
    )
    return counts.groupBy("stock_item_id", "month_start").agg(*[F.sum(name(span)).alias(name(span)) for span in spans])


def item_customer_reach(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of different customers of each item in the last 1, 3 and 12 months up to each month."""
    return rolling_reach(write_customer_sets(spark, root, new_work_dir(spark, "customer_sets")))
