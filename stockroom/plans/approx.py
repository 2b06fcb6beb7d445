"""Approximate statistics with bounded error and bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans.delivery import delivery_terms
from stockroom.plans.model import Store


def approx_distinct_customers_per_item(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per stock item.

    Each group keeps a fixed-size sketch, so the hot item costs no more
    memory than any other; sketches merge map-side before the shuffle.
    """
    s = Store.load(spark, root)
    orders = s.orders.select("order_id", "customer_id")
    return (
        s.order_lines.select("order_id", "stock_item_id")
        .join(s.item_ids, "stock_item_id", "left_semi")
        .join(orders, "order_id")
        .groupBy("stock_item_id")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    )


def approx_delivery_days_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of delivery days per state from quantile sketches."""
    terms = delivery_terms(Store.load(spark, root)).where(F.col("term").isNotNull())
    q = F.percentile_approx("term", [0.5, 0.9], accuracy)
    return terms.groupBy("state_id").agg(F.count(F.lit(1)).alias("terms"), q.alias("q")).select(
        "state_id",
        "terms",
        F.col("q")[0].cast("int").alias("median_days"),
        F.col("q")[1].cast("int").alias("p90_days"),
    )


def approx_top_items_by_units(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` stock items with the most units ordered.

    Units per item are summed with map-side partial aggregation, which is
    exact and as cheap as a sketch here because the item count is bounded by
    the catalogue; only the top ``k`` rows leave the final sort.
    """
    s = Store.load(spark, root)
    orders = s.orders.select("order_id")
    units = (
        s.order_lines.select("order_id", "stock_item_id", "quantity")
        .join(s.item_ids, "stock_item_id", "left_semi")
        .join(orders, "order_id", "left_semi")
        .groupBy("stock_item_id")
        .agg(F.sum("quantity").cast("double").alias("approx_units"))
    )
    return units.orderBy(F.col("approx_units").desc(), F.col("stock_item_id")).limit(k)
