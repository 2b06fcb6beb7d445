"""Which stock items are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans.model import Store
from stockroom.session import checkpoint_root


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items that share orders; ``lift`` is how much more often they do than by chance."""
    s = Store.load(spark, root)
    checkpoint_root(spark)
    # A basket is no longer than the list of stock items.
    baskets = (
        s.order_lines.select("order_id", "stock_item_id")
        .join(s.item_ids, "stock_item_id", "left_semi")
        .join(s.orders.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.collect_set("stock_item_id").alias("items"))
        .checkpoint()
    )
    pairs = (
        baskets.select("items", F.explode("items").alias("item_a"))
        .select("item_a", F.explode(F.filter("items", lambda other: other > F.col("item_a"))).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    holding = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    counts = lambda side: holding.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(counts("a"), "item_a").join(counts("b"), "item_b").select(
        "item_a", "item_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * F.lit(float(baskets.count())) / chance).alias("lift"),
    )
