"""City history and per-city reports.

Cities are a validity-interval history: a version holds on
[valid_from, valid_to) and the current one ends at the open end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import as_timestamp, in_year, is_current
from stockroom.operators.ranking import top_per_group
from stockroom.operators.versions import with_next_version
from stockroom.plans.model import Store


def valid_at(history: DataFrame, instant) -> DataFrame:
    """Rows of a validity-interval table that hold at ``instant``."""
    at = F.lit(as_timestamp(instant)).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (at < F.col("valid_to")))


def cities_as_of(spark: SparkSession, root: str, at="2015-01-01 00:00:00") -> DataFrame:
    """City rows valid at the instant ``at``."""
    return valid_at(Store.load(spark, root).city_history, at)


def cities_changed_since(spark: SparkSession, root: str, as_of="2015-01-01 00:00:00") -> DataFrame:
    """Current city versions not present at a past instant: inserts and updates."""
    history = Store.load(spark, root).city_history
    cols = ["city_id", "city_name", "valid_from"]
    current = history.where(is_current("valid_to")).select(*cols)
    past = valid_at(history, as_of).select(*cols)
    return current.subtract(past)


def city_history_check(spark: SparkSession, root: str) -> DataFrame:
    """Link each city version to the next and classify the link."""
    history = Store.load(spark, root).city_history.select("city_id", "valid_from", "valid_to")
    linked = with_next_version(history, "city_id", "valid_from", "next_valid_from")
    status = (
        F.when(F.col("next_valid_from").isNull() & is_current("valid_to"), "current")
        .when(F.col("next_valid_from").isNull(), "deleted")
        .when(F.col("valid_to") == F.col("next_valid_from"), "contiguous")
        .when(F.col("valid_to") < F.col("next_valid_from"), "gap")
        .otherwise("overlap")
    )
    return linked.select("city_id", "valid_from", "valid_to", "next_valid_from", status.alias("status"))


def _city_item_counts(s: Store, year: int) -> DataFrame:
    """Order lines per (delivery city, item) in ``year``, current cities only."""
    orders = s.orders.where(in_year("order_date", year)).select("order_id", "customer_id")
    customers = s.customers.select("customer_id", F.col("delivery_city_id").alias("city_id")).join(
        s.cities.select("city_id"), "city_id", "left_semi"
    )
    # Lines are counted per (order, item) first, so the join to customers
    # carries at most one row per item of each order.
    per_order_item = (
        s.order_lines.select("order_id", "stock_item_id")
        .join(s.item_ids, "stock_item_id", "left_semi")
        .groupBy("order_id", "stock_item_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_order_item.join(orders, "order_id")
        .join(customers, "customer_id")
        .groupBy("city_id", "stock_item_id")
        .agg(F.sum("n").alias("sales"))
    )


def top_items_per_city_as_written(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Items on the most order lines per delivery city in ``year``, ties kept."""
    s = Store.load(spark, root)
    counts = _city_item_counts(s, year)
    return top_per_group(counts, "city_id", F.col("sales").desc(), 1).select(
        "city_id", "stock_item_id", F.col("sales").cast("long")
    )


def top_items_per_city(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Top items per current city in ``year``; cities without sales say so."""
    s = Store.load(spark, root)
    winners = top_per_group(_city_item_counts(s, year), "city_id", F.col("sales").desc(), 1).select(
        "city_id", "stock_item_id", F.col("sales").cast("string").alias("sales")
    )
    quiet = (
        s.cities.select("city_id")
        .distinct()
        .join(winners, "city_id", "left_anti")
        .select("city_id", F.lit(None).cast("long").alias("stock_item_id"), F.lit("No Sales").alias("sales"))
    )
    return winners.unionByName(quiet)
