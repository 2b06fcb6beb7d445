"""Ingestion of raw extracts into curated tables by idempotent upsert.

A merge keeps the newest version per key, so arrival order and batching do
not matter, re-applying a batch changes nothing, and an older version
arriving late never replaces a newer one.  It rewrites only the blocks of
keys that the batch meets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.session import new_work_dir
from stockroom.sinks.blocks import NewestRows
from stockroom.sinks.tables import overwrite_table
from stockroom.sources import schemas
from stockroom.sources.catalog import Catalog

MAX_DESCRIPTION = 100
LINE_CHECKS = ("unknown_order", "unknown_item", "missing_price", "long_description")
CHECKED_LINES = T.StructType([*schemas.ORDER_LINES.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])


def ingest_sales_orders_into(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Upsert the raw order headers into the curated orders table at ``target``."""
    table = NewestRows(spark, target, schemas.SALES_ORDERS, "order_id", "last_edited_when")
    table.merge(Catalog(spark, root).sales_orders)
    return table.read()


def ingest_sales_orders(spark: SparkSession, root: str) -> DataFrame:
    """Curated orders after loading the extract twice into a fresh table."""
    target = new_work_dir(spark, "curated_orders")
    ingest_sales_orders_into(spark, root, target)
    return ingest_sales_orders_into(spark, root, target)


def line_problems(lines: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines with ``reasons``: the array of checks each line fails."""
    known_orders = orders.select("order_id").distinct().withColumn("_order_known", F.lit(True))
    known_items = items.select("stock_item_id").withColumn("_item_known", F.lit(True))
    checked = lines.join(known_orders, "order_id", "left").join(known_items, "stock_item_id", "left")
    flags = {
        "unknown_order": F.col("_order_known").isNull(),
        "unknown_item": F.col("_item_known").isNull(),
        "missing_price": F.col("unit_price").isNull(),
        "long_description": F.coalesce(F.char_length("description") > MAX_DESCRIPTION, F.lit(False)),
    }
    reasons = F.filter(F.array(*[F.when(flag, F.lit(n)) for n, flag in flags.items()]), lambda r: r.isNotNull())
    return checked.withColumn("reasons", reasons).drop("_order_known", "_item_known")


def ingest_order_lines_into(spark: SparkSession, root: str, target: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Upsert newest line versions into ``target``; failing lines go to ``quarantine``."""
    raw = Catalog(spark, root)
    return publish_lines(spark, raw.order_lines, raw.sales_orders, raw.stock_items, target, quarantine)


def publish_lines(
    spark: SparkSession, batch: DataFrame, orders: DataFrame, items: DataFrame, target: str, quarantine: str
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of line versions; return the curated and the quarantined lines.

    Lines are stored with the checks they fail.  Those that failed before are
    checked again with every batch, as their order or item may have arrived
    since, so the order of arrival does not matter.
    """
    table = NewestRows(spark, target, CHECKED_LINES, "order_line_id", "last_edited_when")
    failing = F.size("reasons") > 0
    waiting = table.read().where(failing).withColumnRenamed("reasons", "_before")
    checked = line_problems(batch.unionByName(waiting, allowMissingColumns=True), orders, items)
    table.merge(checked.where(~F.col("reasons").eqNullSafe(F.col("_before"))).checkpoint())
    lines = table.read()
    failed = lines.where(failing).select("order_line_id", "order_id", "stock_item_id", F.explode("reasons").alias("reason"))
    return lines.where(~failing).drop("reasons"), overwrite_table(failed, quarantine)


def ingest_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Curated order lines after loading the extract twice."""
    work = new_work_dir(spark, "curated_lines")
    ingest_order_lines_into(spark, root, f"{work}/lines", f"{work}/quarantine")
    lines, _ = ingest_order_lines_into(spark, root, f"{work}/lines", f"{work}/quarantine")
    return lines


def order_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The order lines kept out of the curated table, one row per failed check."""
    work = new_work_dir(spark, "curated_lines")
    _, quarantine = ingest_order_lines_into(spark, root, f"{work}/lines", f"{work}/quarantine")
    return quarantine


def merge_customer_versions_into(spark: SparkSession, batches: list[DataFrame], target: str) -> DataFrame:
    """Apply customer change batches in turn to the current customer table."""
    table = NewestRows(spark, target, schemas.CUSTOMERS, "customer_id", "valid_from")
    for batch in batches:
        table.merge(batch)
    return table.read()


def merge_customer_versions(spark: SparkSession, root: str, batches: int = 3) -> DataFrame:
    """Current customers after applying all change rows in batches, one batch twice."""
    rows = Catalog(spark, root).customers
    bucket = F.pmod(F.xxhash64("customer_id", "valid_from"), F.lit(batches))
    parts = [rows.where(bucket == i) for i in range(batches)]
    # The last batch is applied first and again at the end: arrival order and
    # repeats must not change the result.
    order = [parts[-1], *parts, parts[-1]]
    return merge_customer_versions_into(spark, order, new_work_dir(spark, "current_customers"))
