"""Newest orders and lines, written once so that reports need not sort them out again.

Both tables are dealt into the same number of buckets by order id.  Reports
that join them then read matching buckets together and shuffle neither.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stockroom.plans.model import Store
from stockroom.plans.sales import sales_by_state
from stockroom.session import new_work_dir


class PublishedStore(Store):
    """A store that reads orders and lines from the tables ``<name>_orders`` and ``<name>_lines``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        super().__init__(spark, root)
        self.name = name

    @property
    def orders(self) -> DataFrame:
        return self.spark.table(f"{self.name}_orders")

    @property
    def order_lines(self) -> DataFrame:
        return self.spark.table(f"{self.name}_lines")


def publish_orders(spark: SparkSession, root: str, location: str, name: str, buckets: int | None = None) -> PublishedStore:
    """Write the newest orders and lines below ``location`` and register them in the catalogue.

    Choose ``buckets`` so that one holds what a task can sort in memory; it
    defaults to the session's number of shuffle partitions.
    """
    s = Store.load(spark, root)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for table, rows in (("orders", s.orders), ("lines", s.order_lines)):
        # Rows of one bucket come together first, so each becomes one file.
        writer = rows.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
        writer.option("path", f"{location}/{table}").saveAsTable(f"{name}_{table}")
    return PublishedStore(spark, root, name)


def published_sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per delivery state, from orders and lines published for this run."""
    return sales_by_state(publish_orders(spark, root, new_work_dir(spark, "published_orders"), f"store_{uuid.uuid4().hex}"))
