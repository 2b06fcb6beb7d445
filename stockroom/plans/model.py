"""The store's entities as lazy DataFrames over one raw extract.

Every report works on the same resolved view of the raw tables:

* orders and order lines: the newest version per id (latest
  ``last_edited_when``); exact repeats collapse;
* customers: the newest version per id (latest ``valid_from``);
* cities: the current version (open-ended ``valid_to``);
* invoices and invoice lines: distinct rows;
* stock items, people, suppliers and countries: as stored.

Nothing here is materialised; Catalyst inlines these definitions into each
report and prunes the columns it does not use.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import is_current
from stockroom.operators.versions import latest_version, latest_version_where
from stockroom.sources.catalog import Catalog


class Store:
    """Resolved entities of one store extract."""

    def __init__(self, spark: SparkSession, root: str, until: dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.raw = Catalog(spark, root, until)

    @classmethod
    def load(cls, spark: SparkSession, root: str, until: dt.datetime | None = None) -> Store:
        """The store as now, or as it was known before ``until``."""
        return cls(spark, root, until)

    # Versioned facts -------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        return latest_version(self.raw.sales_orders, "order_id", "last_edited_when")

    @cached_property
    def order_lines(self) -> DataFrame:
        return latest_version(self.raw.order_lines, "order_line_id", "last_edited_when")

    def orders_where(self, condition: Column) -> DataFrame:
        """Orders that meet ``condition``, for conditions that few orders meet."""
        return latest_version_where(
            self.raw.sales_orders, "order_id", "last_edited_when", lambda orders: orders.where(condition)
        )

    def lines_of(self, orders: DataFrame) -> DataFrame:
        """Lines of the given few orders."""
        ids = orders.select("order_id")
        return latest_version_where(
            self.raw.order_lines, "order_line_id", "last_edited_when", lambda lines: lines.join(ids, "order_id", "left_semi")
        )

    @cached_property
    def customers(self) -> DataFrame:
        return latest_version(self.raw.customers, "customer_id", "valid_from")

    @cached_property
    def invoices(self) -> DataFrame:
        return self.raw.invoices.dropDuplicates(["invoice_id"])

    @cached_property
    def invoice_lines(self) -> DataFrame:
        return self.raw.invoice_lines.dropDuplicates(["invoice_line_id"])

    # Dimensions --------------------------------------------------------
    @cached_property
    def cities(self) -> DataFrame:
        """Current city versions; deleted cities have none."""
        return self.raw.cities.where(is_current("valid_to"))

    @property
    def city_history(self) -> DataFrame:
        return self.raw.cities

    @property
    def stock_items(self) -> DataFrame:
        return self.raw.stock_items

    @property
    def people(self) -> DataFrame:
        return self.raw.people

    @property
    def suppliers(self) -> DataFrame:
        return self.raw.suppliers

    @property
    def countries(self) -> DataFrame:
        return self.raw.countries

    @property
    def purchase_order_lines(self) -> DataFrame:
        return self.raw.purchase_order_lines

    @cached_property
    def purchase_documents(self) -> DataFrame:
        return self.raw.purchase_documents.distinct()

    # Common derived relations ----------------------------------------
    @cached_property
    def item_ids(self) -> DataFrame:
        return self.stock_items.select("stock_item_id")

    @cached_property
    def customer_states(self) -> DataFrame:
        """Customer id with the state of its delivery city's current version."""
        return self.customers.select("customer_id", "delivery_city_id").join(
            self.cities.select(
                F.col("city_id").alias("delivery_city_id"),
                "state_province_id",
                "state_province_name",
            ),
            "delivery_city_id",
        )

    @cached_property
    def item_groups(self) -> DataFrame:
        """(stock_item_id, stock_group): each distinct group name of an item."""
        return (
            self.stock_items.select(
                "stock_item_id",
                F.explode(F.array_distinct("stock_groups")).alias("stock_group"),
            )
            .where(F.col("stock_group").isNotNull())
        )
