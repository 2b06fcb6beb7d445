"""Every order line once in the warehouse, as things were when it was ordered.

Customers, cities and employees are looked up per order, and the lines then
meet the finished orders, so the largest table takes part in two joins only.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.dates import month_start
from stockroom.functions.numeric import TOTAL, gross_amount, net_amount, priced_total, tax_amount
from stockroom.operators.versions import latest_version, without_moved
from stockroom.plans.model import Store
from stockroom.plans.warehouse import MAX_DESCRIPTION, dimension, write_dimensions
from stockroom.session import new_work_dir
from stockroom.sinks.partitioned import PartitionedTable
from stockroom.sinks.tables import overwrite_table
from stockroom.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)


def _orders_with_keys(s: Store, dims: dict[str, DataFrame]) -> DataFrame:
    """Orders with the customer and city versions valid at the end of the order date; NULL keys where none is."""
    day_end = F.date_add("order_date", 1).cast("timestamp_ntz")

    def valid(side: str):
        return (F.col(f"{side}_valid_from") < day_end) & (F.col(f"{side}_valid_to") >= day_end)

    def versions(side: str) -> DataFrame:
        renamed = {name: f"{side}_{name}" for name in ("valid_from", "valid_to")}
        return dims[side].select(f"{side}_id", f"{side}_key", "valid_from", "valid_to").withColumnsRenamed(renamed)

    def employee(role: str) -> DataFrame:
        return dims["employee"].select(F.col("employee_id").alias(f"{role}_id"), F.col("employee_key").alias(f"{role}_key"))

    places = s.raw.customers.select(
        "customer_id", F.col("valid_from").alias("customer_valid_from"), F.col("delivery_city_id").alias("city_id")
    ).dropDuplicates(["customer_id", "customer_valid_from"])
    customers = versions("customer").join(places, ["customer_id", "customer_valid_from"])
    orders = s.orders.select(
        "order_id", "customer_id", "order_date", "expected_delivery_date",
        F.col("salesperson_person_id").alias("salesperson_id"),
        F.col("picked_by_person_id").alias("picker_id"),
        F.col("backorder_order_id").alias("backorder_id"),
        F.col("last_edited_when").alias("last_modified_when"),
    )
    orders = orders.alias("o").join(
        customers.alias("c"), (F.col("o.customer_id") == F.col("c.customer_id")) & valid("customer"), "left"
    ).drop(F.col("c.customer_id"))
    orders = orders.alias("o").join(
        versions("city").alias("c"), (F.col("o.city_id") == F.col("c.city_id")) & valid("city"), "left"
    ).drop(F.col("c.city_id"))
    orders = orders.join(employee("salesperson"), "salesperson_id", "left").join(employee("picker"), "picker_id", "left")
    # City versions may overlap; the latest counts.
    return latest_version(orders, "order_id", "city_valid_from")


def _line_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        "order_line_id", "order_id", "stock_item_id", "description", "package_type", "quantity", "unit_price", "tax_rate",
        F.col("last_edited_when").alias("line_edited_when"),
    )


def _line_rows(s: Store, dims: dict[str, DataFrame], lineage: int, lines: DataFrame, how: str = "inner") -> DataFrame:
    """``lines`` with the keys of their orders and items, their amounts, and any further columns they have."""
    q, p, r = "quantity", "unit_price", "tax_rate"
    columns = _line_columns(s.raw.order_lines).columns
    return (
        lines.join(_orders_with_keys(s, dims), "order_id", how)
        .join(dims["stock_item"].select("stock_item_id", "stock_item_key"), "stock_item_id", "left")
        .select(
            "order_line_id", "city_key", "customer_key", "stock_item_key",
            F.col("order_date").alias("order_date_key"),
            F.col("expected_delivery_date").alias("picked_date_key"),
            "salesperson_key", "picker_key", "order_id", "backorder_id",
            "description", F.col("package_type").alias("package"), q, p, r,
            net_amount(q, p).alias("total_excluding_tax"),
            tax_amount(q, p, r).alias("tax_amount"),
            gross_amount(q, p, r).alias("total_including_tax"),
            F.lit(lineage).cast("int").alias("lineage_key"),
            "city_id", "city_valid_from", "customer_id", "customer_valid_from",
            "stock_item_id", "salesperson_id", "picker_id", "last_modified_when", "line_edited_when",
            *[c for c in lines.columns if c not in columns],
        )
    )


def _too_long() -> Column:
    return F.coalesce(F.char_length("description") > MAX_DESCRIPTION, F.lit(False))


def _stage(rows: DataFrame, location: str, wanted: Column) -> DataFrame:
    """Replace the staging table by the ``wanted`` rows; log how many descriptions don't fit."""
    seen = Observation("order lines")
    kept = rows.observe(seen, F.count_if(_too_long()).alias("left_out")).where(wanted)
    staged = overwrite_table(kept, location)
    if seen.get["left_out"]:
        log.warning("order lines: %d left out for descriptions over %d characters", seen.get["left_out"], MAX_DESCRIPTION)
    return staged


def load_order_lines(spark: SparkSession, root: str, warehouse: str, lineage: int = 8) -> DataFrame:
    """Stage all order lines with their keys and publish each once to the fact table.

    Lines staged again replace their facts.  Lines with descriptions over 100
    characters are left out and their number is logged.
    """
    s = Store.load(spark, root)
    rows = _line_rows(s, write_dimensions(s, warehouse), lineage, _line_columns(s.order_lines)).drop("line_edited_when")
    staged = _stage(rows, f"{warehouse}/order_line_staging", ~_too_long())
    facts = VersionedTable(spark, f"{warehouse}/order_line_facts", staged.schema)
    facts.commit(facts.read().join(staged, "order_line_id", "left_anti").unionByName(staged))
    return facts.read()


def order_facts(spark: SparkSession, warehouse: str, lines: T.StructType) -> PartitionedTable:
    """The fact table that repeated loads keep, partitioned by the month of the order date."""
    schema = T.StructType([*lines.fields, T.StructField("order_month", T.DateType())])
    return PartitionedTable(spark, f"{warehouse}/order_facts", schema, "order_month")


LOOKED_UP = ["customer_key", "city_key", "stock_item_key", "salesperson_key", "picker_key"]
EDITS = ["last_modified_when", "line_edited_when"]


def _lines_and_facts(s: Store, facts: DataFrame) -> DataFrame:
    """The newest version of every line with ``published``, what its fact was made from.

    Facts without a line come too, with NULL in the columns of the line.  All
    rows are spread by order, as the join with the orders needs them.
    """
    lines = _line_columns(without_moved(s.raw.order_lines, "order_line_id", "order_id", "last_edited_when"))
    published = facts.select(
        "order_line_id", "order_id", F.struct(F.struct(*EDITS).alias("edits"), F.struct(*LOOKED_UP).alias("keys"), "lineage_key").alias("published")
    )
    same_line = Window.partitionBy("order_id", "order_line_id").orderBy(F.col("line_edited_when").desc_nulls_last())
    whole = same_line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        lines.unionByName(published, allowMissingColumns=True)
        .repartition("order_id")
        .withColumns({"published": F.first("published", ignorenulls=True).over(whole), "rank": F.row_number().over(same_line)})
        .where("rank = 1")
        .drop("rank")
    )


def load_order_changes(s: Store, warehouse: str, lineage: int) -> PartitionedTable:
    """Publish what changed since the last load into ``warehouse`` under ``lineage``.

    New members join the dimensions; the others keep their keys.  A line goes
    to the fact table when it or its order is new or was edited, and takes the
    place of its earlier fact.  A fact whose line was not edited keeps its
    lineage, also when the customer or city version of its order date became
    known later.  Loading the same rows again changes nothing.  Only changes
    are staged.
    """
    dims = write_dimensions(s, warehouse)
    facts = order_facts(s.spark, warehouse, _line_rows(s, dims, lineage, _line_columns(s.raw.order_lines)).schema)
    rows = _line_rows(s, dims, lineage, _lines_and_facts(s, facts.read()), "left")
    same_edits = F.struct(*EDITS).eqNullSafe(F.col("published.edits"))
    same = same_edits & F.struct(*LOOKED_UP).eqNullSafe(F.col("published.keys"))
    # A line counts when it and its order are there and its description fits.
    gone = F.col("line_edited_when").isNull() | F.col("last_modified_when").isNull() | _too_long()
    rows = rows.select(
        *[c for c in rows.columns if c not in ("lineage_key", "published")],
        F.when(same_edits, F.col("published.lineage_key")).otherwise(F.col("lineage_key")).alias("lineage_key"),
        month_start("order_date_key").alias("order_month"),
        gone.alias("gone"),
        F.when(gone, F.col("published").isNotNull()).otherwise(~same).alias("changed"),
    )
    changes = _stage(rows, f"{warehouse}/order_line_staging", F.col("changed"))
    facts.upsert(changes.where("NOT gone"), "order_line_id", changes.where("gone"))
    return facts


REPEATED_LOADS = ((8, dt.datetime(2015, 1, 1)), (9, dt.datetime(2016, 1, 1)), (10, None))


def warehouse_repeated_load(spark: SparkSession, root: str, loads: Sequence[tuple] = REPEATED_LOADS) -> DataFrame:
    """Facts after several loads of a growing store, with the members that their keys name.

    ``loads`` holds a lineage and the instant up to which rows were known (None: all).
    """
    warehouse = new_work_dir(spark, "warehouse")
    for lineage, until in loads:
        s = Store.load(spark, root, until)
        facts = load_order_changes(s, warehouse, lineage)

    def members(name: str) -> DataFrame:
        columns = [f"{name}_key", f"{name}_id", F.col("valid_from").alias(f"{name}_valid_from")]
        return dimension(s, name, f"{warehouse}/{name}_dimension").read().select(*columns)

    rows = facts.read().select("order_line_id", "lineage_key", "customer_key", "city_key", "quantity", "total_excluding_tax")
    return (
        rows.join(members("customer"), "customer_key", "left")
        .join(members("city"), "city_key", "left")
        .select(
            "order_line_id", "lineage_key", "customer_key", "customer_id", "customer_valid_from",
            "city_key", "city_id", "city_valid_from", "quantity", "total_excluding_tax",
        )
    )


def warehouse_order_load(spark: SparkSession, root: str, lineage: int = 8) -> DataFrame:
    """Order lines loaded into a fresh warehouse folder."""
    return load_order_lines(spark, root, new_work_dir(spark, "warehouse"), lineage)


def warehouse_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales by territory, customer category and year as they were when ordered, with subtotals.

    ``level`` tells how many of the three columns a row is for, so a missing
    territory or category differs from a subtotal.
    """
    warehouse = new_work_dir(spark, "warehouse")
    facts = load_order_lines(spark, root, warehouse)
    s = Store.load(spark, root)
    cities = dimension(s, "city", f"{warehouse}/city_dimension").read().select("city_key", "sales_territory")
    customers = dimension(s, "customer", f"{warehouse}/customer_dimension").read().select("customer_key", "customer_category")
    totals = facts.groupBy("city_key", "customer_key", F.year("order_date_key").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("total_excluding_tax").alias("net")
    )
    named = totals.join(cities, "city_key", "left").join(customers, "customer_key", "left")
    columns = ["sales_territory", "customer_category", "year"]
    level = F.lit(3) - sum((F.grouping(name).cast("int") for name in columns), F.lit(0))
    return named.rollup(*columns).agg(
        level.cast("int").alias("level"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        priced_total(F.col("net")).cast(TOTAL).alias("net_amount"),
    ).select("level", *columns, "lines", "units", "net_amount")
