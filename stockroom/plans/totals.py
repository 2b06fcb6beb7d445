"""Order totals: per-order money, parameterised lookups and daily loads.

Daily loads append one day's order totals to an operational table keyed by
``order_id``.  All requested days are computed and checked in one pass, then
published one by one.  A day's rows count only once the table's ledger names
their folder, so a load that stops leaves no partial day, and a range load
that is started again goes on with the first day not recorded.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.dates import as_date, month_start
from stockroom.operators.graph import resolve_roots
from stockroom.plans.common import order_totals
from stockroom.plans.model import Store
from stockroom.session import new_work_dir
from stockroom.sinks.partitioned import PartitionedTable
from stockroom.sinks.tables import LoadOutcome, append_rows, create_table, read_table

log = logging.getLogger(__name__)

DAILY_TOTALS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("order_total", T.IntegerType(), True),
        T.StructField("customer_id", T.LongType(), True),
    ]
)
LEDGER = T.StructType(
    [
        T.StructField("order_date", T.DateType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("load", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)
DEFAULT_LOAD_DAYS = (
    "2014-07-02", "2014-07-04", "2014-07-05", "2014-07-07", "2014-07-13", "2014-07-02", "2017-06-01",
)


def orders_with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The orders having at least one line, with their exact total.

    ``total`` sums quantity x price over priced lines; NULL when no line is
    priced.
    """
    per_order = order_totals(lines).select("order_id", F.col("net").alias("total"))
    return orders.select("order_id", "order_date", "customer_id").join(per_order, "order_id")


def order_total_for_order(spark: SparkSession, root: str, order_id: int = 1) -> DataFrame:
    """The total before tax of one order as a one-row table; no row without lines."""
    s = Store.load(spark, root)
    orders = s.orders_where(F.col("order_id") == order_id)
    return orders_with_totals(orders, s.lines_of(orders)).select("order_id", "total")


def invoices_with_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice with its order's total before tax, or NULL."""
    s = Store.load(spark, root)
    totals = orders_with_totals(s.orders, s.order_lines).select(F.col("order_id").alias("total_order_id"), "total")
    invoices = s.invoices
    return invoices.join(totals, invoices["order_id"] == totals["total_order_id"], "left").select(
        *invoices.columns, "total_order_id", "total"
    )


def next_week_order_totals(spark: SparkSession, root: str, day="2014-01-01", days: int = 7) -> DataFrame:
    """Order totals for orders dated in (day, day + days]."""
    s = Store.load(spark, root)
    start = as_date(day)
    end = start + dt.timedelta(days=days)
    window = (F.col("order_date") > F.lit(start)) & (F.col("order_date") <= F.lit(end))
    orders = s.orders_where(window)
    return orders_with_totals(orders, s.lines_of(orders)).select("order_id", "order_date", "total", "customer_id")


def daily_batches(s: Store, days: Iterable[dt.date]) -> DataFrame:
    """Rows each day would load: orders of that date with at least one line.

    The total is truncated toward zero to a whole number.
    """
    orders = s.orders_where(F.col("order_date").isin(list(days)))
    return orders_with_totals(orders, s.lines_of(orders)).select(
        "order_id",
        "order_date",
        F.col("total").cast("int").alias("order_total"),
        "customer_id",
    )


def loaded_totals(spark: SparkSession, target: str) -> DataFrame:
    """Rows of the loads that the ledger of ``target`` names."""
    named = read_table(spark, f"{target}/ledger", LEDGER).select("load")
    rows = read_table(spark, f"{target}/rows", T.StructType([*DAILY_TOTALS, T.StructField("load", T.StringType())]))
    return rows.join(named, "load", "left_semi").select(*DAILY_TOTALS.names)


def _publish_day(rows: DataFrame, target: str, day: dt.date, count: int) -> None:
    """Write one day's rows to a folder of their own, then name it in the ledger."""
    load = f"{day.isoformat()}-{uuid.uuid4().hex}"
    if count:
        rows.write.parquet(f"{target}/rows/load={load}")
    entry = rows.sparkSession.range(1).select(
        F.lit(day).alias("order_date"),
        F.lit(count).cast("long").alias("rows"),
        F.lit(load).alias("load"),
        F.localtimestamp().alias("loaded_at"),
    )
    append_rows(entry.coalesce(1), f"{target}/ledger")


def load_order_days(
    spark: SparkSession, root: str, target: str, days: Sequence, resume: bool = False
) -> list[LoadOutcome]:
    """Load the order totals of ``days`` into ``target``, each day all or nothing.

    Days are loaded in the given order.  A day is rejected when one of its
    order ids is NULL, repeated, or already in the target.  With ``resume``,
    days that the ledger records are skipped, days without orders included.
    """
    s = Store.load(spark, root)
    create_table(spark, f"{target}/rows/load=none", DAILY_TOTALS)
    create_table(spark, f"{target}/ledger", LEDGER)
    ledger = read_table(spark, f"{target}/ledger", LEDGER)
    recorded = {r["order_date"] for r in ledger.select("order_date").distinct().collect()} if resume else set()
    wanted = [as_date(d) for d in days]
    staged = new_work_dir(spark, "daily_batches")
    daily_batches(s, sorted(set(wanted) - recorded)).write.partitionBy("order_date").parquet(staged)
    batches = read_table(spark, staged, DAILY_TOTALS).select(*DAILY_TOTALS.names)
    checks = batches.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_keys"),
        (F.count("order_id") - F.countDistinct("order_id")).alias("repeated_keys"),
    )
    found = {r["order_date"]: r for r in checks.collect()}
    # An order has one date, so the days of one call can only clash with themselves.
    clashes = batches.join(loaded_totals(spark, target).select("order_id"), "order_id", "left_semi")
    present = {r["order_date"]: r["count"] for r in clashes.groupBy("order_date").count().collect()}
    outcomes = []
    for day in wanted:
        rows, null_keys, repeated_keys = found[day][1:] if day in found else (0, 0, 0)
        reasons = []
        if day in recorded:
            reasons.append("day already recorded as loaded")
        if null_keys:
            reasons.append(f"{null_keys} rows with a NULL order_id")
        if repeated_keys:
            reasons.append(f"{repeated_keys} order_id values repeated within the day")
        if present.get(day):
            reasons.append(f"{present[day]} order_id values already loaded")
        if not reasons:
            _publish_day(batches.where(F.col("order_date") == F.lit(day)), target, day, rows)
            present[day] = rows
        outcomes.append(LoadOutcome(day.isoformat(), not reasons, rows, "; ".join(reasons)))
        log.info("daily load %s", outcomes[-1])
    return outcomes


def load_daily_order_totals(spark: SparkSession, root: str, days: Sequence = DEFAULT_LOAD_DAYS) -> DataFrame:
    """Load the given days into a fresh operational table and return its rows."""
    target = new_work_dir(spark, "daily_order_totals")
    load_order_days(spark, root, target, days)
    return loaded_totals(spark, target)


def backfill_daily_order_totals(
    spark: SparkSession, root: str, start="2014-07-01", end="2014-07-31"
) -> DataFrame:
    """Load every day of [start, end] into a fresh table, skipping days it already records."""
    target = new_work_dir(spark, "daily_order_backfill")
    first, last = as_date(start), as_date(end)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    load_order_days(spark, root, target, days, resume=True)
    return loaded_totals(spark, target)


ORDER_TOTALS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("total", T.DecimalType(38, 2), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("order_month", T.DateType(), True),
    ]
)


def stored_order_totals(spark: SparkSession, path: str) -> PartitionedTable:
    """The table of order totals at ``path``, partitioned by the month of the order date."""
    return PartitionedTable(spark, path, ORDER_TOTALS, "order_month")


def store_order_totals(spark: SparkSession, root: str, path: str) -> PartitionedTable:
    """Write the totals of all orders that have lines, in place of earlier ones of the same orders."""
    s = Store.load(spark, root)
    table = stored_order_totals(spark, path)
    totals = orders_with_totals(s.orders, s.order_lines).withColumn("order_month", month_start("order_date"))
    table.upsert(totals.checkpoint(), "order_id")
    return table


def purge_order_totals(table: PartitionedTable, day) -> set:
    """Delete the orders dated before ``day``; returns the months that were rewritten.

    The months also bound the search, so later ones are not even opened.
    """
    first = as_date(day)
    early = (F.col("order_date") < F.lit(first)) & (F.col("order_month") <= F.lit(first))
    months = table.delete_where(early)
    log.info("order totals before %s deleted from %d months", first, len(months))
    return months


def order_totals_purge(spark: SparkSession, root: str, day="2014-01-01") -> DataFrame:
    """A fresh table of all order totals after the orders before ``day`` were deleted from it."""
    table = store_order_totals(spark, root, new_work_dir(spark, "order_totals"))
    purge_order_totals(table, day)
    return table.read().drop("order_month")


def backorder_chains(spark: SparkSession, root: str) -> DataFrame:
    """For each order, the first order of its backorder chain and its depth."""
    s = Store.load(spark, root)
    ids = s.orders.select("order_id")
    edges = (
        s.orders.select(F.col("order_id").alias("src"), F.col("backorder_order_id").alias("order_id"))
        .where(F.col("order_id").isNotNull() & (F.col("order_id") != F.col("src")))
        .join(ids, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.min("src").alias("parent"))
    )
    parents = ids.join(edges, "order_id", "left").select(F.col("order_id").alias("node"), "parent")
    return resolve_roots(parents).select(
        F.col("node").alias("order_id"), F.col("root").alias("root_order_id"), "depth"
    )
