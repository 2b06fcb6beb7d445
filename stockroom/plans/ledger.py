"""Item sales as a ledger of signed changes.

Orders and lines are edited long after the month they were sold in.  An edit
takes back what was booked for the old version and books the new one, both
in the month of the edit.  What was known at any month end is then a sum of
entries, and keeping sales up to date needs only the rows edited since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.dates import as_date, month_start
from stockroom.functions.numeric import TOTAL, line_amount
from stockroom.operators.versions import latest_version
from stockroom.plans.model import Store
from stockroom.session import new_work_dir
from stockroom.sinks.partitioned import PartitionedTable

KEYS = ["stock_item_id", "sales_month"]


def _fields(*columns: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns])


ENTRIES = _fields(
    ("stock_item_id", T.LongType()), ("sales_month", T.DateType()), ("posting_month", T.DateType()),
    ("units_change", T.LongType()), ("net_change", T.DecimalType(38, 2)),
)
BALANCES = _fields(
    ("stock_item_id", T.LongType()), ("sales_month", T.DateType()), ("units", T.LongType()), ("net_amount", T.DecimalType(38, 2))
)


def _held(versions: DataFrame, key: str) -> DataFrame:
    """The last version of each month, with the months ``since`` and ``until`` which it held."""
    monthly = latest_version(versions.withColumn("since", month_start("last_edited_when")), [key, "since"], "last_edited_when")
    return monthly.withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy("since")))


def entries_between(s: Store, first: dt.date, last: dt.date) -> DataFrame:
    """Entries of the posting months from ``first`` to ``last``, from the histories of rows edited in them."""
    edited = (F.col("last_edited_when") >= F.lit(first)) & (F.col("last_edited_when") < F.add_months(F.lit(last), 1))
    orders, lines = s.raw.sales_orders, s.raw.order_lines
    of_orders = lines.join(orders.where(edited).select("order_id").distinct(), "order_id", "left_semi")
    touched = lines.where(edited).select("order_line_id").unionByName(of_orders.select("order_line_id")).distinct()
    lines = lines.join(touched, "order_line_id", "left_semi")
    orders = orders.join(lines.select("order_id").distinct(), "order_id", "left_semi")
    l, o = _held(lines, "order_line_id").alias("l"), _held(orders, "order_id").alias("o")

    def before(start: str, end: str) -> Column:
        return F.col(end).isNull() | (F.col(start) < F.col(end))

    together = l.join(o, (F.col("l.order_id") == F.col("o.order_id")) & before("l.since", "o.until") & before("o.since", "l.until"))
    net = F.coalesce(line_amount("l.quantity", "l.unit_price"), F.lit(0)).cast(TOTAL)
    booked = F.struct(F.greatest("l.since", "o.since").alias("posting_month"), F.lit(1).alias("sign"))
    taken_back = F.struct(F.least("l.until", "o.until").alias("posting_month"), F.lit(-1).alias("sign"))
    changes = together.where(F.col("o.order_date").isNotNull()).select(
        "l.stock_item_id", month_start("o.order_date").alias("sales_month"),
        F.col("l.quantity").alias("units"), net.alias("net"), F.inline(F.array(booked, taken_back)),
    )
    return (
        changes.where(F.col("posting_month").between(F.lit(first), F.lit(last)))
        .groupBy(*KEYS, "posting_month")
        .agg(F.sum(F.col("units") * F.col("sign")).alias("units_change"), F.sum(F.col("net") * F.col("sign")).cast(TOTAL).alias("net_change"))
        .where((F.col("units_change") != 0) | (F.col("net_change") != 0))
    )


class SalesLedger:
    """Entries by posting month, and the present sales by sales month that they add up to."""

    def __init__(self, spark: SparkSession, path: str):
        self.entries = PartitionedTable(spark, f"{path}/entries", ENTRIES, "posting_month")
        self.balances = PartitionedTable(spark, f"{path}/balances", BALANCES, "sales_month")

    def post(self, s: Store, first, last) -> None:
        """Book the edits of the months from ``first`` to ``last``; posting them again changes nothing.

        Only those posting months are written, and the balances of the sales months they touch.
        """
        first, last = as_date(first), as_date(last)
        new = entries_between(s, first, last).checkpoint()
        posted = F.col("posting_month").between(F.lit(first), F.lit(last))
        old = self.entries.read().where(posted)
        months = self.balances.partitions_of(new) | self.balances.partitions_of(old)
        self.entries.replace(self.entries.partitions_of(new) | self.entries.partitions_of(old), new)
        sums = self.entries.read().where(F.col("sales_month").isin(months)).groupBy(*KEYS).agg(
            F.sum("units_change").alias("units"), F.sum("net_change").cast(TOTAL).alias("net_amount")
        )
        self.balances.replace(months, sums)


POSTINGS = (("1970-01-01", "2014-12-01"), ("2015-01-01", "2016-12-01"), ("2017-01-01", "9998-12-01"))


def item_sales_ledger(spark: SparkSession, root: str, postings=POSTINGS) -> DataFrame:
    """Entries of a fresh ledger after posting all edits, some months at a time."""
    ledger, s = SalesLedger(spark, new_work_dir(spark, "item_sales_ledger")), Store.load(spark, root)
    for first, last in postings:
        ledger.post(s, first, last)
    return ledger.entries.read()
