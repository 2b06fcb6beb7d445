"""Structured Streaming jobs over arriving extract files.

Each job reads a table folder as a file stream with its declared schema,
keeps its progress in a checkpoint folder, and writes through
``foreachBatch`` with idempotent merges (or complete-mode aggregates), so a
restart neither loses nor repeats an effect.  No row is dropped for
lateness: results converge to the batch definition whatever the arrival
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.numeric import TOTAL, line_amount
from stockroom.operators.versions import latest_version
from stockroom.session import new_work_dir
from stockroom.sinks.blocks import NewestRows
from stockroom.sinks.versioned import VersionedTable
from stockroom.sources import schemas
from stockroom.sources.catalog import Catalog, table_path

DAILY_TOTALS = T.StructType(
    [
        T.StructField("order_date", T.DateType(), True),
        T.StructField("orders", T.LongType(), True),
        T.StructField("lines", T.LongType(), True),
        T.StructField("units", T.LongType(), True),
        T.StructField("net_amount", T.DecimalType(38, 2), True),
    ]
)


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int = 64) -> DataFrame:
    """A table as a file stream: new files in its folder arrive as new rows.

    A table stored as a single file is streamed from its parent folder with
    a filter on the file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.schema(schemas.TABLES[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        return reader.option("pathGlobFilter", path.rstrip("/").split("/")[-1]).parquet(root)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_current_orders(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    """Upsert arriving order rows into the current orders table at ``target``."""
    table = NewestRows(spark, target, schemas.SALES_ORDERS, "order_id", "last_edited_when")

    def merge(batch: DataFrame, _batch_id: int) -> None:
        table.merge(batch)

    _run(stream_table(spark, root, "sales_orders").writeStream.foreachBatch(merge), checkpoint)
    return table.read()


def current_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current orders maintained from the order stream (run, then restarted)."""
    work = new_work_dir(spark, "current_orders_stream")
    run_current_orders(spark, root, f"{work}/table", f"{work}/checkpoint")
    return run_current_orders(spark, root, f"{work}/table", f"{work}/checkpoint")


def run_daily_order_totals(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Keep per-day order totals current as order line versions arrive.

    Each micro-batch upserts the newest line versions, then recomputes the
    totals of only the order dates the batch touched and swaps them in.
    """
    lines_table = NewestRows(spark, f"{work}/lines", schemas.ORDER_LINES, "order_line_id", "last_edited_when")
    totals_table = VersionedTable(spark, f"{work}/totals", DAILY_TOTALS)
    orders = latest_version(Catalog(spark, root).sales_orders, "order_id", "last_edited_when").where(
        F.col("order_date").isNotNull()
    ).select("order_id", "order_date")

    def merge(batch: DataFrame, _batch_id: int) -> None:
        if batch.isEmpty():
            return
        # Both tables get one version per batch with rows.  If lines are one ahead, an earlier try
        # stopped between the two commits and has already merged this batch.
        done = totals_table.current_version()
        previous = lines_table.read(done)
        if lines_table.current_version() == done:
            lines_table.merge(batch)
        current = lines_table.read(done + 1)
        # Dates of both the replaced and the new versions of the batch's lines.
        ids = batch.select("order_line_id").distinct()
        touched = ids.join(previous, "order_line_id").select("order_id").unionByName(
            ids.join(current, "order_line_id").select("order_id")
        )
        dates = touched.join(orders, "order_id").select("order_date").distinct()
        fresh = (
            current.join(orders, "order_id")
            .join(dates, "order_date", "left_semi")
            .groupBy("order_date")
            .agg(
                F.countDistinct("order_id").alias("orders"),
                F.count(F.lit(1)).alias("lines"),
                F.sum("quantity").cast("long").alias("units"),
                F.coalesce(F.sum(line_amount("quantity", "unit_price")), F.lit(0)).cast(TOTAL).alias("net_amount"),
            )
        )
        kept = totals_table.read().join(dates, "order_date", "left_anti")
        totals_table.commit(kept.unionByName(fresh))

    _run(stream_table(spark, root, "order_lines").writeStream.foreachBatch(merge), f"{work}/checkpoint")
    return totals_table.read()


def daily_order_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-day order totals maintained from the order line stream."""
    return run_daily_order_totals(spark, root, new_work_dir(spark, "daily_totals_stream"))


def _complete_mode(spark: SparkSession, aggregate: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Run a complete-mode aggregate, each batch publishing the next version of the result table."""
    table = VersionedTable(spark, target, aggregate.schema)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        table.commit(batch)

    _run(aggregate.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return table.read()


def delivered_invoices_stream(spark: SparkSession, root: str) -> DataFrame:
    """Delivered invoices per delivery day and method from the invoice stream.

    A re-sent invoice is dropped by streaming de-duplication on its id; the
    de-duplication state lives in the checkpoint, so restarts keep it.
    """
    work = new_work_dir(spark, "delivered_invoices_stream")
    delivered = (
        stream_table(spark, root, "invoices")
        .where(F.col("confirmed_delivery_time").isNotNull())
        .dropDuplicates(["invoice_id"])
        .groupBy(F.to_date("confirmed_delivery_time").alias("delivery_date"), "delivery_method")
        .agg(F.count(F.lit(1)).alias("delivered"))
    )
    return _complete_mode(spark, delivered, f"{work}/table", f"{work}/checkpoint")


def late_arriving_lines_stream(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    """Per arrival day: line versions arrived, and those a month or more late."""
    work = new_work_dir(spark, "late_lines_stream")
    orders = latest_version(Catalog(spark, root).sales_orders, "order_id", "last_edited_when").select(
        "order_id", "order_date"
    )
    late = F.col("last_edited_when") >= F.date_add("order_date", late_days).cast("timestamp_ntz")
    versions = (
        stream_table(spark, root, "order_lines")
        .select("order_line_id", "order_id", "last_edited_when")
        .dropDuplicates(["order_line_id", "last_edited_when"])
        .join(orders, "order_id", "left")
        .groupBy(F.to_date("last_edited_when").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_versions"),
        )
    )
    return _complete_mode(spark, versions, f"{work}/table", f"{work}/checkpoint")
