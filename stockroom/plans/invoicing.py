"""Invoice documents: JSON with nested lines, per invoice and per day.

Lines are nested with ``collect_list`` grouped by invoice, a group bounded
by the lines of one invoice; ``to_json`` omits NULL members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.operators.keys import assign_keys
from stockroom.plans.model import Store
from stockroom.session import new_work_dir
from stockroom.sinks.tables import append_rows, create_table, read_table

DOCUMENTS = T.StructType(
    [
        T.StructField("id", T.IntegerType(), True),
        T.StructField("del_date", T.TimestampNTZType(), True),
        T.StructField("table_value", T.StringType(), True),
    ]
)

# Timestamps keep their microseconds.
EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def invoice_objects(s: Store) -> DataFrame:
    """Invoices having lines, with ``doc``: the invoice struct holding ``il``."""
    lines = s.invoice_lines
    nested = lines.groupBy("invoice_id").agg(F.collect_list(F.struct(*lines.columns)).alias("il"))
    invoices = s.invoices
    return invoices.join(nested, "invoice_id").select(
        "invoice_id",
        "invoice_date",
        F.struct(*[invoices[c] for c in invoices.columns], F.col("il")).alias("doc"),
    )


def invoice_json(s: Store) -> DataFrame:
    """(invoice_id, document) of every invoice; ``il`` is empty for one without lines."""
    columns = s.invoice_lines.columns
    nested = s.invoice_lines.groupBy("invoice_id").agg(F.collect_list(F.struct(*columns)).alias("il"))
    invoices = s.invoices
    lines = F.coalesce("il", F.array().cast(nested.schema["il"].dataType)).alias("il")
    doc = F.struct(*[invoices[c] for c in invoices.columns], lines)
    return invoices.join(nested, "invoice_id", "left").select("invoice_id", F.to_json(doc, EXACT_TIMES).alias("document"))


def invoice_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per invoice with its lines nested under ``il``."""
    objects = invoice_objects(Store.load(spark, root))
    return objects.select("invoice_id", "invoice_date", F.to_json("doc", EXACT_TIMES).alias("document"))


def export_invoice_documents(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write one JSON line per invoice to ``folder`` and return the export."""
    invoice_documents(spark, root).select("document").write.mode("overwrite").text(folder)
    exported = spark.read.text(folder)
    return exported.select(
        F.get_json_object("value", "$.invoice_id").cast("long").alias("invoice_id"),
        F.get_json_object("value", "$.invoice_date").cast("date").alias("invoice_date"),
        F.col("value").alias("document"),
    )


def invoice_documents_export(spark: SparkSession, root: str) -> DataFrame:
    """Export invoice documents to a fresh folder under the shared work folder."""
    return export_invoice_documents(spark, root, new_work_dir(spark, "invoice_documents"))


def daily_documents(spark: SparkSession, root: str, customer_id: int) -> DataFrame:
    """(invoice_date, table_value) for each date the customer was invoiced.

    A day's document holds every invoice of that date with its lines; ``[]``
    when none of them has lines.
    """
    s = Store.load(spark, root)
    dates = s.invoices.where(F.col("customer_id") == customer_id).select("invoice_date").distinct()
    objects = invoice_objects(s).select("invoice_date", "doc")
    return dates.join(objects, "invoice_date", "left").groupBy("invoice_date").agg(
        F.to_json(F.collect_list("doc"), EXACT_TIMES).alias("table_value")
    )


def append_daily_invoice_documents(
    spark: SparkSession, root: str, table: str, customer_id: int = 1
) -> DataFrame:
    """Append the customer's daily documents to ``table``, numbered after its last id."""
    create_table(spark, table, DOCUMENTS)
    next_id = read_table(spark, table, DOCUMENTS).agg(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    docs = assign_keys(daily_documents(spark, root, customer_id), ["invoice_date"], "id", start=next_id)
    rows = docs.select(
        F.col("id").cast("int").alias("id"),
        F.col("invoice_date").cast("timestamp_ntz").alias("del_date"),
        "table_value",
    )
    append_rows(rows, table)
    return read_table(spark, table, DOCUMENTS)


def daily_invoice_documents(spark: SparkSession, root: str, customer_id: int = 1) -> DataFrame:
    """Daily invoice documents of one customer in a fresh document table."""
    table = f"{new_work_dir(spark, 'invoice_day_documents')}/table"
    return append_daily_invoice_documents(spark, root, table, customer_id)
