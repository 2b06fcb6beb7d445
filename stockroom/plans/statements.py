"""Monthly statements of billed accounts, in pages of limited length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import month_start
from stockroom.functions.numeric import TOTAL
from stockroom.operators.running import running_totals
from stockroom.plans.invoicing import invoice_json
from stockroom.plans.model import Store
from stockroom.session import new_work_dir
from stockroom.sinks.tables import overwrite_table

STATEMENT = ["bill_to_customer_id", "month_start"]


def statement_pages(s: Store, per_page: int) -> DataFrame:
    """The invoices of each account and month, ``per_page`` to a page, with the sums carried between pages.

    Positions come from running counts, so one account may have any number
    of invoices.  Only page numbers meet the documents, and a page is all
    that is ever put together.
    """
    sums = s.invoice_lines.groupBy("invoice_id").agg(F.sum("extended_price").cast(TOTAL).alias("lines_total"))
    value = F.coalesce("lines_total", F.lit(0).cast(TOTAL))
    invoices = s.invoices.join(sums, "invoice_id", "left").select(
        "invoice_id", "bill_to_customer_id", month_start("invoice_date").alias("month_start"), "invoice_date",
        F.when(F.col("is_credit_note"), -value).otherwise(value).alias("amount"),
        F.lit(1).alias("invoices"),
    )
    placed = running_totals(invoices, STATEMENT, ["invoice_date", "invoice_id"], ["invoices", "amount"])
    page = (F.floor(F.col("invoices_before") / per_page) + 1).cast("int").alias("page")
    entries = F.array_sort(F.collect_list(F.struct("invoices_before", "document")))
    pages = (
        placed.select("*", page)
        .join(invoice_json(s), "invoice_id")
        .groupBy(*STATEMENT, "page")
        .agg(
            F.min_by("amount_before", "invoices_before").cast(TOTAL).alias("brought_forward"),
            F.sum("amount").alias("page_total"),
            F.concat(F.lit("["), F.array_join(F.transform(entries, lambda e: e["document"]), ","), F.lit("]")).alias("document"),
        )
    )
    names = s.customers.select(F.col("customer_id").alias("bill_to_customer_id"), F.col("customer_name").alias("account_name"))
    return pages.join(names, "bill_to_customer_id", "left").select(
        *STATEMENT, "page", "account_name", "brought_forward",
        (F.col("brought_forward") + F.col("page_total")).cast(TOTAL).alias("carried_forward"),
        "document",
    )


def write_account_statements(spark: SparkSession, root: str, table: str, per_page: int = 50) -> DataFrame:
    """Write all statement pages to ``table``, replacing earlier ones."""
    return overwrite_table(statement_pages(Store.load(spark, root), per_page), table)


def account_statements(spark: SparkSession, root: str, per_page: int = 50) -> DataFrame:
    """Statement pages in a fresh table."""
    return write_account_statements(spark, root, new_work_dir(spark, "account_statements"), per_page)
