"""What the stored JSON documents hold: parsed once, then profiled by member.

Documents come from several tables.  Loading parses each into a VARIANT
column and marks those that are not exactly one JSON value; what reads them
later needs no parser.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import json as J
from stockroom.session import new_work_dir
from stockroom.sinks.tables import overwrite_table
from stockroom.sources.catalog import Catalog

# Table, id and text column of each kind of document.
SOURCES = (
    ("purchase_documents", "document_id", "body"),
    ("purchase_confirmations", "document_id", "body"),
    ("stock_items", "stock_item_id", "custom_fields"),
    ("invoices", "invoice_id", "returned_delivery_data"),
)
TYPES = ["null", "string", "number", "boolean", "array", "object"]


def load_documents(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Parse all documents into ``table``: source, document_id, is_valid, kind and document.

    A valid document that repeats a member name has no VARIANT form; only its
    ``kind`` is known.
    """
    raw = Catalog(spark, root)
    texts = reduce(
        DataFrame.unionByName,
        [
            raw.table(source)
            .select(F.lit(source).alias("source"), F.col(key).alias("document_id"), F.col(text).alias("text"))
            .where(F.col("text").isNotNull())
            .distinct()
            for source, key, text in SOURCES
        ],
    )
    valid = J.is_one_value("text")
    document = F.when(valid, F.try_parse_json("text"))
    opening = F.substring(F.regexp_replace("text", r"^\s+", ""), 1, 1)
    kind = F.coalesce(J.variant_kind(document), F.when(valid, F.when(opening == "[", J.TYPE_ARRAY).otherwise(J.TYPE_OBJECT)))
    rows = texts.select("source", "document_id", valid.alias("is_valid"), kind.alias("kind"), document.alias("document"))
    return overwrite_table(rows, table)


def malformed_documents(documents: DataFrame) -> DataFrame:
    """Table and id of the loaded documents that are not exactly one JSON value."""
    return documents.where(~F.col("is_valid")).select("source", "document_id")


def member_profile(documents: DataFrame) -> DataFrame:
    """How many loaded documents hold a value at each path, by JSON type, and how many values there are.

    Each round opens the objects and arrays of the level before, so there are
    as many as the deepest document has levels.
    """
    spark = documents.sparkSession
    valid = documents.where(F.col("is_valid"))
    values = valid.select("source", "document_id", F.lit("$").alias("path"), "kind", F.col("document").alias("value"))
    levels = []
    while True:
        levels.append(values.select("source", "document_id", "path", "kind"))
        containers = values.where(F.col("kind").isin(J.TYPE_ARRAY, J.TYPE_OBJECT))
        inner = containers.select("source", "document_id", "path", F.col("value").alias("outer_value")).lateralJoin(
            spark.tvf.variant_explode(F.col("outer_value").outer())
        )
        step: Column = F.when(F.col("key").isNull(), "[]").otherwise(F.concat(F.lit("."), F.col("key")))
        values = inner.select(
            "source", "document_id", F.concat("path", step).alias("path"), J.variant_kind(F.col("value")).alias("kind"), "value"
        )
        values = overwrite_table(values, new_work_dir(spark, "document_values"))
        if values.isEmpty():
            break
    found = reduce(DataFrame.unionByName, levels).groupBy("source", "path", "kind", "document_id").agg(F.count(F.lit(1)).alias("n"))
    counts = [F.count(F.lit(1)).alias("documents"), F.sum("n").alias("occurrences")]
    named = found.withColumn("type", F.lit(TYPES)[F.col("kind")]).groupBy("source", "path", "type").agg(*counts)
    malformed = malformed_documents(documents).groupBy("source").agg(F.count(F.lit(1)).alias("documents"))
    return named.unionByName(
        malformed.select("source", F.lit("$").alias("path"), F.lit("malformed").alias("type"), "documents", F.col("documents").alias("occurrences"))
    )


def document_member_profile(spark: SparkSession, root: str) -> DataFrame:
    """Members of all stored JSON documents, by type, after loading them into a fresh table."""
    return member_profile(load_documents(spark, root, new_work_dir(spark, "documents")))
