"""Star-schema load: dimensions, order staging and the order fact.

Dimensions are written first so their surrogate keys are fixed on disk;
staging looks keys up in the written dimensions.  Dimension joins are left
to adaptive execution: small dimensions are broadcast when their measured
size allows, and a hot customer's partition is split when skewed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions import json as J
from stockroom.functions.dates import open_end
from stockroom.functions.numeric import gross_amount, net_amount, tax_amount
from stockroom.functions.text import fold
from stockroom.operators.joins import explode_either
from stockroom.operators.keys import assign_keys
from stockroom.plans.model import Store
from stockroom.session import new_work_dir
from stockroom.sinks.keys import keep_keys
from stockroom.sinks.tables import append_rows, create_table, overwrite_table, read_table
from stockroom.sinks.versioned import VersionedTable
from stockroom.sources.schemas import COUNTRIES

log = logging.getLogger(__name__)

MAX_DESCRIPTION = 100

STAGING = T.StructType(
    [
        T.StructField(name, dtype, True)
        for name, dtype in [
            ("city_key", T.LongType()), ("customer_key", T.LongType()), ("stock_item_key", T.LongType()),
            ("order_date_key", T.DateType()), ("picked_date_key", T.DateType()),
            ("salesperson_key", T.LongType()), ("picker_key", T.LongType()), ("order_id", T.LongType()),
            ("backorder_id", T.LongType()), ("description", T.VarcharType(100)),
            ("package", T.VarcharType(50)), ("quantity", T.IntegerType()),
            ("unit_price", T.DecimalType(18, 2)), ("tax_rate", T.DecimalType(18, 3)),
            ("total_excluding_tax", T.DecimalType(18, 2)), ("tax_amount", T.DecimalType(18, 2)),
            ("total_including_tax", T.DecimalType(18, 2)), ("lineage_key", T.IntegerType()),
            ("city_id", T.LongType()), ("customer_id", T.LongType()), ("stock_item_id", T.LongType()),
            ("salesperson_id", T.LongType()), ("picker_id", T.LongType()),
            ("last_modified_when", T.TimestampNTZType()),
        ]
    ]
)
FACT_COLUMNS = STAGING.names[:18]


def city_dimension_rows(s: Store) -> DataFrame:
    countries = s.countries.select("country_id", "country_name", "continent", "region", "subregion")
    versions = s.city_history.dropDuplicates(["city_id", "valid_from"])
    return versions.join(countries, "country_id", "left").select(
        "city_id", "city_name", "state_province_name", "sales_territory", "latest_recorded_population",
        "country_name", "continent", "region", "subregion", "valid_from", "valid_to",
    )


def customer_dimension_rows(s: Store) -> DataFrame:
    versions = s.raw.customers.dropDuplicates(["customer_id", "valid_from"])
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    bill_to = s.customers.select(
        F.col("customer_id").alias("bill_to_customer_id"), F.col("customer_name").alias("bill_to_customer_name")
    )
    people = s.people.select(F.col("person_id").alias("primary_contact_person_id"), F.col("full_name").alias("primary_contact"))
    return (
        versions.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(w), open_end()))
        .join(bill_to, "bill_to_customer_id", "left")
        .join(people, "primary_contact_person_id", "left")
        .select(
            "customer_id", "customer_name", "customer_category", "buying_group", "delivery_postal_code",
            "bill_to_customer_name", "primary_contact", "valid_from", "valid_to",
        )
    )


def employee_dimension_rows(s: Store) -> DataFrame:
    return s.people.where(F.col("is_employee")).select(
        F.col("person_id").alias("employee_id"),
        F.col("full_name").alias("employee_name"),
        "preferred_name",
        "is_salesperson",
        "valid_from",
        open_end().alias("valid_to"),
    )


def stock_item_dimension_rows(s: Store) -> DataFrame:
    return s.stock_items.select(
        "stock_item_id", "stock_item_name", "color",
        F.col("unit_package").alias("selling_package"), F.col("outer_package").alias("buying_package"),
        "brand", "size", "lead_time_days", "quantity_per_outer", "is_chiller_stock", "barcode",
        "tax_rate", "unit_price", "recommended_retail_price", "typical_weight_per_unit",
        "valid_from", open_end().alias("valid_to"),
    )


DIMENSIONS = {
    "city": (city_dimension_rows, ["city_id", "valid_from"], "city_key"),
    "customer": (customer_dimension_rows, ["customer_id", "valid_from"], "customer_key"),
    "employee": (employee_dimension_rows, ["employee_id"], "employee_key"),
    "stock_item": (stock_item_dimension_rows, ["stock_item_id"], "stock_item_key"),
}


def dimension(s: Store, name: str, location: str) -> VersionedTable:
    """The dimension table ``name`` at ``location``."""
    rows, _, key = DIMENSIONS[name]
    return VersionedTable(s.spark, location, T.StructType([T.StructField(key, T.LongType()), *rows(s).schema.fields]))


def write_dimension(s: Store, name: str, location: str) -> DataFrame:
    """Bring a dimension up to date with the store; a member's key never changes.

    Members that the store no longer has stay as they were, since facts may name them.
    """
    make_rows, natural_key, key = DIMENSIONS[name]
    rows = make_rows(s)
    keys = keep_keys(rows, natural_key, key, f"{location}/keys")
    table = dimension(s, name, location)
    gone = table.read().join(rows.select(*natural_key), natural_key, "left_anti")
    table.commit(rows.join(keys, natural_key).select(key, *rows.columns).unionByName(gone))
    return table.read()


def write_dimensions(s: Store, warehouse: str) -> dict[str, DataFrame]:
    return {name: write_dimension(s, name, f"{warehouse}/{name}_dimension") for name in DIMENSIONS}


def city_dimension(spark: SparkSession, root: str) -> DataFrame:
    """City dimension written to a fresh warehouse folder."""
    return write_dimension(Store.load(spark, root), "city", new_work_dir(spark, "city_dimension"))


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension written to a fresh warehouse folder."""
    return write_dimension(Store.load(spark, root), "customer", new_work_dir(spark, "customer_dimension"))


def employee_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Employee dimension written to a fresh warehouse folder."""
    return write_dimension(Store.load(spark, root), "employee", new_work_dir(spark, "employee_dimension"))


def stock_item_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Stock item dimension written to a fresh warehouse folder."""
    return write_dimension(Store.load(spark, root), "stock_item", new_work_dir(spark, "stock_item_dimension"))


def write_origin_dimension(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Country-of-manufacture dimension: item origins matched by name or code."""
    s = Store.load(spark, root)
    members = J.object_members("custom_fields")
    origins = (
        s.stock_items.select(fold(J.string_member(members, "CountryOfManufacture")).alias("origin"))
        .where(F.col("origin").isNotNull())
        .distinct()
    )
    countries = explode_either(
        s.countries.select("*", fold("country_name").alias("_by_name"), fold("iso_alpha3_code").alias("_by_code")),
        ["_by_name", "_by_code"],
        "origin",
    )
    matched = origins.join(countries, "origin").select(
        F.col("country_id").alias("source_country_id"), *[c for c in COUNTRIES.names if c != "country_id"]
    )
    keyed = assign_keys(matched, ["country_name"], "origin_key")
    return overwrite_table(keyed.select("origin_key", *matched.columns), location)


def origin_country_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Origin dimension written to a fresh warehouse folder."""
    return write_origin_dimension(spark, root, new_work_dir(spark, "origin_dimension"))


def staging_rows(s: Store, dims: dict[str, DataFrame], lineage: int) -> DataFrame:
    """Order lines with amounts and surrogate keys, before the length check.

    As the source load is written, the picker is looked up in the customer
    dimension and every matching dimension version multiplies the line.
    """
    orders = s.orders.select(
        "order_id", "customer_id", "salesperson_person_id", "picked_by_person_id",
        "backorder_order_id", "order_date", "expected_delivery_date", "last_edited_when",
    )
    customers = s.customers.select("customer_id", F.col("delivery_city_id").alias("city_id"))
    city = dims["city"].select("city_id", "city_key")
    customer = dims["customer"].select("customer_id", "customer_key")
    employee = dims["employee"].select(F.col("employee_id").alias("salesperson_person_id"), F.col("employee_key").alias("salesperson_key"))
    item = dims["stock_item"].select("stock_item_id", "stock_item_key")
    picker = dims["customer"].select(F.col("customer_id").alias("picked_by_person_id"), F.col("customer_key").alias("picker_key"))
    q, p, r = "quantity", "unit_price", "tax_rate"
    return (
        s.order_lines.select("order_id", "stock_item_id", "description", "package_type", q, p, r)
        .join(orders, "order_id")
        .join(customers, "customer_id")
        .join(city, "city_id")
        .join(customer, "customer_id")
        .join(employee, "salesperson_person_id")
        .join(item, "stock_item_id")
        .join(picker, "picked_by_person_id")
        .select(
            "city_key", "customer_key", "stock_item_key",
            F.col("order_date").alias("order_date_key"),
            F.col("expected_delivery_date").alias("picked_date_key"),
            "salesperson_key", "picker_key", "order_id",
            F.col("backorder_order_id").alias("backorder_id"),
            "description", F.col("package_type").alias("package"), q, p, r,
            net_amount(q, p).alias("total_excluding_tax"),
            tax_amount(q, p, r).alias("tax_amount"),
            gross_amount(q, p, r).alias("total_including_tax"),
            F.lit(lineage).alias("lineage_key"),
            "city_id", "customer_id", "stock_item_id",
            F.col("salesperson_person_id").alias("salesperson_id"),
            F.col("picked_by_person_id").alias("picker_id"),
            F.col("last_edited_when").alias("last_modified_when"),
        )
    )


def conform_staging(df: DataFrame) -> DataFrame:
    """Cast to the declared staging types (text limits checked before)."""
    return df.select(
        *[
            F.col(f.name).cast("string" if isinstance(f.dataType, T.VarcharType) else f.dataType).alias(f.name)
            for f in STAGING.fields
        ]
    )


def load_order_staging(
    spark: SparkSession, root: str, warehouse: str, lineage: int = 8
) -> DataFrame:
    """Replace the staging table under ``warehouse`` with this lineage's lines."""
    s = Store.load(spark, root)
    dims = write_dimensions(s, warehouse)
    rows = staging_rows(s, dims, lineage).checkpoint()
    too_long = F.coalesce(F.char_length("description") > MAX_DESCRIPTION, F.lit(False))
    left_out = rows.where(too_long).count()
    if left_out:
        log.warning("order staging: %d lines left out for descriptions over %d characters", left_out, MAX_DESCRIPTION)
    return overwrite_table(conform_staging(rows.where(~too_long)), f"{warehouse}/order_staging")


def order_staging_load(spark: SparkSession, root: str, lineage: int = 8) -> DataFrame:
    """Order staging loaded into a fresh warehouse folder."""
    return load_order_staging(spark, root, new_work_dir(spark, "warehouse"), lineage)


# Text limits are checked when lines are staged; the fact table stores plain strings.
FACTS = T.StructType(
    [
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.VarcharType) else f.dataType)
        for f in STAGING.fields[: len(FACT_COLUMNS)]
    ]
)


def read_order_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """The order fact table, which is partitioned by lineage."""
    return spark.read.schema(FACTS).parquet(f"{warehouse}/order_fact").select(*FACT_COLUMNS)


def append_order_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Append every staging row's first 18 columns to the fact table."""
    staging = spark.read.parquet(f"{warehouse}/order_staging").select(*FACT_COLUMNS)
    staging.write.mode("append").partitionBy("lineage_key").parquet(f"{warehouse}/order_fact")
    return read_order_fact(spark, warehouse)


def order_fact_append(spark: SparkSession, root: str, lineage: int = 8) -> DataFrame:
    """Stage the order lines, then publish them to an empty fact table."""
    warehouse = new_work_dir(spark, "warehouse")
    load_order_staging(spark, root, warehouse, lineage)
    return append_order_fact(spark, warehouse)


LINEAGE_LEDGER = T.StructType(
    [T.StructField("lineage_key", T.IntegerType(), True), T.StructField("rows", T.LongType(), True)]
)


def publish_lineage(spark: SparkSession, warehouse: str, lineage: int) -> bool:
    """Publish the staged rows of ``lineage`` to the fact table at most once.

    The fact table is partitioned by lineage; a lineage is written with a
    dynamic partition overwrite, which replaces any rows that a stopped run
    or a plain append left for it, and is recorded in the ledger only after that write commits.
    Returns whether rows were written.
    """
    ledger = f"{warehouse}/order_fact_lineages"
    create_table(spark, ledger, LINEAGE_LEDGER)
    if read_table(spark, ledger, LINEAGE_LEDGER).where(F.col("lineage_key") == lineage).count():
        return False
    staged = spark.read.parquet(f"{warehouse}/order_staging").where(F.col("lineage_key") == lineage)
    staged.select(*FACT_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "lineage_key"
    ).parquet(f"{warehouse}/order_fact")
    rows = read_order_fact(spark, warehouse).where(F.col("lineage_key") == lineage).count()
    append_rows(spark.createDataFrame([(lineage, rows)], LINEAGE_LEDGER), ledger)
    return True


def order_fact_incremental_load(spark: SparkSession, root: str, lineage: int = 8) -> DataFrame:
    """Stage a lineage, publish it, and publish it again: one copy remains."""
    warehouse = new_work_dir(spark, "warehouse")
    load_order_staging(spark, root, warehouse, lineage)
    publish_lineage(spark, warehouse, lineage)
    publish_lineage(spark, warehouse, lineage)
    return read_order_fact(spark, warehouse)
