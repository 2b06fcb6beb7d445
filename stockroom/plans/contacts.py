"""Contact and account reports over customers, suppliers and people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.text import same_text
from stockroom.operators.graph import resolve_roots
from stockroom.operators.joins import explode_either
from stockroom.plans.model import Store
from stockroom.session import new_work_dir
from stockroom.sinks.tables import overwrite_table

DIRECTORY_COLUMNS = ["full_name", "fax_number", "phone_number", "company_phone", "company_fax"]


def _company_contacts(companies: DataFrame, people: DataFrame) -> DataFrame:
    """Primary and alternate contacts of each company with the company's numbers.

    The ``primary OR alternate`` match is an equi-join on the exploded pair
    of ids, so a person holding both roles appears once and no nested-loop
    join is needed.
    """
    contacts = explode_either(
        companies.select(
            "primary_contact_person_id",
            "alternate_contact_person_id",
            F.col("phone_number").alias("company_phone"),
            F.col("fax_number").alias("company_fax"),
        ),
        ["primary_contact_person_id", "alternate_contact_person_id"],
        "person_id",
    )
    return contacts.join(people, "person_id").select(
        "full_name", "fax_number", "phone_number", "company_phone", "company_fax"
    )


def contact_directory(spark: SparkSession, root: str) -> DataFrame:
    """Phone and fax directory of employees and of company contacts."""
    s = Store.load(spark, root)
    people = s.people.select("person_id", "full_name", "fax_number", "phone_number")
    employees = s.people.where(F.col("is_employee")).select(
        "full_name",
        "fax_number",
        "phone_number",
        F.col("phone_number").alias("company_phone"),
        F.col("fax_number").alias("company_fax"),
    )
    return (
        employees.unionByName(_company_contacts(s.customers, people))
        .unionByName(_company_contacts(s.suppliers, people))
        .distinct()
    )


def customers_sharing_contact_phone(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose phone equals their primary contact's phone."""
    s = Store.load(spark, root)
    people = s.people.select(
        F.col("person_id").alias("primary_contact_person_id"),
        F.col("phone_number").alias("contact_phone"),
    )
    return (
        s.customers.join(people, "primary_contact_person_id")
        .where(same_text("phone_number", "contact_phone"))
        .select("customer_id", "customer_name")
    )


def customer_contact_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's contact people with their roles; both roles listed once."""
    s = Store.load(spark, root)
    pairs = explode_either(
        s.customers.select("customer_id", "primary_contact_person_id", "alternate_contact_person_id"),
        ["primary_contact_person_id", "alternate_contact_person_id"],
        "person_id",
    )
    people = s.people.select("person_id", "full_name")
    return pairs.join(people, "person_id", "left").select(
        "customer_id",
        "person_id",
        F.coalesce(F.col("person_id") == F.col("primary_contact_person_id"), F.lit(False)).alias("is_primary"),
        F.coalesce(F.col("person_id") == F.col("alternate_contact_person_id"), F.lit(False)).alias(
            "is_alternate"
        ),
        "full_name",
    )


def bill_to_roots(spark: SparkSession, root: str) -> DataFrame:
    """The top account each customer's bills roll up to, and the steps taken."""
    s = Store.load(spark, root)
    customers = s.customers.select("customer_id", "bill_to_customer_id")
    known = customers.select(F.col("customer_id").alias("bill_to_customer_id"), F.lit(True).alias("known"))
    parents = customers.join(known, "bill_to_customer_id", "left").select(
        F.col("customer_id").alias("node"),
        F.when(
            F.col("known") & (F.col("bill_to_customer_id") != F.col("customer_id")),
            F.col("bill_to_customer_id"),
        ).alias("parent"),
    )
    return resolve_roots(parents).select(
        F.col("node").alias("customer_id"),
        F.col("root").alias("root_customer_id"),
        "depth",
    )


# Letter case and trailing spaces make no difference, accents do.
SAME_NAME = "UTF8_LCASE_RTRIM"


def write_contact_ids(s: Store, table: str) -> DataFrame:
    """Write which contact every person belongs to: person_id, contact_id.

    People with the same name and e-mail address are one contact, named after
    the smallest person_id.  Without an address a person is a contact alone.
    """
    name, email = F.collate("full_name", SAME_NAME).alias("name"), F.collate("email_address", SAME_NAME).alias("email")
    people = s.people.where(F.col("email_address").isNotNull()).select("person_id", name, email)
    contacts = people.groupBy("name", "email").agg(F.min("person_id").alias("contact_id"))
    alone = s.people.where(F.col("email_address").isNull()).select("person_id", F.col("person_id").alias("contact_id"))
    return overwrite_table(people.join(contacts, ["name", "email"]).select("person_id", "contact_id").unionByName(alone), table)


def contacts_of(s: Store, ids: DataFrame) -> DataFrame:
    """One row for each contact in ``ids`` with the customers and suppliers that name any of its people."""
    roles = ["primary_contact_person_id", "alternate_contact_person_id"]

    def companies(table: DataFrame, key: str, name: str) -> DataFrame:
        named = explode_either(table.select(key, *roles), roles, "person_id").join(ids, "person_id")
        return named.select("contact_id", key).distinct().groupBy("contact_id").agg(F.count(F.lit(1)).alias(name))

    newest = F.when(F.col("phone_number").isNotNull(), F.struct("valid_from", -F.col("person_id")))
    merged = s.people.join(ids, "person_id").groupBy("contact_id").agg(
        F.min_by("full_name", "person_id").alias("full_name"),
        F.count(F.lit(1)).alias("people"),
        F.max_by("phone_number", newest).alias("phone_number"),
        F.bool_or("is_employee").alias("is_employee"),
    )
    return (
        merged.join(companies(s.customers, "customer_id", "customers"), "contact_id", "left")
        .join(companies(s.suppliers, "supplier_id", "suppliers"), "contact_id", "left")
        .select(*merged.columns, *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("customers", "suppliers")])
    )


def merged_contacts(spark: SparkSession, root: str) -> DataFrame:
    """People registered more than once as one contact each, after writing whom each person belongs to."""
    s = Store.load(spark, root)
    return contacts_of(s, write_contact_ids(s, new_work_dir(spark, "contact_ids")))
