"""Declared schemas of the raw wholesale tables.

Reading with a declared schema keeps every job independent of footer
inference, and makes a type change in an upstream extract fail loudly at
scan time instead of silently producing NULLs further down the plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BIN = T.BinaryType()
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 3)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COUNTRIES = _struct(
    ("country_id", LONG), ("country_name", STR), ("formal_name", STR),
    ("iso_alpha3_code", STR), ("iso_numeric_code", INT), ("country_type", STR),
    ("latest_recorded_population", LONG), ("continent", STR), ("region", STR),
    ("subregion", STR), ("border", BIN),
)

CITIES = _struct(
    ("city_id", LONG), ("city_name", STR), ("state_province_id", LONG),
    ("state_province_code", STR), ("state_province_name", STR), ("country_id", LONG),
    ("sales_territory", STR), ("latest_recorded_population", LONG),
    ("valid_from", TS), ("valid_to", TS),
)

PEOPLE = _struct(
    ("person_id", LONG), ("full_name", STR), ("preferred_name", STR),
    ("is_employee", BOOL), ("is_salesperson", BOOL), ("phone_number", STR),
    ("fax_number", STR), ("email_address", STR), ("valid_from", TS),
)

CUSTOMERS = _struct(
    ("customer_id", LONG), ("customer_name", STR), ("bill_to_customer_id", LONG),
    ("customer_category", STR), ("buying_group", STR),
    ("primary_contact_person_id", LONG), ("alternate_contact_person_id", LONG),
    ("delivery_city_id", LONG), ("postal_city_id", LONG), ("credit_limit", MONEY),
    ("account_opened_date", DATE), ("is_on_credit_hold", BOOL), ("payment_days", INT),
    ("phone_number", STR), ("fax_number", STR), ("delivery_address_line1", STR),
    ("delivery_address_line2", STR), ("delivery_postal_code", STR), ("valid_from", TS),
)

SUPPLIERS = _struct(
    ("supplier_id", LONG), ("supplier_name", STR), ("supplier_category", STR),
    ("primary_contact_person_id", LONG), ("alternate_contact_person_id", LONG),
    ("delivery_city_id", LONG), ("payment_days", INT), ("phone_number", STR),
    ("fax_number", STR), ("website_url", STR),
)

STOCK_ITEMS = _struct(
    ("stock_item_id", LONG), ("stock_item_name", STR), ("supplier_id", LONG),
    ("color", STR), ("unit_package", STR), ("outer_package", STR), ("brand", STR),
    ("size", STR), ("lead_time_days", INT), ("quantity_per_outer", INT),
    ("is_chiller_stock", BOOL), ("barcode", STR), ("tax_rate", RATE),
    ("unit_price", MONEY), ("recommended_retail_price", MONEY),
    ("typical_weight_per_unit", RATE), ("marketing_comments", STR),
    ("internal_comments", STR), ("custom_fields", STR),
    ("stock_groups", T.ArrayType(STR, True)), ("valid_from", TS),
)

SALES_ORDERS = _struct(
    ("order_id", LONG), ("customer_id", LONG), ("salesperson_person_id", LONG),
    ("picked_by_person_id", LONG), ("contact_person_id", LONG),
    ("backorder_order_id", LONG), ("order_date", DATE), ("expected_delivery_date", DATE),
    ("customer_purchase_order_number", STR), ("is_undersupply_backordered", BOOL),
    ("comments", STR), ("picking_completed_when", TS), ("last_edited_when", TS),
)

ORDER_LINES = _struct(
    ("order_line_id", LONG), ("order_id", LONG), ("stock_item_id", LONG),
    ("description", STR), ("package_type", STR), ("quantity", INT),
    ("unit_price", MONEY), ("tax_rate", RATE), ("picked_quantity", INT),
    ("picking_completed_when", TS), ("last_edited_when", TS),
)

INVOICES = _struct(
    ("invoice_id", LONG), ("order_id", LONG), ("customer_id", LONG),
    ("bill_to_customer_id", LONG), ("contact_person_id", LONG),
    ("salesperson_person_id", LONG), ("packed_by_person_id", LONG),
    ("invoice_date", DATE), ("delivery_method", STR), ("is_credit_note", BOOL),
    ("credit_note_reason", STR), ("total_dry_items", INT), ("total_chiller_items", INT),
    ("confirmed_delivery_time", TS), ("confirmed_received_by", STR),
    ("returned_delivery_data", STR), ("last_edited_when", TS),
)

INVOICE_LINES = _struct(
    ("invoice_line_id", LONG), ("invoice_id", LONG), ("stock_item_id", LONG),
    ("description", STR), ("package_type", STR), ("quantity", INT),
    ("unit_price", MONEY), ("tax_rate", RATE), ("tax_amount", MONEY),
    ("line_profit", MONEY), ("extended_price", MONEY), ("last_edited_when", TS),
)

PURCHASE_ORDER_LINES = _struct(
    ("purchase_order_line_id", LONG), ("purchase_order_id", LONG), ("supplier_id", LONG),
    ("order_date", DATE), ("expected_delivery_date", DATE), ("delivery_method", STR),
    ("supplier_reference", STR), ("stock_item_id", LONG), ("description", STR),
    ("package_type", STR), ("ordered_outers", INT), ("received_outers", INT),
    ("expected_unit_price_per_outer", MONEY), ("last_receipt_date", DATE),
    ("is_order_line_finalized", BOOL), ("last_edited_when", TS),
)

PURCHASE_DOCUMENTS = _struct(
    ("document_id", LONG), ("received_at", TS), ("channel", STR), ("body", STR),
)

PURCHASE_CONFIRMATIONS = _struct(
    ("document_id", LONG), ("received_at", TS), ("channel", STR), ("purchase_order_id", LONG), ("body", STR),
)

TABLES: dict[str, T.StructType] = {
    "countries": COUNTRIES,
    "cities": CITIES,
    "people": PEOPLE,
    "customers": CUSTOMERS,
    "suppliers": SUPPLIERS,
    "stock_items": STOCK_ITEMS,
    "sales_orders": SALES_ORDERS,
    "order_lines": ORDER_LINES,
    "invoices": INVOICES,
    "invoice_lines": INVOICE_LINES,
    "purchase_order_lines": PURCHASE_ORDER_LINES,
    "purchase_documents": PURCHASE_DOCUMENTS,
    "purchase_confirmations": PURCHASE_CONFIRMATIONS,
}
