"""JSON and XML outputs read back to the rows they were built from."""

import json
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F
from stockroom.plans import invoicing, reports, stock
from stockroom.plans.model import Store


def test_report_json_and_xml_round_trip(spark, sf001):
    rows = [r.asDict() for r in stock.year_group_units_pivot(spark, sf001).collect()]
    doc = json.loads(reports.year_group_report_json(spark, sf001).first()["json"])
    assert doc == rows
    xml = reports.year_group_report_xml(spark, sf001).first()["xml"]
    parsed = [{c.tag: int(c.text) for c in row} for row in ET.fromstring(f"<all>{xml}</all>")]
    assert parsed == [{k.replace(" ", ""): v for k, v in r.items()} for r in rows]


def test_invoice_documents_hold_every_line(spark, sf001):
    docs = invoicing.invoice_documents(spark, sf001)
    lines = docs.select("invoice_id", F.size(F.from_json(F.get_json_object("document", "$.il"), "array<string>")).alias("n"))
    expected = Store.load(spark, sf001).invoice_lines.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, expected.collect()))
