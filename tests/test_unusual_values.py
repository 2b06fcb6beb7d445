"""Rare values that must neither stop a job nor change its result. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from stockroom.functions.numeric import int_mean
from stockroom.plans.ingest import publish_lines
from stockroom.plans.invoicing import EXACT_TIMES
from stockroom.session import new_work_dir
from stockroom.sinks.versioned import VersionedTable
from stockroom.sources import schemas


def test_mean_of_two_million_terms_is_not_rounded_up(spark):
    terms = spark.range(4_000_000).select(F.when(F.col("id") == 0, 2).otherwise(3).alias("v"))
    assert terms.agg(int_mean(F.col("v"))).first()[0] == 2


def test_timestamps_in_documents_keep_microseconds(spark):
    row = spark.sql("SELECT TIMESTAMP_NTZ '2016-01-02 03:04:05.123456' AS t")
    assert row.select(F.to_json(F.struct("t"), EXACT_TIMES)).first()[0] == '{"t":"2016-01-02T03:04:05.123456"}'


def test_a_version_without_rows_replaces_the_one_before(spark):
    rows = spark.createDataFrame([(1,)], "id long")
    table = VersionedTable(spark, new_work_dir(spark, "versions"), rows.schema)
    table.commit(rows)
    table.commit(rows.where("false"))
    assert (table.current_version(), table.read().count(), table.read(1).count()) == (2, 0, 1)


def test_lines_arriving_in_any_order_end_in_the_same_tables(spark):
    def version(line, day, price):
        return {"order_line_id": line, "order_id": 1, "stock_item_id": 1, "unit_price": price, "last_edited_when": dt.datetime(2016, 1, day)}

    make = lambda *rows: spark.createDataFrame(
        [tuple(row.get(name) for name in schemas.ORDER_LINES.names) for row in rows], schemas.ORDER_LINES
    )
    orders, items = spark.range(1, 2).withColumnRenamed("id", "order_id"), spark.range(1, 2).withColumnRenamed("id", "stock_item_id")
    older, newer, other = version(1, 1, Decimal(5)), version(1, 2, None), version(2, 1, Decimal(5))
    for batches in ([make(newer, other), make(older)], [make(older), make(newer, other)]):
        work = new_work_dir(spark, "lines")
        for batch in batches:
            lines, quarantine = publish_lines(spark, batch, orders, items, f"{work}/lines", f"{work}/quarantine")
        assert [r["order_line_id"] for r in lines.collect()] == [2]
        assert [(r["order_line_id"], r["reason"]) for r in quarantine.collect()] == [(1, "missing_price")]
