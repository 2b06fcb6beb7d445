"""Building blocks shared by the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.numeric import TOTAL, line_amount


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order_id: line count, units, net amount and priced-line count.

    Aggregating lines per order before joining them to orders, customers or
    geography keeps the largest table to a single shuffle on ``order_id``;
    the join with orders then reuses that partitioning.  ``net`` is the
    exact sum of quantity x price over priced lines, NULL when none is
    priced.
    """
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount("quantity", "unit_price")).cast(TOTAL).alias("net"),
        F.count("unit_price").alias("priced_lines"),
    )


def zero_if_null(col: str, dtype: str = "long") -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast(dtype)
