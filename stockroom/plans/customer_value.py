"""Customers by the value of what they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.numeric import TOTAL
from stockroom.operators.running import running_totals
from stockroom.plans.sales import customer_order_summary


def customer_abc_analysis(spark: SparkSession, root: str, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Rank all customers by net sales and class them by the share that larger customers have.

    Customers are ranked by distinct amounts, so the many that bought nothing
    count as one row, and no task sees all customers.
    """
    customers = customer_order_summary(spark, root).select("customer_id", "net_amount").checkpoint()
    amounts = customers.groupBy("net_amount").agg(F.count(F.lit(1)).alias("customers"))
    amounts = amounts.withColumn("sales", (F.col("net_amount") * F.col("customers")).cast(TOTAL))
    ranked = running_totals(amounts, [], [F.desc("net_amount")], ["customers", "sales"])
    total = customers.agg(F.sum("net_amount").cast(TOTAL)).scalar()
    larger = F.col("sales_before").cast(TOTAL)
    classed = ranked.select(
        "net_amount",
        (F.col("customers_before") + 1).alias("sales_rank"),
        F.when(total > 0, (larger + F.col("sales")).cast("double") / total.cast("double")).alias("cumulative_share"),
        F.when(total > 0, F.when(larger * 100 < total * a_percent, "A").when(larger * 100 < total * b_percent, "B").otherwise("C")).alias("abc_class"),
    )
    return customers.join(classed, "net_amount").select("customer_id", "net_amount", "sales_rank", "cumulative_share", "abc_class")
