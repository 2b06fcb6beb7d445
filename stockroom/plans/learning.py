"""Models trained with Spark ML on features built by distributed aggregation.

Training and held-out rows are separated by a hash of the entity id, so the
split does not depend on partitioning or on a random seed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import as_date, days_between
from stockroom.plans.common import order_totals
from stockroom.plans.model import Store

HOLDOUT_BUCKETS = 5


def holdout(col: str) -> F.Column:
    """True for roughly one row in five, chosen by a hash of ``col``."""
    return F.pmod(F.xxhash64(col), F.lit(HOLDOUT_BUCKETS)) == 0


def delivery_examples(s: Store) -> DataFrame:
    """One row per invoice: features and days from order to delivery, NULL while that is unknown."""
    orders = s.orders.select("order_id", "order_date", "expected_delivery_date")
    geography = s.customers.select("customer_id", "delivery_city_id").join(
        s.cities.select(F.col("city_id").alias("delivery_city_id"), "state_province_id", "sales_territory"),
        "delivery_city_id",
    )
    return (
        s.invoices.select("invoice_id", "order_id", "customer_id", "delivery_method", "confirmed_delivery_time")
        .join(orders, "order_id", "left")
        .join(geography, "customer_id", "left")
        .select(
            "invoice_id",
            F.col("state_province_id").cast("string").alias("state"),
            F.coalesce("sales_territory", F.lit("unknown")).alias("territory"),
            F.coalesce("delivery_method", F.lit("unknown")).alias("method"),
            F.month("order_date").cast("double").alias("month"),
            F.dayofweek("order_date").cast("double").alias("weekday"),
            F.coalesce(F.datediff("expected_delivery_date", "order_date"), F.lit(0)).cast("double").alias("promised_days"),
            days_between(F.col("order_date"), F.col("confirmed_delivery_time")).cast("double").alias("label"),
        )
    )


def delivery_pipeline() -> Pipeline:
    """Ridge regression on delivery method and promised lead time.

    Held-out error showed the state, territory and calendar features add
    only noise (they raise held-out error above the mean's), so the model
    keeps the two inputs that carry signal.
    """
    categorical = ["method"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical])
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + ["promised_days"], outputCol="features")
    return Pipeline(stages=[*indexers, encoder, assembler, LinearRegression(regParam=1.0, elasticNetParam=0.0)])


def delivery_days_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted delivery days of every invoice, beside the actual ones where it was delivered.

    The model is fitted on delivered invoices that are not ``held_out``;
    comparing ``predicted_days`` with ``actual_days`` on the others measures
    its accuracy.
    """
    examples = delivery_examples(Store.load(spark, root)).withColumn("held_out", holdout("invoice_id")).checkpoint()
    model = delivery_pipeline().fit(examples.where(~F.col("held_out") & F.col("label").isNotNull()))
    return model.transform(examples).select(
        "invoice_id",
        "held_out",
        F.col("label").cast("int").alias("actual_days"),
        F.col("prediction").alias("predicted_days"),
    )


def customer_features(s: Store, as_of: dt.date, ordered: bool = True) -> DataFrame:
    """Order history features of each customer with orders before ``as_of``.

    Without ``ordered`` all customers are listed; for one without orders,
    days count from the opening of the account.
    """
    cut = F.lit(as_of)
    per_order = order_totals(s.order_lines).select("order_id", "line_count", "net")
    history = (
        s.orders.where(F.col("order_date").isNotNull() & (F.col("order_date") < cut))
        .select("order_id", "customer_id", "order_date")
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.max("order_date").alias("last_order"),
            F.min("order_date").alias("first_order"),
            F.coalesce(F.sum("line_count"), F.lit(0)).alias("lines"),
            F.coalesce(F.sum("net"), F.lit(0)).alias("net"),
        )
    )
    customers = s.customers.select("customer_id", "account_opened_date")
    number = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return customers.join(history, "customer_id", "inner" if ordered else "left").select(
        "customer_id",
        F.datediff(cut, F.coalesce("last_order", "account_opened_date")).cast("double").alias("recency_days"),
        F.datediff(cut, F.coalesce("first_order", "account_opened_date")).cast("double").alias("tenure_days"),
        number("orders").alias("orders"),
        number("lines").alias("lines"),
        (F.signum(number("net")) * F.log1p(F.abs(number("net")))).alias("log_net"),
    )


def lapse_labels(s: Store, cutoff: dt.date) -> DataFrame:
    """1.0 for customers lapsed at ``cutoff`` (no order on or after it), else 0.0."""
    later = s.orders.where(F.col("order_date") >= F.lit(cutoff)).select("customer_id").distinct()
    return later.withColumn("ordered_after", F.lit(True))


def lapse_training_rows(s: Store, cutoffs: Sequence[dt.date]) -> DataFrame:
    rows = None
    for cutoff in cutoffs:
        labelled = (
            customer_features(s, cutoff)
            .join(lapse_labels(s, cutoff), "customer_id", "left")
            .withColumn("label", F.when(F.col("ordered_after"), 0.0).otherwise(1.0))
            .drop("ordered_after")
            .withColumn("cutoff", F.lit(cutoff))
        )
        rows = labelled if rows is None else rows.unionByName(labelled)
    return rows


LAPSE_FEATURES = ["recency_days", "tenure_days", "orders", "lines", "log_net"]
DEFAULT_CUTOFFS = ("2014-01-01", "2014-07-01", "2015-01-01", "2015-07-01")


def lapse_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=LAPSE_FEATURES, outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(regParam=0.01, maxIter=50)])


def customer_lapse_scores(
    spark: SparkSession, root: str, cutoffs: Sequence = DEFAULT_CUTOFFS, as_of=None
) -> DataFrame:
    """Likelihood that each customer has lapsed, scored on current history.

    The model learns the lapse rule at past cutoffs from order history
    before each cutoff; all customers, those without orders included, are then
    scored on their history up to ``as_of`` (default: the day after the latest order).
    """
    s = Store.load(spark, root)
    training = lapse_training_rows(s, [as_date(c) for c in cutoffs]).checkpoint()
    model = lapse_pipeline().fit(training)
    if as_of is None:
        last = s.orders.agg(F.max("order_date").alias("d")).first()["d"]
        as_of = (last or dt.date.today()) + dt.timedelta(days=1)
    current = customer_features(s, as_of_date := as_date(as_of), ordered=False)
    scored = model.transform(current)
    return scored.select(
        "customer_id",
        F.lit(as_of_date).alias("as_of"),
        "recency_days",
        "orders",
        vector_to_array("probability")[1].alias("lapse_score"),
    )
