"""Running totals over groups of any size.

A window over one group, or over a whole table, moves all its rows into one
task.  Here the rows are range-partitioned, so that a large group takes many
partitions.  What each partition holds of a group is summed up first, and
these few sums are carried over the partition borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import checkpoint_root


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_before``: the sum over earlier rows of the same group, 0 for the first.

    ``order`` must tell the rows of a group apart.  Group columns hold no
    NULL; without any, the whole table is one group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    held = ranged.groupBy("_part", *group).agg(*[F.sum(m).alias(f"_{m}") for m in measures])
    # At most one row a partition for each group.
    earlier_parts = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = held.select("_part", *group, *[F.sum(f"_{m}").over(earlier_parts).alias(f"_{m}") for m in measures])
    earlier_rows = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    def before(measure: str) -> Column:
        zero = F.lit(0).cast(held.schema[f"_{measure}"].dataType)
        return (F.coalesce(f"_{measure}", zero) + F.coalesce(F.sum(measure).over(earlier_rows), zero)).alias(f"{measure}_before")

    return ranged.join(carried, ["_part", *group]).select(*df.columns, *[before(m) for m in measures])
