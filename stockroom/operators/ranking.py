"""Top-k per group with ties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, group: str, order: Column, k: int) -> DataFrame:
    """Rows ranked ``k`` or better within ``group`` by ``order``; ties share a rank.

    Filtering directly on the rank lets Catalyst insert a partial group
    limit before the shuffle, so each map task forwards only its own top
    rows per group.
    """
    w = Window.partitionBy(group).orderBy(order)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k).drop("_rank")
