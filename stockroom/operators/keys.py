"""Gapless, ordered surrogate keys without a single-partition window.

``row_number()`` over a global ordering moves every row into one task.
Instead the rows are range-partitioned on the sort key and sorted within
each partition; each partition's row count (one number per partition)
gives its offset, and a row's key is its partition offset plus its
position in the partition.  Work and memory stay spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def assign_keys(
    df: DataFrame,
    order: Sequence[Column | str],
    key: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key``: ``start``, ``start + 1``, ... in ``order``, without gaps.

    Rows equal in ``order`` get consecutive keys in an unspecified order.
    The ranged, sorted rows are checkpointed before counting, so the
    offsets and the positions come from the same materialised partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
        .checkpoint()
    )
    counts = ranged.groupBy("_part").count().orderBy("_part").collect()
    offsets, running = [0] * (counts[-1]["_part"] + 1 if counts else 1), 0
    for row in counts:
        offsets[row["_part"]] = running
        running += row["count"]
    first = start if isinstance(start, Column) else F.lit(start)
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    offset = F.lit(offsets)[F.col("_part")]
    return ranged.withColumn(key, (first + offset + position).cast("long")).drop("_part", "_mono")
