"""Tables partitioned by one column, of which a change rewrites only the partitions it meets.

Spark replaces the partitions that a job writes and leaves all other files
alone.  A change to a few dates then costs as much as those dates hold,
however large the table is.  A change that was stopped half-way is finished
by applying it again.  As for other tables here, there is one writer at a time.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows whose partition column is NULL


class PartitionedTable:
    """A Parquet table at ``path``, partitioned by ``partition``, a date or whole-number column with few values."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self._write(spark.createDataFrame([], schema), "append")

    def _write(self, rows: DataFrame, mode: str) -> None:
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        # Adaptive execution then writes a small partition as one file and splits a large one.
        writer = rows.hint("rebalance", self.partition).write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.partition).parquet(self.path)

    def partitions_of(self, rows: DataFrame) -> set:
        """Partitions that hold any of ``rows``."""
        return {row[0] for row in rows.select(self.partition).distinct().collect()}

    def _in(self, values: Iterable) -> Column:
        same = [F.col(self.partition).eqNullSafe(F.lit(value)) for value in values]
        return functools.reduce(lambda a, b: a | b, same, F.lit(False))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)

    def replace(self, values: set, rows: DataFrame) -> None:
        """Let ``rows`` be all that the partitions ``values`` hold; they must not lie in others."""
        filled = self.partitions_of(rows)
        if filled:
            self._write(rows, "overwrite")
        stored = T.StructType([f for f in self.schema.fields if f.name != self.partition])
        for value in values - filled:
            folder = f"{self.path}/{self.partition}={NO_VALUE if value is None else value}"
            self.spark.createDataFrame([], stored).coalesce(1).write.mode("overwrite").parquet(folder)

    def delete_where(self, condition: Column) -> set:
        """Delete the rows that meet ``condition``; those for which it is NULL stay.

        Returns the partitions that were rewritten.
        """
        touched = self.partitions_of(self.read().where(condition))
        if touched:
            self.replace(touched, self.read().where(self._in(touched) & ~F.coalesce(condition, F.lit(False))))
        return touched

    def upsert(self, rows: DataFrame, key: str, gone: DataFrame | None = None) -> set:
        """Put ``rows`` in place of the stored rows with the same ``key``, which may be in other partitions.

        Stored rows with a key in ``gone`` go too.  ``rows`` must not read this
        table.  Returns the partitions that were rewritten.
        """
        keys = rows.select(key) if gone is None else rows.select(key).unionByName(gone.select(key))
        touched = self.partitions_of(self.read().join(keys, key, "left_semi")) | self.partitions_of(rows)
        if touched:
            kept = self.read().where(self._in(touched)).join(keys, key, "left_anti")
            self.replace(touched, kept.unionByName(rows.select(*self.schema.names)))
        return touched
