"""Reading inputs and cutting lineage through the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.session import new_work_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the shared work folder and read it back.

    What follows then depends on files that every executor can reach, so a
    lost executor costs no more than the tasks it was running.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
