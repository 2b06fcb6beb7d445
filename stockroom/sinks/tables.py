"""Writing tables on plain Parquet folders.

There is no transactional table format here, so each write follows one
rule: validate first, then publish with a single Spark write job.  Spark's
file commit protocol makes a job's files visible only when the job
commits, so a failed or stopped job leaves no partial rows behind.  These
helpers assume one writer per table at a time.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

log = logging.getLogger(__name__)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table at ``path`` unless one exists."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace all rows of the table at ``path`` and return it re-read."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


@dataclass
class LoadOutcome:
    """What happened to one batch offered to a keyed table."""

    label: str
    accepted: bool
    rows: int
    reason: str = ""


def check_keyed_batch(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> dict:
    """Count the key violations a batch would cause in ``target``.

    Three distributed aggregations; only their counts reach the driver.
    """
    keys = list(keys)
    any_null = functools.reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    head = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null).alias("null_keys"),
    ).first()
    repeated = batch.groupBy(*keys).count().where(F.col("count") > 1).count()
    present = batch.select(*keys).join(target.select(*keys), keys, "left_semi").count()
    return {
        "rows": head["rows"],
        "null_keys": head["null_keys"],
        "repeated_keys": repeated,
        "present_keys": present,
    }


def append_checked(
    batch: DataFrame, path: str, keys: Sequence[str], label: str = "batch"
) -> LoadOutcome:
    """Append ``batch`` to the keyed table at ``path`` all or nothing.

    The batch is rejected when a key is NULL, repeated within the batch, or
    already present in the table; the outcome says which.  Nothing is
    written for a rejected or empty batch.
    """
    spark = batch.sparkSession
    target = spark.read.schema(batch.schema).parquet(path)
    batch = batch.persist()
    try:
        counts = check_keyed_batch(batch, target, keys)
        reasons = []
        if counts["null_keys"]:
            reasons.append(f"{counts['null_keys']} rows with a NULL key")
        if counts["repeated_keys"]:
            reasons.append(f"{counts['repeated_keys']} keys repeated within the batch")
        if counts["present_keys"]:
            reasons.append(f"{counts['present_keys']} keys already loaded")
        if reasons:
            outcome = LoadOutcome(label, False, counts["rows"], "; ".join(reasons))
        elif counts["rows"] == 0:
            outcome = LoadOutcome(label, True, 0, "no rows")
        else:
            append_rows(batch, path)
            outcome = LoadOutcome(label, True, counts["rows"])
    finally:
        batch.unpersist()
    log.info("load %s: %s", label, outcome)
    return outcome
