"""Surrogate keys that outlive a reload.

The keys already given are stored beside the table that uses them.  A load
looks its members up there and only numbers those it finds missing, so a key
always means the same member.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.operators.keys import assign_keys
from stockroom.sinks.tables import append_rows, create_table, read_table


def keep_keys(members: DataFrame, natural_key: Sequence[str], key: str, location: str) -> DataFrame:
    """The keys of all members ever seen: ``natural_key`` columns and ``key``.

    New members get the numbers after the last one given, in the order of
    their natural key.  The natural key must not be NULL.
    """
    spark = members.sparkSession
    names = members.select(*natural_key)
    schema = T.StructType([*names.schema.fields, T.StructField(key, T.LongType())])
    create_table(spark, location, schema)
    known = read_table(spark, location, schema)
    new = names.distinct().join(known, list(natural_key), "left_anti")
    following = known.agg(F.coalesce(F.max(key), F.lit(0)) + 1).scalar()
    append_rows(assign_keys(new, natural_key, key, start=following), location)
    return read_table(spark, location, schema)
