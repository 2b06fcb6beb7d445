"""Join rewrites that keep every join an equi-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_either(df: DataFrame, key_cols: Sequence[str], out: str) -> DataFrame:
    """One row per distinct non-NULL value among ``key_cols`` of each row.

    Joining the result on ``out`` is the same as joining on
    ``out = k1 OR out = k2 ...`` with each matching pair once, but runs as a
    hash or sort-merge equi-join instead of a nested loop.
    """
    keys = F.array_distinct(F.array(*[F.col(c) for c in key_cols]))
    return df.select("*", F.explode(keys).alias(out)).where(F.col(out).isNotNull())
