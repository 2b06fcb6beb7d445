"""Pivot with a fixed column list and zero fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_filled(
    rows: DataFrame,
    cells: DataFrame,
    row_key: str,
    column_key: str,
    values: Sequence,
    measure: str,
) -> DataFrame:
    """One row per row of ``rows``, one column per value of ``values``.

    ``cells`` holds (row_key, column_key, measure), already aggregated.
    Listing the values keeps the pivot a single aggregation pass without a
    distinct-values job; rows and cells without data read 0, and values
    outside the list are ignored.
    """
    names = [str(v) for v in values]
    pivoted = cells.groupBy(row_key).pivot(column_key, list(values)).agg(F.sum(measure))
    return rows.select(row_key).join(pivoted, row_key, "left").select(
        row_key, *[F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("long").alias(n) for n in names]
    )
