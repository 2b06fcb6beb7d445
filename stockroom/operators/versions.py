"""Version resolution for change-captured tables.

Raw extracts carry several versions of a row (a later edit time or
validity start) and exact repeats.  The newest version per key is chosen
with a ranking window: one shuffle on the key, after which Catalyst's
group-limit rewrite keeps only the first row per key on each map side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import new_work_dir


def latest_version(df: DataFrame, keys: str | Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows equal in key and version are copies, so which copy survives does
    not matter.
    """
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*key_cols).orderBy(F.col(version_col).desc())
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def latest_version_where(
    df: DataFrame, key: str, version_col: str, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The newest versions that ``keep`` lets through, ranking few other rows.

    ``keep`` narrows a table by a filter or a semi-join.  It first finds the
    keys with any version that passes, so it reaches the scan; all versions
    of those keys are ranked, and the newest ones must pass again.
    """
    keys = keep(df).select(key)
    return keep(latest_version(df.join(keys, key, "left_semi"), key, version_col))


def without_moved(df: DataFrame, key: str, group: str, version_col: str) -> DataFrame:
    """``df`` without rows of keys whose newest version is in another ``group``.

    The newest version of a key can then be found inside its group, so wide
    rows that meet other tables by group are shuffled once.  The keys that
    moved are written first: joined by their real size, few of them are
    broadcast.
    """
    groups = df.groupBy(key).agg(
        F.max_by(group, version_col).alias("_newest"), F.min(group).alias("_least"), F.max(group).alias("_greatest")
    )
    path = new_work_dir(df.sparkSession, "moved")
    groups.where("_least <> _greatest").select(key, "_newest").write.parquet(path)
    moved = df.sparkSession.read.parquet(path)
    return df.join(moved, key, "left").where(F.col("_newest").isNull() | (F.col("_newest") == F.col(group))).drop("_newest")


def with_next_version(df: DataFrame, key: str, version_col: str, out: str) -> DataFrame:
    """Add ``out``: the next greater ``version_col`` of the same key, or NULL.

    Equal versions (copies) share the same next version, so the lead is
    taken over distinct (key, version) pairs.  When a key has no copies the
    pairs are the rows themselves and no join back is needed.
    """
    pairs = df.select(key, version_col).distinct()
    w = Window.partitionBy(key).orderBy(F.col(version_col))
    nxt = pairs.withColumn(out, F.lead(version_col).over(w))
    return df.join(nxt, [key, version_col], "left")
