"""Tables of the newest row per key, of which an upsert rewrites only the blocks it meets.

Rows are kept in blocks of consecutive keys.  New rows of a store have new,
higher keys and most edits are to late ones, so a batch meets few blocks
and costs as much as those hold, however large the table is.  Each merge
writes its blocks to a folder of its own; one file in a small log then names
them as current.  A merge that stops half-way is never named, so readers
never see it, and applying it again gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.operators.versions import latest_version

LOG = T.StructType(
    [
        T.StructField("key_block", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("width", T.LongType()),
    ]
)


class NewestRows:
    """The row with the greatest ``version_col`` of every ``key``, a whole number.

    ``width`` keys make a block; a table keeps the width it was first written
    with.  Rows without a key count as one key.  There is one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, key: str, version_col: str, width: int = 1_000_000
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.version_col = version_col
        self.width = width
        self._log = f"{path}/blocks"

    def _blocks(self, version: int | None = None) -> list[Row]:
        """Where each block's rows are, now or as of ``version``."""
        try:
            log = self.spark.read.schema(LOG).parquet(self._log)
        except AnalysisException:
            return []
        if version is not None:
            log = log.where(F.col("version") <= version)
        return log.groupBy("key_block").agg(F.max(F.struct("version", "folder", "width")).alias("at")).select("key_block", "at.*").collect()

    def _rows(self, blocks: list[Row]) -> DataFrame:
        if not blocks:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/{b['folder']}/key_block={b['key_block']}" for b in blocks]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def current_version(self) -> int:
        """Number of merges that changed the table."""
        return max((b["version"] for b in self._blocks()), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        return self._rows(self._blocks(version))

    def merge(self, rows: DataFrame) -> set[int]:
        """Put in ``rows`` that are newer than the stored ones, or as new; return the blocks that were rewritten."""
        blocks = self._blocks()
        width = blocks[0]["width"] if blocks else self.width
        block = F.coalesce(F.expr(f"`{self.key}` div {width}"), F.lit(0)).alias("key_block")
        touched = {row[0] for row in rows.select(block).distinct().collect()}
        if not touched:
            return touched
        ranked = lambda part, arrived: part.select(*self.schema.names, F.struct(self.version_col, F.lit(arrived)).alias("_order"))
        stored = self._rows([b for b in blocks if b["key_block"] in touched])
        newest = latest_version(ranked(stored, False).unionByName(ranked(rows, True)), self.key, "_order")
        folder = f"merge-{uuid.uuid4().hex}"
        # Adaptive execution then writes a small block as one file and splits a large one.
        written = newest.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], block).hint("rebalance", "key_block")
        written.write.partitionBy("key_block").parquet(f"{self.path}/{folder}")
        version = max((b["version"] for b in blocks), default=0) + 1
        entries = self.spark.createDataFrame([(b, version, folder, width) for b in touched], LOG)
        entries.coalesce(1).write.mode("append").parquet(self._log)
        return touched
