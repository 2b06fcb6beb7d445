"""Tables kept as numbered versions, for upserts on plain Parquet.

Spark will not overwrite a table it is reading, and an overwrite in place
is not crash-safe.  Here each state is written to a folder of its own, and
one row in a small log then names that folder as the next version.  A write
that stops half-way is never named, so readers never see it, and a version
without rows is a version like any other.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = T.StructType([T.StructField("version", T.LongType()), T.StructField("folder", T.StringType())])


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._log = f"{path}/versions"

    def _newest(self, version: int | None = None) -> Row | None:
        """Number and folder of the newest version, or of ``version``; None if there is none."""
        try:
            log = self.spark.read.schema(LOG).parquet(self._log)
        except AnalysisException:
            return None
        if version is not None:
            log = log.where(F.col("version") == version)
        return log.agg(F.max(F.struct("version", "folder")).alias("entry")).first()["entry"]

    def current_version(self) -> int:
        """Number of the newest version; 0 before the first."""
        entry = self._newest()
        return entry["version"] if entry else 0

    def read(self, version: int | None = None) -> DataFrame:
        entry = None if version == 0 else self._newest(version)
        if entry is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{entry['folder']}")

    def commit(self, df: DataFrame) -> int:
        """Publish ``df`` as the next version and return its number."""
        version, folder = self.current_version() + 1, f"state-{uuid.uuid4().hex}"
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        rows.write.parquet(f"{self.path}/{folder}")
        entry = self.spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
        entry.coalesce(1).write.mode("append").parquet(self._log)
        return version
