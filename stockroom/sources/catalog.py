"""Access to the raw tables of one store extract.

A store extract is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``).  Tables are read lazily, so that Catalyst
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# When a row of a versioned table became known.
KNOWN_SINCE = {
    "sales_orders": "last_edited_when",
    "order_lines": "last_edited_when",
    "customers": "valid_from",
    "cities": "valid_from",
}


# Tables whose stored columns were compared with the declared ones, by application and path.
_compared: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared columns.

    Raises ``ValueError`` when a declared column is missing or stored with
    another type; it would otherwise read as NULL.  The stored columns are
    looked at when an application first reads the table.
    """
    path = table_path(root, name)
    if name not in TABLES:
        return spark.read.parquet(path)
    if (spark.sparkContext.applicationId, path) not in _compared:
        stored = {field.name: field.dataType.simpleString() for field in spark.read.parquet(path).schema}
        wrong = [
            f"{field.name} is {stored.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
            for field in TABLES[name]
            if stored.get(field.name) != field.dataType.simpleString()
        ]
        if wrong:
            raise ValueError(f"table {name}: {'; '.join(wrong)}")
        _compared.add((spark.sparkContext.applicationId, path))
    return spark.read.schema(TABLES[name]).parquet(path)


class Catalog:
    """Lazy handle on the raw tables under one root folder.

    With ``until``, versioned tables hold only the rows known before that instant.
    """

    def __init__(self, spark: SparkSession, root: str, until: dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.until = until
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            table = read_table(self.spark, self.root, name)
            if self.until is not None and name in KNOWN_SINCE:
                table = table.where(F.col(KNOWN_SINCE[name]) < F.lit(self.until).cast("timestamp_ntz"))
            self._cache[name] = table
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.table(name)
