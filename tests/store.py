"""Build small store extracts for tests from hand-written rows."""

from __future__ import annotations

import tempfile

from stockroom.sources.schemas import TABLES


def make_store(spark, tables: dict[str, list[dict]]) -> str:
    """Write every table (empty unless given) to a fresh folder; return it."""
    root = tempfile.mkdtemp(prefix="stockroom-test-")
    for name, schema in TABLES.items():
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
