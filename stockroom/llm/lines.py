"""Removal of lines that many documents share.

An index of line hashes grows batch by batch as levelled sorted runs.  A
batch's keys are merged with the runs, and only those that can still change
an answer are added as a run of their own: a key already known from enough
documents, the last of them later than the batch's, is settled.  When a
level holds enough runs they are compacted into one of the next level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.tables import read, stored

WHITE = " \t\n\x0b\x0c\r"
# Code points that a line needs to count as shared text.
SHORTEST = 20
# Runs of one level that are compacted into one of the next.
FANOUT = 3
# Loads in which a whole table is indexed, the latest documents first.
BATCHES = 4


def _line_key(line: str) -> bytes | None:
    """Digest of a line without outer white space and case of A-Z; None if it is short."""
    line = line.strip(WHITE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= SHORTEST else None


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def line_keys(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Distinct keys of a text's lines."""
    for batch in texts:
        keys = ({_line_key(line) for line in (text.as_py() or "").split("\n")} - {None} for text in batch)
        yield pa.array([list(found) for found in keys], type=pa.list_(pa.binary()))


@F.arrow_udf(T.StructType().add("text", T.StringType()).add("n_lines", T.LongType()).add("n_dropped", T.LongType()))
def without_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """A text without the lines that have one of the given keys."""
    for texts, keys in batches:
        kept, before, dropped = [], [], []
        for text, unwanted in zip(texts.to_pylist(), keys.to_pylist()):
            lines = (text or "").split("\n")
            unwanted = set(unwanted or ())
            left = [line for line in lines if _line_key(line) not in unwanted] if unwanted else lines
            kept.append(None if text is None else "\n".join(left))
            before.append(len(lines))
            dropped.append(len(lines) - len(left))
        yield pa.StructArray.from_arrays(
            [pa.array(kept, type=pa.string()), pa.array(before, type=pa.int64()), pa.array(dropped, type=pa.int64())],
            names=["text", "n_lines", "n_dropped"],
        )


class LineRuns:
    """Levelled sorted runs of line keys with their number of documents and the latest one.

    The runs lie in the shared work folder; only their list is held here.
    A document must come in one batch only.
    """

    def __init__(self, at_least: int):
        self.at_least = at_least
        self.levels: list[list[DataFrame]] = []

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        every = reduce(DataFrame.unionByName, runs)
        return every.groupBy("key").agg(F.sum("documents").alias("documents"), F.max("latest").alias("latest"))

    def add(self, lines: DataFrame) -> None:
        """Index a batch of (doc_id, key) rows."""
        keys = lines.distinct().groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("latest"))
        for run in self._runs():
            settled = run.where(F.col("documents") >= self.at_least).select("key", F.col("latest").alias("until"))
            known = (keys["key"] == settled["key"]) & (keys["latest"] <= settled["until"])
            keys = keys.join(settled, known, "left_anti")
        self._place(keys, 0)

    def _place(self, keys: DataFrame, level: int) -> None:
        run = stored(keys.sortWithinPartitions("key"), f"line-run-{level}")
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._place(self._merged(full), level + 1)

    def shared(self) -> DataFrame:
        """Keys found in enough documents, with the latest document that holds them."""
        return self._merged(self._runs()).where(F.col("documents") >= self.at_least).select("key", "latest")


def drop_shared_lines(documents: DataFrame, at_least: int = 3, batches: int = BATCHES) -> DataFrame:
    """Drop lines found in ``at_least`` documents from all but the one with the largest doc_id.

    Adds a struct column ``lines`` to ``documents``: the remaining ``text``,
    ``n_lines`` before and ``n_dropped``.  An existing column of that name is
    replaced.  A NULL or empty text is one empty line; a NULL text stays
    NULL.  Lines of rows without doc_id are neither counted nor dropped, and
    rows that repeat a doc_id count as one document.
    """
    ends = documents.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).first()
    width = ((ends["last"] or 0) - (ends["first"] or 0)) // batches + 1
    batch = F.floor((F.lit(ends["last"] or 0) - F.col("doc_id")) / width).cast("int").alias("batch")
    keyed = documents.where("doc_id IS NOT NULL").select("doc_id", batch, F.explode(line_keys("text")).alias("key"))
    keyed = stored(keyed, "line-keys")
    runs = LineRuns(at_least)
    for number in range(batches):
        runs.add(keyed.where(F.col("batch") == number).select("doc_id", "key"))
    shared = stored(runs.shared(), "shared-lines")
    unwanted = (
        keyed.join(shared, "key")
        .where(F.col("doc_id") < F.col("latest"))
        .groupBy(F.col("doc_id").alias("holder"))
        .agg(F.collect_set("key").alias("unwanted_lines"))
    )
    joined = documents.join(unwanted, documents["doc_id"] == unwanted["holder"], "left")
    lines = without_lines(documents["text"], unwanted["unwanted_lines"]).alias("lines")
    return joined.select(*(documents[name] for name in documents.columns if name.lower() != "lines"), lines)


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and digest of every document after lines shared by three documents are dropped."""
    cleaned = drop_shared_lines(read(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id",
        F.col("lines.n_lines").alias("n_lines"),
        F.col("lines.n_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("lines.text", F.lit("")), 256).alias("kept_sha256"),
    )
