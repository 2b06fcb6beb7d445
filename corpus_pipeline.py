"""A corpus from raw documents to token ids.

Each stage takes what the one before kept.  ``run`` writes every stage's
result to the shared work folder and reads it back for the next, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.bpe import encode_documents
from stockroom.llm.jaccard import one_of_each
from stockroom.llm.lines import drop_shared_lines
from stockroom.llm.tables import read, stored
from stockroom.llm.templates import without_leaks
from stockroom.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score as toxic go."""
    return without_toxic(docs, read(spark, root, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lines found in three documents stay in the latest of them only."""
    cleaned = drop_shared_lines(docs)
    text = F.col("lines.text")
    return cleaned.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return one_of_each(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold a benchmark question go."""
    return without_leaks(docs, read(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text that is left."""
    return encode_documents(docs.select("doc_id", "lang", "source", "text")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
