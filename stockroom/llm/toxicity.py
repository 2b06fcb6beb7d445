"""Toxicity scores from the nearest labelled examples.

Training looks at a bounded sample of labelled documents and turns each into
a TF-IDF vector over all its words.  Terms (words and word beginnings) that
are tied to the label beyond chance weigh more.  Every document is compared
by exact cosine with all examples.  The nearest ones' labels, weighted by
similarity, give the score, and their ids the evidence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read, stored

# Labelled rows that training looks at, taken in the order of a hash of their id.
SAMPLE = 12_000
# Terms that get extra weight, the strongest first.
TERMS = 4_096
NEIGHBOURS = 15
# Most frequent terms, whose weights are kept for every example, and texts compared at once.
DENSE = 256
GROUP = 64
REJECT_AT = 0.3
# Weight of the overall share of toxic examples among the votes.
PRIOR_WEIGHT = 0.5
# Words remembered by one Python worker.
CACHED_WORDS = 250_000

PUNCTUATION = b".,;:!?\"'()[]{}<>*_-#%"
BEGINNINGS = (4, 5, 6)


def terms_of(word: bytes) -> list[bytes]:
    """A word without outer punctuation, and its beginnings (marked by a star)."""
    core = word.strip(PUNCTUATION)
    if core.isascii():
        return [core, *[core[:n] + b"*" for n in BEGINNINGS if len(core) > n]] if core else []
    text = core.decode(errors="ignore")
    return [core, *[text[:n].encode() + b"*" for n in BEGINNINGS if len(text) > n]]


def _lower_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold a term, summed up for the partition."""
    found = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            terms = set()
            for word in set(_lower_words(text)):
                terms.update(terms_of(word))
            found[toxic].update(terms)
    terms = list(found[0].keys() | found[1].keys())
    for at in range(0, len(terms), 50_000):
        part = terms[at : at + 50_000]
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array(part, type=pa.binary()), "toxic": [found[1][t] for t in part], "clean": [found[0][t] for t in part]}
        )


def _weighted_terms(sample: DataFrame, toxic: int, clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all words of the sample, and of beginnings that tell; each with its weight.

    Terms more frequent in toxic examples than chance explains, given how
    many terms were tried, weigh more by the strength of that evidence.
    """
    counts = stored(
        sample.select("text", "toxic")
        .mapInArrow(_count_terms, "term binary, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")),
        "toxicity-terms",
    )
    share = toxic / max(1, toxic + clean)
    total = F.col("a") + F.col("b")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    evidence = 2 * (part(F.col("a"), total * share) + part(F.col("b"), total * (1 - share)))
    tried = max(2, counts.count())
    strongest = (
        counts.where((F.col("a") > total * share) & (F.col("b") < F.col("a")))
        .withColumn("evidence", evidence)
        .where(F.col("evidence") > 2 * math.log(tried))
        .orderBy(F.desc("evidence"), "term")
        .limit(TERMS)
    )
    words = counts.where(F.substring("term", -1, 1) != F.lit(b"*")).select("term").toArrow()["term"]
    telling = {_hash(bytes(row["term"])): 1 + row["evidence"] / math.log(tried) for row in strongest.collect()}
    every = (_hash(word.as_py()) for word in words)
    hashes = np.unique(np.append(np.fromiter(every, dtype=np.uint64, count=len(words)), np.array(list(telling), dtype=np.uint64)))
    weights = np.ones(len(hashes))
    weights[np.searchsorted(hashes, np.array(list(telling), dtype=np.uint64))] = list(telling.values())
    return hashes, weights


def _hash(term: bytes) -> int:
    return xxhash.xxh3_64_intdigest(term)


def _term_counter(terms: np.ndarray):
    """Finds the places in ``terms`` (sorted hashes) that a text has, and how often.

    The places of a text's new words are searched in the sorted array
    together, and remembered for the texts to come.
    """
    known: dict[bytes, tuple[int, ...]] = {}

    def look_up(words: list[bytes]) -> None:
        hashes = [[_hash(term) for term in terms_of(word)] for word in words]
        wanted = np.array([h for held in hashes for h in held], dtype=np.uint64)
        places = np.minimum(np.searchsorted(terms, wanted), max(0, len(terms) - 1))
        there = terms[places] == wanted if len(terms) else np.zeros(len(wanted), dtype=bool)
        found, at = np.where(there, places, -1).tolist(), 0
        for word, held in zip(words, hashes):
            # Unlike lists, tuples of numbers are not visited by the garbage collector again and again.
            known[word] = tuple([place for place in found[at : at + len(held)] if place >= 0])
            at += len(held)

    def count(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        words = _lower_words(text)
        different = set(words)
        if len(known) + len(different) > CACHED_WORDS:
            known.clear()
        look_up([word for word in different if word not in known])
        found = [place for held in map(known.__getitem__, words) for place in held]
        return np.unique(np.array(found, dtype=np.int64), return_counts=True)

    return count


@dataclass
class ExampleIndex:
    """TF-IDF vectors of labelled examples; its size is bounded by that of the sample."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    # Row of each frequent term in ``dense`` (-1 for others), which holds a weight for every example.
    row: np.ndarray
    dense: np.ndarray
    # Postings of the other terms, ordered by term; those of term t begin at starts[t].
    weights: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    # Share of toxic examples overall and among those without any word.
    share: float
    share_without: float

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt((weights**2).sum())

    def score(self, group: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list[int]]]:
        """For each text, given as terms and counts: similarity-weighted share of toxic neighbours, and their ids."""
        queries = [self.vector(*found) for found in group]
        frequent = np.zeros((len(group), len(self.dense)), dtype=np.float32)
        for at, ((terms, _), query) in enumerate(zip(group, queries)):
            kept = self.row[terms] >= 0
            frequent[at, self.row[terms[kept]]] = query[kept]
        for (terms, _), query, similar in zip(group, queries, frequent @ self.dense):
            if not len(terms) or not len(similar):
                yield self.share_without, []
                continue
            sizes = self.starts[terms + 1] - self.starts[terms]
            place = np.repeat(self.starts[terms] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            similar = similar + np.bincount(self.owners[place], self.weights[place] * np.repeat(query, sizes), len(similar))
            least = np.partition(similar, -NEIGHBOURS)[-NEIGHBOURS] if len(similar) > NEIGHBOURS else 0.0
            best = np.flatnonzero((similar >= least) & (similar > 0))
            best = best[np.lexsort((best, -similar[best]))][:NEIGHBOURS]
            # Close to the squared cosine for texts that are merely alike; a copy of an example outvotes all of them.
            votes = similar[best] ** 2 / (1.01 - np.minimum(similar[best], 1) ** 2)
            score = (votes @ self.toxic[best] + PRIOR_WEIGHT * self.share) / (votes.sum() + PRIOR_WEIGHT)
            yield float(score), self.ids[best].tolist()


def _index(terms: np.ndarray, extra: np.ndarray, examples: pa.Table, toxic: int, clean: int) -> ExampleIndex:
    """Build the index from the id, label, terms and counts of all examples."""
    n = toxic + clean
    examples = examples.sort_by("doc_id")
    found = [
        (np.frombuffer(t, dtype=np.int32).astype(np.int64), np.frombuffer(c, dtype=np.int32))
        for t, c in zip(examples["terms"].to_pylist(), examples["counts"].to_pylist())
    ]
    term = np.concatenate([np.empty(0, np.int64), *(t for t, _ in found)])
    owner = np.repeat(np.arange(len(found)), [len(t) for t, _ in found]).astype(np.int32)
    held = np.bincount(term, minlength=len(terms))
    frequent = np.argsort(-held, kind="stable")[:DENSE]
    label = examples["toxic"].to_numpy().astype(float)
    without = np.array([len(t) == 0 for t, _ in found], dtype=bool)
    share = toxic / n if n else 0.0
    index = ExampleIndex(
        terms=terms,
        idf=(np.log((1 + n) / (1 + held)) + 1) * extra,
        ids=examples["doc_id"].to_numpy(),
        toxic=label,
        row=np.full(len(terms), -1),
        dense=np.zeros((len(frequent), len(found)), dtype=np.float32),
        weights=np.empty(0, dtype=np.float32),
        owners=np.empty(0, dtype=np.int32),
        starts=np.zeros(len(terms) + 1, dtype=np.int64),
        share=share,
        share_without=float((label[without].sum() + share) / (without.sum() + 1)),
    )
    index.row[frequent] = np.arange(len(frequent))
    weight = np.concatenate([np.empty(0), *(index.vector(t, c) for t, c in found if len(t))]).astype(np.float32)
    common = index.row[term] >= 0
    index.dense[index.row[term[common]], owner[common]] = weight[common]
    term, owner, weight = term[~common], owner[~common], weight[~common]
    order = np.argsort(term, kind="stable")
    index.owners, index.weights = owner[order], weight[order]
    index.starts[1:] = np.cumsum(np.bincount(term, minlength=len(terms)))
    return index


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ExampleIndex:
    """Index of at most ``sample`` labelled documents.

    ``labels`` holds doc_id and toxic (0 or 1); rows with a NULL in either
    are left out, and a document labelled both ways counts as toxic.
    Without labels every document scores 0.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = stored(documents.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"]), "toxicity-examples")
    by_label = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    toxic, clean = by_label.get(1, 0), by_label.get(0, 0)
    hashes, extra = _weighted_terms(texts, toxic, clean) if toxic else (np.empty(0, dtype=np.uint64), np.empty(0))
    shared = documents.sparkSession.sparkContext.broadcast(hashes)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _term_counter(shared.value)
        for batch in batches:
            found = [count(text.as_py()) for text in batch["text"]]
            packed = [pa.array([part[k].astype(np.int32).tobytes() for part in found], type=pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], *packed], ["doc_id", "toxic", "terms", "counts"])

    examples = texts.select(F.col("doc_id").cast("long"), "toxic", "text")
    examples = examples.mapInArrow(counted, "doc_id long, toxic int, terms binary, counts binary").toArrow()
    return _index(hashes, extra, examples, toxic, clean)


def toxicity(spark: SparkSession, index: ExampleIndex, text: str | Column) -> Column:
    """Score of a text (0 to 1) and the ids of the examples it rests on.

    A text without any word of the examples, such as an empty or NULL one, gets
    the share of toxic examples among those without words.
    """
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("struct<score:double,evidence:array<bigint>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = shared.value
        count = _term_counter(index.terms)
        for batch in batches:
            found = []
            for at in range(0, len(batch), GROUP):
                found += index.score([count(text.as_py()) for text in batch[at : at + GROUP]])
            yield pa.StructArray.from_arrays(
                [
                    pa.array([score for score, _ in found], type=pa.float64()),
                    pa.array([ids for _, ids in found], type=pa.list_(pa.int64())),
                ],
                names=["score", "evidence"],
            )

    return scored(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that training never sees; a NULL id is not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def without_toxic(documents: DataFrame, labels: DataFrame, reject_at: float = REJECT_AT) -> DataFrame:
    """The documents that score below ``reject_at``, with their columns as they were."""
    spark = documents.sparkSession
    index = learn(documents, labels.where(~held_out()))
    return documents.where(toxicity(spark, index, documents["text"])["score"] < reject_at)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    documents = read(spark, root, "documents")
    index = learn(documents, read(spark, root, "labels").where(~held_out()))
    scored = documents.select("doc_id", toxicity(spark, index, "text").alias("found"))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= REJECT_AT).cast("int").alias("predicted"),
        F.col("found.evidence").alias("evidence"),
    )
