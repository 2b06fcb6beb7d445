"""A hashed maximum-entropy language model, trained and scored by Spark.

A word's probability is that of its class after the two words before it,
times that of the word within its class.  The first factor is a softmax over
classes with hashed features: the last word, the one before, and both
together.  Its weights are trained by rounds of gradient descent: each task
goes through its own texts and Spark averages what the tasks changed.  The
second factor comes from counts of all training words, as does the plain
unigram score that the model can be held against.

Frequent words are counted in the tasks; the others meet their counts in a
join, so no task or broadcast holds a vocabulary that grows with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read, stored
from stockroom.llm.words import lower_words

END = b"\n"
# Word forms (by hash of their last letters) that are sorted into classes.
FORMS = 1_024
CLASSES = 16
# Buckets for each of the three kinds of features.
BUCKETS = 1 << 14
ROUNDS = 3
# Tokens of one gradient step and of one scoring step.
STEP = 20_000
RATE = 0.3
# Most words whose counts every task holds.
FREQUENT = 50_000
CACHED_WORDS = 250_000
READ = pa.schema([("turn", pa.int32()), ("codes", pa.binary()), ("word", pa.binary()), ("form", pa.int32()), ("n", pa.int64())])


class _Forms(dict):
    """Form and hash of a word in one 32-bit number, remembered for the most recent words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        form = FORMS - 1 if word == END else xxhash.xxh3_64_intdigest(word[-3:]) % (FORMS - 1)
        self[word] = found = (xxhash.xxh3_64_intdigest(word) >> 42) * FORMS + form
        return found


def _tokens(text: str | None) -> list[bytes]:
    words = lower_words(text)
    words.append(END)
    return words


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's round and word codes, and rows of words with form and count, summed up for a part of the partition."""
    forms, counts = _Forms(), Counter()

    def rows(**columns: list) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * size), type=f.type) for f in READ], schema=READ)

    def counted() -> pa.RecordBatch:
        words = list(counts)
        return rows(word=words, form=[forms[word] % FORMS for word in words], n=list(counts.values()))

    for batch in batches:
        codes = []
        for text in batch["text"]:
            words = _tokens(text.as_py())
            codes.append(np.fromiter(map(forms.__getitem__, words), np.uint32, len(words)).tobytes())
            counts.update(words)
            if len(counts) > CACHED_WORDS:
                yield counted()
                counts.clear()
        yield rows(turn=batch["turn"].to_pylist(), codes=codes)
    if counts:
        yield counted()


def _stored_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts that were read before in groups of about STEP tokens: codes of all tokens, and where texts start."""
    group, size = [], 0
    joined = lambda: (np.concatenate(group).astype(np.int64), np.cumsum([0, *map(len, group[:-1])]))
    for batch in batches:
        for codes in batch["codes"]:
            group.append(np.frombuffer(codes.as_py(), np.uint32))
            size += len(group[-1])
            if size >= STEP:
                yield joined()
                group, size = [], 0
    if group:
        yield joined()


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each form follows each other one in the texts of the partition."""
    pairs = np.zeros(FORMS * FORMS, dtype=np.int64)
    for codes, starts in _stored_steps(batches):
        form = codes % FORMS
        inside = np.ones(len(form), dtype=bool)
        inside[starts] = False
        after = np.flatnonzero(inside)
        np.add.at(pairs, form[after - 1] * FORMS + form[after], 1)
    seen = np.flatnonzero(pairs)
    yield pa.RecordBatch.from_pydict({"pair": seen, "n": pairs[seen]})


def _classes(pairs: np.ndarray) -> np.ndarray:
    """Sort forms into classes by the company they keep; the end has one of its own."""
    expected = pairs.sum(1, keepdims=True) * pairs.sum(0, keepdims=True) / max(1, pairs.sum())
    near = lambda m: np.log1p(m / np.maximum(expected if m is pairs else expected.T, 1.0))
    company = np.hstack([near(pairs), near(pairs.T)])
    left, size, _ = np.linalg.svd(company - company.mean(0), full_matrices=False)
    points, weight = left[:, :CLASSES] * size[:CLASSES], np.sqrt(pairs.sum(1) + 1)
    centres = points[np.argsort(-weight, kind="stable")[: CLASSES - 1]]
    for _ in range(30):
        nearest = ((points[:, None] - centres[None]) ** 2).sum(2).argmin(1)
        for k in range(CLASSES - 1):
            if (nearest == k).any():
                centres[k] = np.average(points[nearest == k], axis=0, weights=weight[nearest == k])
    nearest[FORMS - 1] = CLASSES - 1
    return nearest


class _Logs(dict):
    """Score of each frequent word; other words have -1."""

    def __missing__(self, word: bytes) -> float:
        return -1.0


def _features(codes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Buckets of each token's features: last word, the one before, both. A text starts with ends."""
    end = _Forms()[END]
    last = np.concatenate([[end], codes[:-1]])
    last[starts] = end
    before = np.concatenate([[end], last[:-1]])
    before[starts] = end
    mix = lambda x: (((x * 0x9E3779B1) >> 15) % BUCKETS).astype(np.uint16)
    return [mix(last), mix(before), mix(last * 31 + before)]


def _sums(weights: np.ndarray, bias: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """Weight of each class for each token."""
    sums = np.take(weights[0], features[0], axis=0)
    for kind in (1, 2):
        sums += np.take(weights[kind], features[kind], axis=0)
    return np.clip(sums + bias, -60, 60, out=sums)


def _steps(batches: Iterator[pa.Array], forms: _Forms) -> Iterator[tuple[list[list[bytes]], np.ndarray, np.ndarray]]:
    """Texts in groups of about STEP tokens: words, codes of all tokens, and where texts start."""
    group, size = [], 0
    for batch in batches:
        for text in batch:
            group.append(_tokens(text.as_py()))
            size += len(group[-1])
            if size >= STEP:
                yield group, *_coded(group, forms)
                group, size = [], 0
    if group:
        yield group, *_coded(group, forms)


def _coded(group: list[list[bytes]], forms: _Forms) -> tuple[np.ndarray, np.ndarray]:
    codes = np.concatenate([np.fromiter(map(forms.__getitem__, words), np.int64, len(words)) for words in group])
    return codes, np.cumsum([0, *map(len, group[:-1])])


def _trainer(weights, classes: np.ndarray, bias: np.ndarray):
    """One pass of gradient steps over a partition, returning what changed in each row of weights."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = weights.value
        own, squares = start.copy(), np.full(start.shape[:2], 1e-3, dtype=np.float32)
        for codes, starts in _stored_steps(batches):
            features = _features(codes, starts)
            error = np.exp(_sums(own, bias, features))
            error /= -error.sum(1, keepdims=True)
            error[np.arange(len(codes)), classes[codes % FORMS]] += 1
            for kind, rows in enumerate(features):
                order = np.argsort(rows, kind="stable")
                row = rows[order]
                first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
                row = row[first]
                times = np.diff(np.append(first, len(rows))).astype(np.float32)
                slope = np.add.reduceat(np.take(error, order, axis=0), first) / np.sqrt(times)[:, None]
                squares[kind, row] += (slope**2).mean(1)
                own[kind, row] += RATE * slope / np.sqrt(squares[kind, row])[:, None]
        own, start = own.reshape(-1, CLASSES), start.reshape(-1, CLASSES)
        row = np.flatnonzero((own != start).any(1))
        change = own[row] - start[row]
        yield pa.RecordBatch.from_pydict({"row": row, **{f"w{k}": change[:, k].astype(np.float64) for k in range(CLASSES)}})

    return train


class LanguageModel:
    """Counts and weights learned from a column ``text``."""

    def __init__(self, texts: DataFrame):
        spark = texts.sparkSession
        turn = F.pmod(F.xxhash64("text"), F.lit(ROUNDS)).cast("int").alias("turn")
        read = stored(texts.select("text", turn).mapInArrow(_read_texts, "turn int, codes binary, word binary, form int, n long"), "read-texts")
        words, texts = read.where("word IS NOT NULL"), read.where("codes IS NOT NULL").select("turn", "codes")
        self.counts = stored(words.groupBy("word", "form").agg(F.sum("n").alias("n")), "word-counts")
        by_form = self.counts.groupBy("form").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
        form_tokens, form_words = np.zeros((2, FORMS))
        for row in by_form:
            form_tokens[row["form"]], form_words[row["form"]] = row["n"], row["words"]
        self.tokens, self.words = int(form_tokens.sum()), int(form_words.sum())

        pairs = np.zeros(FORMS * FORMS)
        followed = texts.mapInArrow(_count_neighbours, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
        pairs[followed["pair"].to_numpy(np.int64)] = followed["n"].to_numpy(float)
        self.classes = _classes(pairs.reshape(FORMS, FORMS))
        in_class = lambda values: np.bincount(self.classes, values, CLASSES)
        class_tokens = in_class(form_tokens)
        # Each class keeps one share for words it has not seen.
        self.class_size = class_tokens + in_class(form_words) + 1
        self.bias = np.log((class_tokens + 1) / (class_tokens + 1).sum()).astype(np.float32)
        self.weights = np.zeros((3, BUCKETS, CLASSES), dtype=np.float32)
        for number in range(ROUNDS):
            train = _trainer(spark.sparkContext.broadcast(self.weights), self.classes, self.bias)
            kinds = ", ".join(["row long", *(f"w{k} double" for k in range(CLASSES))])
            changes = texts.where(F.col("turn") == number).mapInArrow(train, kinds).groupBy("row")
            mean = changes.agg(*(F.avg(f"w{k}").alias(f"w{k}") for k in range(CLASSES))).toPandas().to_numpy()
            self.weights.reshape(-1, CLASSES)[mean[:, 0].astype(np.int64)] += mean[:, 1:].astype(np.float32)

    def _scorer(self, spark: SparkSession):
        # Words by eighths of a doubling of their count: few numbers tell where the most frequent ones begin.
        size = F.floor(F.log2("n") * 8)
        by_size = self.counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
        within = np.cumsum([row["count"] for row in by_size]) <= FREQUENT
        least = min((row["size"] for row, fits in zip(by_size, within) if fits), default=None)
        often = self.counts.where(size >= F.lit(least)).select("word", "n").collect()
        model = spark.sparkContext.broadcast(
            ({bytes(row["word"]): row["n"] for row in often}, self.weights, self.bias, self.classes, np.log10(self.class_size))
        )

        @F.arrow_udf("struct<n_tokens:bigint,n_frequent:bigint,frequent:double,classes:double,rest:map<binary,bigint>>")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counts, weights, bias, classes, size = model.value
            logs, forms = _Logs((word, float(np.log10(n + 1))) for word, n in counts.items()), _Forms()
            for batch in batches:
                rows = []
                for group, codes, starts in _steps([batch], forms):
                    own = classes[codes % FORMS]
                    sums = _sums(weights, bias, _features(codes, starts))
                    chance = sums[np.arange(len(codes)), own] - np.log(np.exp(sums).sum(1))
                    parts = np.add.reduceat(chance.astype(np.float64) / np.log(10) - size[own], starts)
                    for words, part in zip(group, parts):
                        known = np.fromiter(map(logs.__getitem__, words), np.float64, len(words))
                        rare = np.flatnonzero(known < 0).tolist()
                        rest = Counter([words[at] for at in rare])
                        total = float(known.sum()) + len(rare)
                        rows.append((len(words), len(words) - len(rare), total, float(part), list(rest.items())))
                columns = list(zip(*rows)) or [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.map_(pa.binary(), pa.int64())]
                names = ["n_tokens", "n_frequent", "frequent", "classes", "rest"]
                yield pa.StructArray.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)], names=names)

        return scored

    def score(self, documents: DataFrame, *keep: str | Column) -> DataFrame:
        """Score every text of ``documents``; a NULL one is empty and has just its end.

        Returns the columns ``keep``, n_tokens, n_known (tokens seen in
        training), train_tokens, base_score (log10 probability under the
        smoothed word counts) and score (log10 probability under the model).
        """
        scored = self._scorer(documents.sparkSession)
        kept = F.struct(*keep).alias("kept")
        rows = stored(
            documents.select(kept, scored("text").alias("s")).select(F.monotonically_increasing_id().alias("row"), "kept", "s.*"),
            "text-scores",
        )
        rest = rows.select("row", F.explode("rest").alias("word", "times")).join(self.counts.select("word", "n"), "word")
        rest = rest.groupBy("row").agg(
            F.sum("times").alias("n_rest"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rest_score")
        )
        whole = F.col("frequent") + F.coalesce("rest_score", F.lit(0.0))
        return rows.drop("rest").join(rest, "row", "left").select(
            "kept.*",
            "n_tokens",
            (F.col("n_frequent") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            (whole - F.col("n_tokens") * F.log10(F.lit(float(self.tokens + self.words + 1)))).alias("base_score"),
            (whole + F.col("classes")).alias("score"),
        )


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed seventh of the documents that training never sees; a NULL id is not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from those outside the held-out seventh."""
    documents = read(spark, root, "documents")
    model = LanguageModel(documents.where(~held_out()))
    return model.score(documents, "doc_id", held_out().alias("held_out"))
