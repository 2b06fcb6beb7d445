"""Documents that hold benchmark questions, also with other numbers or names.

Each text is read in three ways: as plain words, as a template with typed
placeholders for numbers, units and names inside a sentence, and as a
template in which names that open a sentence are placeholders too.  Windows
of each reading are joined by hash with those of the benchmark.  What stood
in the placeholders goes along: each value of the question must correspond
to one value of the document and the other way round, also when inserted or
missing words break the copy into pieces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read, stored
from stockroom.llm.words import CACHED_WORDS, WordHashes, windows

WINDOW = 5
# Words of a template's window that must not be placeholders.
LITERAL = 3
# Share of a question's windows that a document must hold, in percent.
COVERED = 80
# Bits of the filter over benchmark windows; its size does not depend on the data.
FILTER_BITS = 1 << 26
# Characters of the texts that are read together.
STEP = 500_000

OUTER = ".,;:!?\"'()[]{}<>*_#~`“”‘’«»¿¡…"
ENDS = ".!?:…。！？："
# Thai to Tibetan, Burmese, Khmer, Tai, kana and Han: written without spaces, so each character counts as a word.
SPACELESS = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
BREAKS = re.escape(".,;:!?\"()[]{}<>*_#~`|“”«»¿¡…—–、。，．！？；：（）「」『』【】《》〈〉")
COMPOUND = re.compile(f"[{SPACELESS}{BREAKS}]")
PIECE = re.compile(rf"\d++(?:[.,:/]\d++)*+%?+(?![a-zA-Z])|[{SPACELESS}]|[^{SPACELESS}{BREAKS}]+")
NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*%?")
# Units by the quantity they measure; they count as units only after a number.
UNITS = {
    "length": "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers",
    "mass": "mg g kg t oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons tonnes",
    "time": "s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years",
    "volume": "ml cl l liter liters litre litres gallon gallons cup cups pint pints",
    "money": "dollar dollars cent cents euro euros usd eur gbp",
    "share": "percent %",
}
UNIT_OF = {word: f"<{kind}>" for kind, words in UNITS.items() for word in words.split()}
# Number words of English, French, German and Spanish, without those that are articles too.
NUMBER_WORDS = frozenset(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion "
    "deux trois quatre cinq sept huit neuf dix onze douze vingt trente quarante cinquante soixante cent mille "
    "zwei drei vier fünf sechs sieben acht neun zehn elf zwölf zwanzig dreißig vierzig fünfzig hundert tausend "
    "dos tres cuatro cinco seis siete ocho nueve diez once doce veinte treinta cuarenta cincuenta cien mil".split()
)
# Words that ask or point; capitalised ones are no names, so a statement does not pass for the question it answers.
ASKING = frozenset(
    "what who whom whose which when where why how if is are was were do does did can could should the a an this that these those "
    "que qui quoi quel quelle quels quelles quand où pourquoi comment combien si est le la les un une "
    "was wer wen wem wessen welche welcher welches wann wo warum wie wenn ist sind der die das ein eine "
    "qué quién quiénes cuál cuáles cuándo dónde cómo cuánto cuánta cuántos cuántas es el los las una".split()
)

WORD, NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = range(4)
# Readings of a text.  A question of n words, fewer than a window has, is one window of its own in reading WORDS + n.
INSIDE_NAMES, ALL_NAMES, WORDS = range(3)


class Templates(dict):
    """Where the words of each raw word stand in the lists of what is known about words."""

    def __init__(self):
        self.hashes = WordHashes()
        self._forget()

    def _forget(self):
        self.clear()
        # Hash, hash as placeholder, kind of placeholder, whether a sentence ends, and how many words belong to the raw one.
        self.word, self.slot, self.kind, self.ends, self.pieces = (array(kind) for kind in "QQBBL")

    def __missing__(self, raw: str) -> int:
        core = raw.strip(OUTER)
        ends = raw.rstrip("\"')]}”’»").endswith(tuple(ENDS))
        pieces = [(core, ends)]
        if COMPOUND.search(core) and not NUMBER.fullmatch(core):
            found = list(PIECE.finditer(core))
            pieces = [(m[0].strip(OUTER), core[m.end() : m.end() + 1] in tuple(ENDS)) for m in found] or [("", ends)]
            pieces[-1] = (pieces[-1][0], pieces[-1][1] or ends)
        self[raw] = first = len(self.word)
        for piece, ends in pieces:
            low = piece.lower()
            if NUMBER.fullmatch(piece) or low in NUMBER_WORDS:
                slot, kind = "<number>", NUMBER_SLOT
            elif low in UNIT_OF:
                slot, kind = UNIT_OF[low], UNIT_SLOT
            elif piece[:1].isupper() and piece[1:].islower() and low not in ASKING:
                slot, kind = "<name>", NAME_SLOT
            else:
                slot, kind = low, WORD
            self.word.append(self.hashes[low.encode()] if piece else 0)
            self.slot.append(self.hashes[slot.encode()] if piece else 0)
            self.kind.append(kind)
            self.ends.append(ends)
            self.pieces.append(len(pieces))
        return first

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        """Hashes of all words and of their placeholders, the text each is from, and which are placeholders by reading."""
        if len(self.word) >= CACHED_WORDS:
            self._forget()
        raw, lines, sizes = [], [], []
        for text in texts:
            before = len(raw)
            for line in (text or "").split("\n"):
                if words := line.split():
                    lines.append(len(raw))
                    raw += words
            sizes.append(len(raw) - before)
        at = np.fromiter(map(self.__getitem__, raw), np.int64, len(raw))
        of = lambda known, kind: np.frombuffer(known, kind)[at] if len(at) else np.empty(0, kind)
        pieces = of(self.pieces, np.uint64).astype(np.int64)
        first = np.cumsum(pieces) - pieces
        at = np.repeat(at - first, pieces) + np.arange(pieces.sum())
        owner = np.repeat(np.repeat(np.arange(len(texts)), sizes), pieces)
        word, slot, kind = of(self.word, np.uint64), of(self.slot, np.uint64), of(self.kind, np.uint8)
        starts, after_number = np.zeros((2, len(at)), bool)
        starts[1:] = of(self.ends, np.uint8)[:-1]
        starts[first[lines]] = True
        after_number[1:] = (kind[:-1] == NUMBER_SLOT) & (owner[1:] == owner[:-1])
        name = kind == NAME_SLOT
        filled = (kind == NUMBER_SLOT) | (kind == UNIT_SLOT) & after_number
        real = word != 0
        readings = {INSIDE_NAMES: filled | name & ~starts, ALL_NAMES: filled | name, WORDS: np.zeros(len(at), bool)}
        return word[real], slot[real], owner[real], {reading: places[real] for reading, places in readings.items()}


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.uint64(FILTER_BITS - 1)
    return (hashes & size).astype(np.int64), ((hashes >> np.uint64(32)) & size).astype(np.int64)


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[str | None]]]:
    """Keys and texts of the batch in groups of about STEP characters."""
    keys, texts, size = [], [], 0
    for key, text in zip(batch["key"].to_pylist(), batch["text"]):
        keys.append(key)
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= STEP:
            yield keys, texts
            keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def template_windows(table: DataFrame, key: str, only: bytes | None = None, short: tuple[int, ...] = ()) -> DataFrame:
    """Windows of all readings of ``text``: key, reading, at, total, window hash and the words in its placeholders.

    Without ``only``, texts are questions, and one of fewer words than a
    window has is a window as a whole.  ``only`` is a bit filter of windows
    that are worth returning; with it, texts are searched for whole
    questions of the lengths in ``short`` too.
    """
    spark = table.sparkSession
    shared = spark.sparkContext.broadcast(only)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        wanted = None if shared.value is None else np.frombuffer(shared.value, dtype=np.uint8)
        lengths = range(1, WINDOW) if wanted is None else short
        for batch in batches:
            parts = {name: [] for name in schema.names}
            for keys, texts in _groups(batch):
                word, slot, owner, readings = templates.read(texts)
                sizes = np.bincount(owner, minlength=len(texts))
                begins = np.cumsum(sizes) - sizes
                for reading, size in [*((r, WINDOW) for r in readings), *((WORDS + n, n) for n in lengths)]:
                    if len(word) < size:
                        continue
                    filled = readings[min(reading, WORDS)]
                    hashes = windows(np.where(filled, slot, word), size) ^ np.uint64(reading)
                    use = owner[: len(hashes)] == owner[size - 1 :]
                    if reading < WORDS:
                        use &= size - np.convolve(filled, np.ones(size, int), "valid") >= LITERAL
                    elif reading > WORDS and wanted is None:
                        use &= sizes[owner[: len(hashes)]] == size
                    places = np.flatnonzero(use)
                    total = np.bincount(owner[places], minlength=len(texts))
                    if wanted is not None:
                        for turn in (0, 1):
                            bit = _bits(hashes[places])[turn]
                            places = places[(wanted[bit >> 3] >> (bit & 7)) & 1 > 0]
                    for at in places.tolist():
                        text = owner[at]
                        parts["key"].append(keys[text])
                        parts["reading"].append(reading)
                        parts["at"].append(at - int(begins[text]))
                        parts["total"].append(int(total[text]))
                        parts["window"].append(int(hashes[at].view(np.int64)))
                        parts["slots"].append(word[at : at + size][filled[at : at + size]].view(np.int64).tolist())
            yield pa.RecordBatch.from_pydict(parts, schema=schema)

    whole = ("key", "reading", "at", "total", "window")
    schema = pa.schema([*((name, pa.int64()) for name in whole), ("slots", pa.list_(pa.int64()))])
    kind = ", ".join([*(f"{name} bigint" for name in whole), "slots array<bigint>"])
    return table.select(F.col(key).cast("long").alias("key"), "text").where("key IS NOT NULL").mapInArrow(found, kind)


def _filter(questions: DataFrame) -> bytes:
    """Bits set for the benchmark's windows, combined from the bits of its partitions."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(np.concatenate(_bits(batch["window"].to_numpy().view(np.uint64))))
            yield pa.RecordBatch.from_pydict({"byte": places >> 3, "bit": np.left_shift(1, places & 7)})

    bits = questions.select("window").mapInArrow(marked, "byte bigint, bit bigint")
    found = bits.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas()
    filled = np.zeros(FILTER_BITS >> 3, dtype=np.uint8)
    filled[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    return filled.tobytes()


def _one_to_one(pairs: Column) -> Column:
    return (F.size(F.array_distinct(pairs["a"])) == F.size(pairs)) & (F.size(F.array_distinct(pairs["b"])) == F.size(pairs))


def _changed(pairs: Column) -> Column:
    return F.exists(pairs, lambda p: p["a"] != p["b"])


def _joined(whole: Column, piece: Column) -> Column:
    """Add a piece of a question to those found before if it brings new windows and its values don't contradict theirs."""
    pairs = F.array_union(whole["pairs"], piece["pairs"])
    fits = _one_to_one(pairs) & (F.size(F.array_except(piece["places"], whole["places"])) > 0)
    both = F.struct(F.array_union(whole["places"], piece["places"]).alias("places"), pairs.alias("pairs"))
    return F.when(fits, both).otherwise(whole)


def leaks(documents: DataFrame, benchmark: DataFrame, covered: int = COVERED) -> DataFrame:
    """Pairs of a document and a benchmark question that it holds.

    Returns doc_id, item_id, ``windows`` and ``found`` (windows of the
    question in the reading that fits best, and how many of them the document
    has with consistent placeholders) and ``reworded`` (whether some
    placeholder has another value).  A question of fewer words than a window
    has is found wherever these words follow each other, so one of a single
    word is in every document with that word.  Texts without any word and rows
    without an id match nothing.
    """
    questions = stored(template_windows(benchmark, "item_id"), "question-windows")
    short = questions.where(F.col("reading") > WORDS).select("reading").distinct().collect()
    here = template_windows(documents, "doc_id", _filter(questions), tuple(row["reading"] - WORDS for row in short))
    asked = questions.select(
        F.col("key").alias("item_id"), "reading", F.col("at").alias("place"), "total", "window", F.col("slots").alias("values")
    )
    # A question copied without a break lies on one diagonal: document place minus question place.
    hits = here.select(F.col("key").alias("doc_id"), "reading", "at", "window", "slots").join(asked, ["window", "reading"])
    pairs = F.arrays_zip(F.col("values").alias("a"), F.col("slots").alias("b"))
    pieces = (
        hits.groupBy("doc_id", "item_id", "reading", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"), F.max("total").alias("windows"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
        .where(_one_to_one(F.col("pairs")))
    )
    # Longest first, and of equal ones those without other values.
    rank = (-F.size("places")).alias("rank")
    piece = F.struct(rank, _changed(F.col("pairs")).alias("changed"), "diagonal", "places", "pairs")
    first = F.struct(F.col("pieces")[0]["places"].alias("places"), F.col("pieces")[0]["pairs"].alias("pairs"))
    return (
        pieces.groupBy("doc_id", "item_id", "reading")
        .agg(F.max("windows").alias("windows"), F.array_sort(F.collect_list(piece)).alias("pieces"))
        .withColumn("whole", F.aggregate("pieces", first, _joined))
        .select("doc_id", "item_id", "reading", "windows", F.size("whole.places").alias("found"), _changed(F.col("whole.pairs")).alias("changed"))
        .where(F.col("found") * 100 >= F.col("windows") * covered)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct(F.col("found") / F.col("windows"), "windows", "found")).alias("best"), F.max("changed").alias("reworded"))
        .select("doc_id", "item_id", "best.windows", "best.found", "reworded")
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question, with their columns as they were."""
    return documents.join(leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    return leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
