"""Quality rules from how well public vocabularies fit a text.

Prose in a vocabulary's languages takes few tokens for its characters and
uses many different ones; symbol soup, tables and word salad don't.  Three
measures are taken of every text: characters per token and token entropy in
a byte-level vocabulary, and the share of bytes that a piece vocabulary can
only spell byte by byte.  All documents of one language and similar length
set the band that a text must keep to.  A few plain counts come first.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read, stored
from stockroom.llm.words import WordHashes, windows

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# The split pattern that the byte-level vocabulary was made with.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

# Kinds of bytes: inside a character, white space, symbol, other.
INNER, WHITE, SYMBOL, OTHER = range(4)
KIND = np.full(256, OTHER, dtype=np.uint8)
KIND[0x80:0xC0] = INNER
KIND[[0x20, *range(0x09, 0x0E)]] = WHITE
KIND[list(SYMBOLS)] = SYMBOL

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "token_entropy", "spelled_share"]


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "texts", pat_str=SPLIT, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={}
    )


def known_characters(model_file: str) -> frozenset[str]:
    """Characters that a piece vocabulary has as pieces of their own."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return frozenset(piece for piece in map(pieces.id_to_piece, range(pieces.vocab_size())) if len(piece) == 1)


def plain_counts(raw: bytes, hashes: WordHashes) -> tuple[int, ...]:
    """Words, their characters, symbols, lines that repeat an earlier one, and words in repeated windows."""
    kinds = np.bincount(KIND[np.frombuffer(raw, dtype=np.uint8)], minlength=4)
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > WINDOW:
        found = windows(hashes.of(words), WINDOW)
        _, group, sizes = np.unique(found, return_inverse=True, return_counts=True)
        at = np.flatnonzero(sizes[group] > 1)
        ends = np.zeros(len(words) + 1, dtype=np.int64)
        ends[at] += 1
        ends[at + WINDOW] -= 1
        repeated = int(np.count_nonzero(np.cumsum(ends)))
    return len(words), int(kinds[SYMBOL] + kinds[OTHER]), int(kinds[SYMBOL]), len(lines) - len(set(lines)), repeated


def token_measures(text: str, size: int, encoding: tiktoken.Encoding, known: frozenset[str]) -> tuple[int, float, float, float]:
    """Tokens, characters per token, entropy of the tokens in bits, and share of bytes spelled one by one."""
    tokens = encoding.encode_to_numpy(text, disallowed_special=())
    if not len(tokens):
        return 0, 0.0, 0.0, 0.0
    share = np.unique(tokens, return_counts=True)[1] / len(tokens)
    spelled = sum(text.count(c) * len(c.encode()) for c in set(text) - known if not c.isspace())
    return len(tokens), len(text) / len(tokens), float(-(share * np.log2(share)).sum()), spelled / size


def measured(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Add a struct column ``measures`` with the counts and token measures of every whole text.

    A column of that name is replaced.  ``folder`` holds the two public
    vocabularies and defaults to the environment's TOKENIZER_DIR.  NULL and
    empty texts measure 0 throughout.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), "rb") as file:
        # Both grow with the vocabulary only.
        shared = documents.sparkSession.sparkContext.broadcast((file.read(), known_characters(os.path.join(folder, PIECE_VOCABULARY))))
    names = [*COUNTS, "n_tokens", *MEASURES]
    types = [pa.int64()] * (len(COUNTS) + 1) + [pa.float64()] * len(MEASURES)

    @F.arrow_udf(", ".join(f"{name} {'bigint' if kind == pa.int64() else 'double'}" for name, kind in zip(names, types)))
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks, known = shared.value
        encoding, hashes = _encoding(ranks), WordHashes()
        for texts in batches:
            rows = []
            for value in texts:
                text = value.as_py() or ""
                raw = text.encode()
                rows.append((*plain_counts(raw, hashes), *token_measures(text, len(raw), encoding, known)))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.StructArray.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)], names=names)

    return documents.withColumn("measures", measure("text"))


# Spread of a normal distribution by its median absolute deviation.
TO_DEVIATION = 1.4826
# Least spread of a band: groups of few or like texts would otherwise reject on a hair's breadth.
LEAST = {"chars_per_token": 0.02, "token_entropy": 0.05, "spelled_share": 0.01}


def bands(measures: DataFrame) -> DataFrame:
    """Median and spread of each measure by ``language`` and ``length`` (the power of two below the number of words).

    Texts that measure alike, as copies do, count once.  The bands are
    written down, so that Spark knows how small they are when it joins them.
    """
    groups = ["language", "length"]
    once = measures.select(*groups, *MEASURES).distinct()
    middles = once.groupBy(*groups).agg(*[F.percentile_approx(m, 0.5, 10_000).alias(f"{m}_middle") for m in MEASURES])
    middles = stored(middles, "measure-medians")
    off = once.join(middles, groups).groupBy(*groups).agg(
        *[F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_middle")), 0.5, 10_000).alias(m) for m in MEASURES]
    )
    spreads = off.select(*groups, *[F.greatest(F.col(m) * TO_DEVIATION, F.lit(LEAST[m])).alias(f"{m}_spread") for m in MEASURES])
    return stored(middles.join(spreads, groups), "measure-bands")


def with_verdicts(
    documents: DataFrame, folder: str | None = None, width: float = 4.0, fewest_words: int = 20, most_repeated: int = 30
) -> DataFrame:
    """Judge the quality of every text; returns doc_id, the measures, ``base_failed`` and ``kept``.

    A text fails the plain rules with fewer than ``fewest_words`` words or
    with more than ``most_repeated`` percent of them in repeated windows.
    Others are rejected when they take too many tokens for their characters,
    use too few different tokens, or hold too much that the piece vocabulary
    lacks: ``width`` spreads or more off the median of texts in their
    language (column ``lang``; NULL is one of its own) and of similar length.
    One row for each input row, repeated rows included.
    """
    rows = measured(documents.select("doc_id", "lang", "text"), folder).select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("language"), "measures.*"
    )
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    length = F.floor(F.log2(F.greatest("n_words", F.lit(1)))).cast("int")
    rows = stored(rows.select("*", length.alias("length"), failed.alias("base_failed")), "text-measures")
    limits = bands(rows.where(~F.col("base_failed")))

    def off(measure: str):
        return (F.col(measure) - F.col(f"{measure}_middle")) / F.col(f"{measure}_spread")

    fits = (off("chars_per_token") > -width) & (off("token_entropy") > -width) & (off("spelled_share") < width)
    judged = rows.join(limits, ["language", "length"], "left")
    return judged.select(
        "doc_id", *COUNTS, "n_tokens", *MEASURES, "base_failed", (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, token measures and verdict of every document."""
    return with_verdicts(read(spark, root, "documents"))
