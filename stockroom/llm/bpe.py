"""Byte-level BPE encoding and decoding of text columns.

A text is cut by the split pattern and each piece is encoded by prefix
dynamic programming.  For every prefix of a piece, byte-pair merging leads
to exactly one last token; that token is the only vocabulary entry which
ends the prefix and whose left neighbour (the last token of what remains)
would not merge with it.  The table of last tokens therefore holds the
encoding of every prefix: appending bytes extends it, and an edit costs no
more than the text around it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Encoded pieces that one Python worker keeps; the cache starts anew when full.
CACHED_PIECES = 500_000

# A space between two other characters always starts a piece, whatever the rest of the text says.
SURE_START = regex.compile(r"(?<=\S) (?=\S)")


class _Pieces(dict):
    """Encoded pieces by their text, filled on demand."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = encoded = np.array(self.encode(piece.encode()), dtype=np.int32).tobytes()
        return encoded


class PieceEncoder:
    """Encodes byte strings with the vocabulary of one rank file."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ids.values()) + 1)
        self.longest = {}
        for token, rank in self.ids.items():
            self.tokens[rank] = token
            self.longest[token[-2:]] = max(len(token), self.longest.get(token[-2:], 0))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.lengths = np.array([len(token) for token in self.tokens], dtype=np.int64)
        self._edges = ({}, {})
        self._apart = {}
        self._pieces = _Pieces(self.encode_piece)

    def _halves(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        parts = [bytes([byte]) for byte in self.tokens[rank]]
        while len(parts) > 2:
            merged = [self.ids.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            at = merged.index(min(merged))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ids[parts[0]], self.ids[parts[1]]) if len(parts) == 2 else None

    def _edge(self, rank: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at one edge while the token is being merged, and the rank that ends it."""
        known = self._edges[side]
        if rank not in known:
            halves = self._halves(rank)
            inner = [] if halves is None else self._edge(halves[side], side)
            inner = [(part, min(end, rank)) for part, end in inner]
            known[rank] = [(self.tokens[rank], float("inf")), *inner]
        return known[rank]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens ends in just these two."""
        key = left * len(self.tokens) + right
        if key not in self._apart:
            if len(self._apart) > CACHED_PIECES:
                self._apart.clear()
            self._apart[key] = not any(
                (merged := self.ids.get(a + b)) is not None and merged < a_end and merged <= b_end
                for a, a_end in self._edge(left, 1)
                for b, b_end in self._edge(right, 0)
            )
        return self._apart[key]

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Complete the table of last tokens for ``piece``; ``last`` covers its first bytes.

        Entry ``i`` is the last token of the first ``i + 1`` bytes.
        """
        ids, longest = self.ids, self.longest
        for end in range(len(last) + 1, len(piece) + 1):
            reach = max(1, longest.get(piece[max(0, end - 2) : end], 1))
            for start in range(max(0, end - reach), end):
                token = ids.get(piece[start:end])
                if token is not None and (start == 0 or self.stay_apart(last[start - 1], token)):
                    last.append(token)
                    break
        return last

    def _last(self, piece: bytes, end: int, known: dict[int, int]) -> int:
        """The last token of the first ``end`` bytes, asking only for the prefixes it depends on."""
        if end not in known:
            ids = self.ids
            for start in range(max(0, end - self.longest.get(piece[max(0, end - 2) : end], 1)), end):
                token = ids.get(piece[start:end])
                if token is not None and (start == 0 or self.stay_apart(self._last(piece, start, known), token)):
                    known[end] = token
                    break
        return known[end]

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        end, out = len(piece), []
        if end > 100:
            table = self.extend(piece, [])
            last = lambda end: table[end - 1]
        else:
            known = {}
            last = lambda end: self._last(piece, end, known)
        while end:
            out.append(last(end))
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """The text's token ids as consecutive 32-bit integers."""
        return b"".join(map(self._pieces.__getitem__, self.split(text)))

    def edit(self, text: str, ids: np.ndarray, start: int, stop: int, new: str) -> tuple[str, bytes]:
        """Replace ``text[start:stop]`` by ``new``, encoding only from the sure piece start before to the one after."""
        before = max((m.start() for m in SURE_START.finditer(text, max(0, start - 500), max(0, start - 1))), default=0)
        behind = SURE_START.search(text, stop + 1)
        after = behind.start() if behind else len(text)
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        head = int(np.searchsorted(ends, len(text[:before].encode())))
        tail = int(np.searchsorted(ends, ends[-1] - len(text[after:].encode())))
        middle = self.encode(text[before:start] + new + text[stop:after])
        ids = ids.astype(np.int32)
        return text[:start] + new + text[stop:], ids[:head].tobytes() + middle + ids[tail:].tobytes()


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> PieceEncoder:
    return PieceEncoder(rank_file)


def rank_file(folder: str | None = None, name: str = RANKS_FILE) -> str:
    """Path of a rank file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _as_lists(encoded: list[bytes | None]) -> pa.Array:
    """Byte strings of 32-bit ids as an Arrow list column."""
    sizes = [len(x) // 4 if x is not None else 0 for x in encoded]
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32)
    values = np.frombuffer(b"".join(x for x in encoded if x is not None), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


class ByteBpe:
    """Column functions over the vocabulary of one rank file.

    The file is read where the job is planned and broadcast: its size is
    that of the vocabulary, whatever the data.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            ranks = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("array<int>")
        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(ranks.value)
            for batch in texts:
                yield _as_lists([encoder.encode(text.as_py() or "") for text in batch])

        @F.arrow_udf("binary")
        def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token = _encoder(ranks.value).tokens.__getitem__
            for batch in ids:
                flat = batch.flatten().to_numpy()
                ends = np.cumsum(pc.list_value_length(batch).fill_null(0).to_numpy(zero_copy_only=False)).tolist()
                rows = (flat[start:end].tolist() for start, end in zip([0, *ends], ends))
                yield pa.array([b"".join(map(token, row)) for row in rows], type=pa.binary())

        @F.arrow_udf("struct<text:string,token_ids:array<int>>")
        def edit(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            encoder = _encoder(ranks.value)
            for columns in batches:
                rows = zip(*(column.to_pylist() for column in columns))
                done = [
                    encoder.edit(text or "", np.array(ids or [], dtype=np.int64), start, stop, new or "")
                    for text, ids, start, stop, new in rows
                ]
                yield pa.StructArray.from_arrays(
                    [pa.array([text for text, _ in done], type=pa.string()), _as_lists([ids for _, ids in done])],
                    names=["text", "token_ids"],
                )

        self._encode, self._decode, self._edit = encode, decode, edit

    def encode(self, text: str | Column) -> Column:
        """Token ids of a text; NULL and empty texts have none (an empty array)."""
        return self._encode(text)

    def decode(self, ids: str | Column) -> Column:
        """The bytes that token ids stand for; NULL gives no bytes."""
        return self._decode(ids)

    def edit(self, text: str | Column, ids: str | Column, start: Column, stop: Column, new: Column) -> Column:
        """Replace characters ``start`` to ``stop`` (exclusive) of an encoded text.

        Returns the new text and the ids that a full encoding of it would
        give.  An append is an edit whose start and stop are the text's
        length.
        """
        return self._edit(text, ids, start, stop, new)


def encode_documents(documents: DataFrame, path: str | None = None, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as column ``into``, which replaces one of that name.

    One row for each input row, repeated rows and empty tables included.
    """
    return documents.withColumn(into, ByteBpe(documents.sparkSession, path or rank_file()).encode(text))


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to, to compare encoders by."""
    codec = ByteBpe(spark, rank_file())
    ids = read(spark, root, "documents").select("doc_id", codec.encode("text").alias("ids"))
    decoded = ids.select("doc_id", "ids", codec.decode("ids").alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
