"""Fill-in-middle training texts, cut between words by a learned rank index.

A text's units are runs of ASCII letters and single other characters.  The
offsets of all their boundaries rise almost evenly with their rank, so a few
line segments predict each of them to within a fixed error.  One signed byte
a boundary holds what the prediction misses.  Looking up a cut is then a
multiplication and an addition, and exact, and the index takes an eighth of
the offsets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# What a residual can hold, with room for rounding.
MAX_ERROR = 126
# Boundaries that a segment is first tried on.
FIRST_TRY = 256


def unit_ends(text: str) -> np.ndarray:
    """Offset behind each unit, in code points."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    letter = ((points | 32) - np.uint32(97)) < 26
    inside = letter[:-1] & letter[1:]
    return np.append(np.flatnonzero(~inside) + 1, len(points)) if len(points) else np.empty(0, dtype=np.int64)


class RankIndex:
    """Offsets by rank: line segments and a residual of one byte for each rank."""

    def __init__(self, offsets: np.ndarray):
        starts, slopes = [], []
        residuals = np.empty(len(offsets), dtype=np.int8)
        start, width = 0, FIRST_TRY
        while start < len(offsets):
            stop, slope = self._segment(offsets, start, width)
            steps = np.arange(stop - start)
            residuals[start:stop] = offsets[start:stop] - offsets[start] - np.rint(steps * slope).astype(np.int64)
            starts.append(start)
            slopes.append(slope)
            width = max(FIRST_TRY, 2 * (stop - start))
            start = stop
        self.starts, self.slopes, self.residuals = np.array(starts), slopes, residuals
        self.bases = offsets[self.starts] if starts else offsets

    @staticmethod
    def _segment(offsets: np.ndarray, start: int, width: int) -> tuple[int, float]:
        """The longest run from ``start`` that one line through its first point meets within the error, and its slope."""
        while True:
            rise = (offsets[start + 1 : start + width] - offsets[start]).astype(np.float64)
            steps = np.arange(1, len(rise) + 1)
            low = np.maximum.accumulate((rise - MAX_ERROR) / steps)
            high = np.minimum.accumulate((rise + MAX_ERROR) / steps)
            missed = np.flatnonzero(low > high)
            if len(missed) or start + width >= len(offsets):
                count = int(missed[0]) if len(missed) else len(rise)
                return start + 1 + count, float(low[count - 1] + high[count - 1]) / 2 if count else 0.0
            width *= 2

    def __getitem__(self, rank: int) -> int:
        at = int(np.searchsorted(self.starts, rank, side="right")) - 1
        predicted = int(np.rint((rank - self.starts[at]) * self.slopes[at]))
        return int(self.bases[at]) + predicted + int(self.residuals[rank])


def _cut(text: str, draws: list[int], plain: int, suffix_first: int) -> tuple:
    """Number of units, form, length of prefix and middle, and the text in that form."""
    ends = unit_ends(text)
    n = len(ends)
    if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or draws[2] % 100 >= 100 - plain:
        return n, "plain", None, None, text
    index = RankIndex(np.concatenate([[0], ends]))
    first, second = sorted((index[draws[0] % (n + 1)], index[draws[1] % (n + 1)]))
    before, middle, after = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first:
        form, output = "spm", (SUFFIX, after, PREFIX, before, MIDDLE, middle)
    else:
        form, output = "psm", (PREFIX, before, SUFFIX, after, MIDDLE, middle)
    return n, form, first, second - first, "".join(output)


FIELDS = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]


def infilled(documents: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Turn texts into fill-in-middle examples.

    Adds a struct column ``infill``, replacing one of that name: ``n`` (units
    of the text), ``form``, ``prefix_chars`` and ``middle_chars`` (NULL for
    plain texts) and ``output``.  Of 100 texts ``plain`` stay as they are and
    of 100 others ``suffix_first`` put the suffix first (``spm``, else
    ``psm``).  Empty texts and those that hold a marker stay plain; a NULL
    text counts as empty.  The draws follow from ``seed`` and doc_id alone, so
    rows that repeat a doc_id, or have none, are cut at the same ranks.
    """

    @F.arrow_udf("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, digests in batches:
            rows = []
            for text, digest in zip(texts, digests.to_pylist()):
                draws = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
                rows.append(_cut(text.as_py() or "", draws, plain, suffix_first))
            columns = zip(*rows) if rows else [[]] * len(FIELDS)
            arrays = [pa.array(column, type=kind) for column, (_, kind) in zip(columns, FIELDS)]
            yield pa.StructArray.from_arrays(arrays, names=[name for name, _ in FIELDS])

    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    return documents.withColumn("infill", cut("text", digest))


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""

    def between(marker: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, marker, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def document_infills(spark: SparkSession, root: str) -> DataFrame:
    """Cuts of every document as a fill-in-middle example, with digests of the example and of the text restored from it."""
    made = infilled(read(spark, root, "documents").select("doc_id", "text")).select("doc_id", "infill.*")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
