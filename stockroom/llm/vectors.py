"""Near-duplicate embeddings by exact cosine, screened with 8-bit values.

Vectors are dealt into blocks and each pair of blocks is one tile, worked on
by a task of its own.  Inside a tile the unit vectors are rounded to 8-bit
steps and multiplied in single precision.  The rounding error of each vector
is measured, so the product bounds the cosine from both sides; only pairs
whose bounds lie on different sides of the threshold are computed again in
double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.components import components, stars
from stockroom.llm.tables import read, stored

# Numbers held by one block at most, and blocks that even a small table is dealt into, as long as each gets some vectors.
BLOCK_NUMBERS = 1 << 22
SPREAD = 8
FEWEST = 1_024
# Vectors of each side multiplied at once (their products stay in a processor's cache), and pairs computed again at once.
AT_ONCE = 512
PAIRS = 100_000
# Matrix products of at most so many multiplications run in one thread.  Larger ones start a thread for every
# core in each task, and those hinder each other.
ONE_THREAD = 1 << 18
# Partitions that tiles are dealt over at most.
MOST_PARTITIONS = 10_000


def _rounded(unit: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors in steps of a 127th of their largest number, and the greatest length that rounding took."""
    scale = np.abs(unit).max(axis=1)[:, None] / 127
    near = np.rint(unit / scale) * scale
    return near.astype(np.float32), float(np.sqrt(((unit - near) ** 2).sum(axis=1).max()))


def _pieces(vectors: np.ndarray, side: int) -> np.ndarray:
    """The vectors in groups of ``side``, the last one filled up with zeros."""
    full = np.zeros((-(-len(vectors) // side) * side, vectors.shape[1]), vectors.dtype)
    full[: len(vectors)] = vectors
    return full.reshape(-1, side, vectors.shape[1])


def _similar(a: np.ndarray, b: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs whose cosine reaches the threshold; of one block with itself each pair once."""
    (near_a, ea), (near_b, eb) = _rounded(a), _rounded(b)
    # |x.y - x'.y'| <= |x - x'| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|; the rest covers single precision.
    error = ea + (1 + ea) * eb + 1e-5 + a.shape[1] * 2.0**-22
    side = max(1, int((ONE_THREAD / a.shape[1]) ** 0.5))
    rows, columns = _pieces(near_a, side)[:, None], _pieces(near_b, side).transpose(0, 2, 1)
    step = max(1, AT_ONCE // side)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for column in range(0, len(columns), step):
        some = np.ascontiguousarray(columns[column : column + step])
        for row in range(0, min(len(rows), column + step) if same else len(rows), step):
            products = rows[row : row + step] @ some
            if products.max() < threshold - error:
                continue
            found = np.nonzero(products >= threshold - error)
            close = products[found] >= threshold + error
            x, y = (found[0] + row) * side + found[2], (found[1] + column) * side + found[3]
            real = (x < y if same else x < len(a)) & (y < len(b))
            x, y, close = x[real], y[real], close[real]
            for at in range(0, len(x), PAIRS):
                part = at + np.flatnonzero(~close[at : at + PAIRS])
                close[part] = np.einsum("ij,ij->i", a[x[part]], b[y[part]]) >= threshold
            left.append(x[close])
            right.append(y[close])
    return np.concatenate(left), np.concatenate(right)


def _tile_links(threshold: float):
    def link(tile: pa.Table) -> pa.Table:
        nodes, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
        flat = tile["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
        unit = flat.reshape(len(nodes), -1)
        unit = unit / np.abs(unit).max(axis=1)[:, None]
        unit = unit / np.sqrt((unit**2).sum(axis=1))[:, None]
        first = np.flatnonzero(tile["block"].to_numpy() == tile["i"][0].as_py())
        same = tile["i"][0].as_py() == tile["j"][0].as_py()
        second = first if same else np.setdiff1d(np.arange(len(nodes)), first)
        if not len(second):
            return pa.table({"node": nodes[:0], "links": copies[:0], "low": nodes[:0]})
        x, y = _similar(unit[first], unit[second], threshold, same)
        x, y = first[x], second[y]
        links = np.bincount(x, copies[y], len(nodes)) + np.bincount(y, copies[x], len(nodes))
        low = nodes.copy()
        a, b = stars(x, y) if len(x) else (x, y)
        low[a] = nodes[b]
        linked = links > 0
        return pa.table({"node": nodes[linked], "links": links[linked].astype(np.int64), "low": low[linked]})

    return link


def _tiles(distinct: DataFrame) -> DataFrame:
    """Deal the vectors of each length into blocks; every vector goes to the tiles where its block meets the others.

    A tile's work grows with the square of its bytes, so tiles are dealt over
    a fixed number of partitions, which are not merged by size.
    """
    size = F.size("embedding").alias("size")
    held = F.col("held")
    needed = F.greatest(F.ceil(held * F.col("size") / BLOCK_NUMBERS), F.least(F.ceil(held / FEWEST), F.lit(SPREAD)))
    blocks = distinct.groupBy(size).agg(F.count("*").alias("held")).select("size", needed.alias("blocks"))
    n_tiles = blocks.agg(F.sum(F.expr("blocks * (blocks + 1) div 2"))).first()[0] or 1
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")
    placed = distinct.select("node", "copies", "embedding", size).join(blocks, "size").select("*", own)
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.select(
        "size", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "copies", "embedding"
    ).repartition(min(2 * n_tiles, MOST_PARTITIONS), "size", "i", "j")


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    ``vectors`` has vec_id and embedding (an array of numbers).  Returns for
    each row vec_id, ``n_links`` (other rows linked directly), ``component_id``
    (smallest vec_id reachable by links) and ``kept`` (whether that is its
    own).  Vectors without id, NULL or zero ones, those that hold NULL or
    non-finite numbers, and vectors of different length link with nothing.
    Equal vectors are compared once and counted as often as they occur.
    """
    # Single precision is kept, as it takes half the room; other numbers become doubles.
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    distinct = stored(
        rows.where(usable)
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    tiles = _tiles(distinct)
    found = stored(
        tiles.groupBy("size", "i", "j").applyInArrow(_tile_links(threshold), "node bigint, links bigint, low bigint"),
        "vector-links",
    )
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    members = stored(
        distinct.select("node", "first", "copies", "embedding")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node")),
        "vector-groups",
    )
    lowest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(lowest, "component").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.where(usable).join(named, "embedding").select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9, whatever their labels."""
    return similar_vectors(read(spark, root, "embeddings"))
