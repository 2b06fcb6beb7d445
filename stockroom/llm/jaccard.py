"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Shingles are put in one order for all documents (by hash).  Two sets whose
similarity reaches the threshold differ in few shingles, so the first ones
of each, its prefix, share at least one; with ``m`` shingles more, they
share ``m + 1``.  Prefixes are lengthened in two steps.  Every document gets
one of double length and must share half of it with others; most texts end
there.  The rest, whose comparison would cost the most, are lengthened to
the whole set and verified.

Identical sets are compared once.  Remaining sets meet where they hold one
of the rarest shared shingles any partner must hold.  There a sketch of each
set, the parities of its shingles in 1,024 bins, tells which pairs differ in
too many shingles: bins that differ are never more than shingles that do.
The other pairs form clusters, and each cluster is verified in tiles of
bounded size, so a cluster of any size is spread over many tasks and a tile
returns links that connect its documents, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockroom.llm.components import components, stars
from stockroom.llm.tables import read, stored
from stockroom.llm.words import WordHashes, lower_words, windows

# Documents of one side of a tile.
TILE = 1_024
# Sketches: bins, sketches of one side of a tile, rows of one task, and pairs compared at once.
BINS = 1_024
SKETCH_TILE = 4_096
SKETCH_ROWS = 20_000
PAIRS = 200_000


def _sets(size: int):
    """A function from a text to its sorted distinct shingles."""
    hashes = WordHashes()
    return lambda text: np.unique(windows(hashes.of(lower_words(text)), size)).view(np.int64)


def _list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*rows, np.empty(0, np.int64)])))


def shingles(size: int) -> callable:
    """Column function: the distinct shingles of a text, as sorted hashes."""

    @F.arrow_udf("array<bigint>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sets = _sets(size)
        for batch in batches:
            yield _list_array([sets(text.as_py()) for text in batch])

    return found


def _sketch(row: np.ndarray) -> bytes:
    """For each bin, whether an odd number of the set's shingles falls into it."""
    return np.packbits(np.bincount(row & (BINS - 1), minlength=BINS) & 1).tobytes()


def _prefixes(size: int, percent: int) -> callable:
    """Column function: number of shingles, digest and sketch of the set, first shingles, and how many of them must be shared."""

    @F.arrow_udf("struct<n:bigint,digest:binary,sketch:binary,needed:int,prefix:array<bigint>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sets = _sets(size)
        for batch in batches:
            rows = [sets(text.as_py()) for text in batch]
            spare = [len(row) * (100 - percent) // 100 for row in rows]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([len(row) for row in rows], type=pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(row.tobytes()) for row in rows], type=pa.binary()),
                    pa.array([_sketch(row) for row in rows], type=pa.binary()),
                    pa.array([max(1, s) for s in spare], type=pa.int32()),
                    _list_array([row[: s + max(1, s)] for row, s in zip(rows, spare)]),
                ],
                names=["n", "digest", "sketch", "needed", "prefix"],
            )

    return found


def _links_of_tile(percent: int):
    """Verify the documents of one tile against each other; return links that connect the similar ones."""

    def verify(tile: pa.Table) -> pa.Table:
        ids = tile["node"].to_numpy()
        lists = tile["tokens"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        owner = np.repeat(np.arange(len(ids)), sizes)
        token, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)[1:]
        # A document that shares too few shingles with the whole tile has no partner here.
        shared = count[token] > 1
        able = np.bincount(owner[shared], minlength=len(ids)) * 100 >= sizes * percent
        used = shared & able[owner]
        owner, token = owner[used], token[used]
        by_token = np.argsort(token, kind="stable")
        holders = owner[by_token]
        begin = np.searchsorted(token[by_token], np.arange(len(count) + 1))
        own = np.searchsorted(owner, np.arange(len(ids) + 1))
        left, right = [], []
        for doc in np.flatnonzero(able):
            mine = token[own[doc] : own[doc + 1]]
            lengths = begin[mine + 1] - begin[mine]
            steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            common = np.bincount(holders[np.repeat(begin[mine], lengths) + steps], minlength=len(ids))[:doc]
            near = np.flatnonzero((common > 0) & (100 * common >= percent * (sizes[:doc] + sizes[doc] - common)))
            left.append(np.full(len(near), doc))
            right.append(near)
        ends = [ids[np.concatenate([*side, np.empty(0, np.int64)]).astype(np.int64)] for side in (left, right)]
        a, b = stars(*ends)
        return pa.table({"a": pa.array(a, type=pa.int64()), "b": pa.array(b, type=pa.int64())})

    return verify


def _possible_links(percent: int):
    """Links that connect the sets of each tile that may be similar by their sizes and sketches."""

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("cluster", "ascending"), ("i", "ascending"), ("j", "ascending")])
        nodes, sizes = rows["node"].to_numpy(), rows["n"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(nodes), -1)
        tile = np.stack([rows[name].to_numpy() for name in ("cluster", "i", "j")])
        ends = np.append(np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(axis=0)) + 1, len(nodes))
        places = np.arange(len(nodes))
        # Each set meets those after it in its tile.
        later = ends[np.searchsorted(ends, places, side="right")] - places - 1
        before = np.append(0, np.cumsum(later))
        a = b = nodes[:0]
        start = 0
        while start < len(nodes):
            stop = max(start + 1, int(np.searchsorted(before, before[start] + PAIRS, side="right")) - 1)
            x = np.repeat(places[start:stop], later[start:stop])
            y = x + 1 + np.arange(len(x)) - (before[x] - before[start])
            allowed = (100 - percent) * (sizes[x] + sizes[y])
            close = np.abs(sizes[x] - sizes[y]) * (100 + percent) <= allowed
            x, y, allowed = x[close], y[close], allowed[close]
            differing = np.bitwise_count(sketches[x] ^ sketches[y]).sum(axis=1, dtype=np.int64)
            close = differing * (100 + percent) <= allowed
            a, b = stars(np.concatenate([a, nodes[x[close]]]), np.concatenate([b, nodes[y[close]]]))
            start = stop
        return pa.table({"a": pa.array(a, type=pa.int64()), "b": pa.array(b, type=pa.int64())})

    return link


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Clusters of sets that may be similar: columns node and cluster."""
    tokens = sets.select("node", "needed", F.explode("prefix").alias("token"))
    repeated = tokens.groupBy("token").agg(F.count("*").alias("held")).where("held > 1")
    shared = stored(tokens.join(repeated, "token"), "shared-shingles")
    enough = shared.groupBy("node").agg(F.count("*").alias("common"), F.first("needed").alias("least"))
    # Any partner shares `least` of these shingles, so one of the rarest common - least + 1.
    rarest = Window.partitionBy("node").orderBy("held", "token")
    telling = stored(
        shared.join(enough.where("common >= least"), "node")
        .withColumn("place", F.row_number().over(rarest))
        .where(F.col("place") <= F.col("common") - F.col("least") + 1)
        .select("node", "token"),
        "telling-shingles",
    )
    # Shingles with the same holders make one group.
    same = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("node"))).alias("cluster")
    holders = telling.groupBy("token").agg(F.count("*").alias("held"), same).where("held > 1")
    groups = stored(telling.join(holders, "token").select("node", "cluster").distinct(), "shingle-holders")
    tiles = _tiles(groups, SKETCH_TILE).join(sets.select("node", "n", "sketch"), "node")
    tasks = groups.count() // SKETCH_ROWS + 1
    task = F.pmod(F.xxhash64("cluster", "i", "j"), F.lit(tasks)).alias("task")
    tiles = tiles.select("node", "n", "sketch", "cluster", F.inline("tiles")).select("*", task).repartition(tasks, "task")
    links = components(tiles.groupBy("task").applyInArrow(_possible_links(percent), "a bigint, b bigint"))
    return links.select("node", F.col("component").alias("cluster"))


def _tiles(clusters: DataFrame, side: int) -> DataFrame:
    """Deal each cluster into blocks; a set goes to the tiles where its block meets the others."""
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / side).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    tile = lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))
    return clusters.join(blocks, "cluster").select("node", "cluster", F.transform(others, tile).alias("tiles"))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by similarity of their sets of ``size``-word shingles.

    Two documents are linked when the intersection of their sets is at least
    ``percent`` of the union.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id`` (smallest doc_id reachable by links) for every row of
    ``documents``.  A text with fewer words than a shingle is one shingle.
    Texts without words, NULL included, and rows without doc_id are linked
    with nothing.  Rows that repeat a doc_id are compared by their own text.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    prefixes = texts.select("doc_id", "text_key", _prefixes(size, percent)("text").alias("s"))
    rows = stored(prefixes.select("doc_id", "text_key", "s.*"), "shingle-prefixes")
    chosen = F.min(F.struct("doc_id", "text_key")).alias("chosen")
    sets = stored(
        rows.where("n > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(chosen, *[F.min_by(name, "doc_id").alias(name) for name in ("n", "sketch", "needed", "prefix")])
        .select(F.monotonically_increasing_id().alias("node"), "digest", "chosen.*", "n", "sketch", "needed", "prefix"),
        "shingle-sets",
    )
    clusters = stored(_candidates(sets, percent), "clusters")
    wanted = _tiles(clusters, TILE).join(sets.select("node", "doc_id", "text_key"), "node")
    whole = texts.join(wanted, ["doc_id", "text_key"]).dropDuplicates(["node"])
    tiles = whole.select("node", "cluster", "tiles", shingles(size)("text").alias("tokens")).select(
        "node", "cluster", "tokens", F.inline("tiles")
    )
    links = tiles.groupBy("cluster", "i", "j").applyInArrow(_links_of_tile(percent), "a bigint, b bigint")
    found = stored(components(links), "similar-sets")
    members = sets.select("node", "digest", "doc_id").join(found, "node", "left")
    members = stored(members.withColumn("component", F.coalesce("component", "node")), "set-components")
    lowest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = members.join(lowest, "component").select("digest", "component_id")
    linkable = (F.col("n") > 0) & F.col("doc_id").isNotNull()
    return rows.join(named, "digest", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(linkable, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Keep the smallest doc_id of every group of near-duplicates, with its columns as they were.

    Rows without doc_id stay.  Of rows that repeat a kept doc_id all stay
    that are the smallest of their own group.
    """
    groups = near_duplicates(documents, size, percent)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read(spark, root, "documents"), size=3, percent=90)
