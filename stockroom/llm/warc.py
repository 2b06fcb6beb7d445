"""WARC records and a fixity audit of two replicas of an archive.

Each record is hashed once.  Hashes of consecutive offset ranges are hashed
again, level by level, up to one root for each archive file.  An audit
compares the roots and follows only branches that differ, down to the
records that were changed, lost or added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockroom.llm.tables import stored

# Bytes of the lowest ranges as a power of two, and of how many ranges the next level is made.
RANGE_BITS = 20
FAN_BITS = 4
LEVELS = 3
# Ids that share an archive file.
PAGES_PER_FILE = 1_000


def warc_records(pages: DataFrame) -> DataFrame:
    """Pages as records of WARC files: archive, offset, uri and record (its bytes).

    ``pages`` has page_id, url and html.  Consecutive ids share a file, in
    the order of id, url and content; pages without id go to file -1.  A NULL
    url or html is written as an empty one.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    uri = F.coalesce("url", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        uri,
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "),
        F.length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    archive = F.coalesce(F.floor(F.col("page_id") / PAGES_PER_FILE), F.lit(-1))
    records = pages.select(archive.alias("archive"), "page_id", uri.alias("uri"), record.alias("record"))
    order = Window.partitionBy("archive").orderBy("page_id", "uri", F.length("record"), F.xxhash64("record"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.length("record")).over(before), F.lit(0))
    return records.select("archive", offset.alias("offset"), "uri", "record")


def fixity_tree(records: DataFrame) -> list[DataFrame]:
    """Hashes of the records, of their offset ranges on each level, and of whole archives.

    Each level has archive, node, up (its node on the next level) and digest.
    A NULL record counts as an empty one.
    """
    node = F.col("offset")
    leaves = records.select(
        "archive", node.alias("node"), F.shiftright(node, RANGE_BITS).alias("up"), F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest")
    )
    levels = [stored(leaves, "fixity")]
    for level in range(1, LEVELS + 2):
        up = F.shiftright("up", FAN_BITS) if level < LEVELS else F.lit(0).cast("long")
        children = F.array_sort(F.collect_list(F.struct("node", "digest")))
        parts = F.transform(children, lambda child: F.concat_ws(":", child["node"], child["digest"]))
        nodes = levels[-1].groupBy("archive", "up").agg(F.sha2(F.array_join(parts, "\n"), 256).alias("digest"))
        levels.append(stored(nodes.select("archive", F.col("up").alias("node"), up.alias("up"), "digest"), "fixity"))
    return levels


def damaged_records(tree: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """Records in which two replicas differ: archive, offset and ``damage`` (changed, missing or added).

    Records that share an offset are compared as a set.
    """
    suspects = None
    for ours, theirs in zip(reversed(tree), reversed(replica)):
        sides = []
        for name, side in (("ours", ours), ("theirs", theirs)):
            if suspects is not None:
                side = side.join(suspects, ["archive", "up"], "left_semi")
            sides.append(side.groupBy("archive", "node").agg(F.array_sort(F.collect_set("digest")).alias(name)))
        differ = reduce(lambda a, b: a.join(b, ["archive", "node"], "full"), sides).where(~F.col("ours").eqNullSafe(F.col("theirs")))
        suspects = differ.select("archive", F.col("node").alias("up"))
    damage = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return differ.select("archive", F.col("node").alias("offset"), damage.alias("damage"))
