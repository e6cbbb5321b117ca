"""Fixity audit of web archives: where does a replica differ from its original?

Each record has a digest. The digests of the records in one stretch of
``LEAF_BYTES`` of an archive make a leaf, and ``FANOUT`` nodes in order of their
offsets make a node of the level above, up to one root for each archive. Two
replicas compare their roots and descend only where digests differ, so what is
compared follows the damage and not the size of the archives.

Records are rows (archive, offset, record). Those without an archive or offset
have no place to compare and are left out; a null record counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.llm.storage import broadcast_if_small, stored

LEAF_BYTES, FANOUT = 1 << 16, 16


def warc_records(pages: DataFrame, per_archive: int = 1000, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """WARC resource records of pages (page_id, url, html), packed by page_id into archives of up to per_archive ids.

    Pages that repeat an id share an offset; those without one are left out.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    key = F.regexp_replace(F.md5(F.col("page_id").cast("string")), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    head = F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Date: {date}\r\nWARC-Record-ID: <urn:uuid:"),
        key,
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(F.encode(head, "UTF-8"), html, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    archive = F.format_string("pages-%012d.warc", F.floor(F.col("page_id") / per_archive))
    records = pages.where("page_id is not null").select(archive.alias("archive"), "page_id", record.alias("record"))
    before = Window.partitionBy("archive").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    # Only sizes are shuffled to find the offsets, not the pages.
    sizes = records.groupBy("archive", "page_id").agg(F.sum(F.octet_length("record").cast("long")).alias("size"))
    offsets = stored(sizes.select("page_id", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")))
    return records.join(broadcast_if_small(offsets), "page_id").select("archive", "offset", "record")


def record_digests(records: DataFrame) -> DataFrame:
    """archive, offset, size and digest of every record."""
    record = F.coalesce("record", F.lit(b""))
    found = records.select("archive", F.col("offset").cast("long").alias("offset"), F.octet_length(record).alias("size"), F.sha2(record, 256).alias("digest"))
    return found.where("archive is not null and offset is not null")


def digest_tree(digests: DataFrame, levels: int) -> DataFrame:
    """archive, level, node and digest of all nodes; level 0 holds the leaves."""

    def joined(nodes: DataFrame, level: int, width: int, place: str) -> DataFrame:
        members = F.sort_array(F.collect_list(F.struct(place, "digest")))
        text = F.array_join(F.transform(members, lambda m: F.concat_ws(":", m[place].cast("string"), m["digest"])), ",")
        nodes = nodes.groupBy("archive", F.floor(F.col(place) / width).alias("parent")).agg(F.sha2(text, 256).alias("digest"))
        return nodes.select("archive", F.lit(level).alias("level"), F.col("parent").alias("node"), "digest")

    tree = below = stored(joined(digests, 0, LEAF_BYTES, "offset"))
    for level in range(1, levels):
        below = stored(joined(below, level, FANOUT, "node"))
        tree = tree.unionByName(below)
    return tree


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """archive, offset, size and fault ('changed', 'missing' or 'extra') of every record in which the replica differs."""
    both = [stored(record_digests(r)) for r in (original, replica)]
    end = max(d.agg(F.max("offset")).first()[0] or 0 for d in both)
    levels = 1
    while end >= LEAF_BYTES * FANOUT ** (levels - 1):
        levels += 1
    sides = [digest_tree(d, levels).withColumn("side", F.lit(i)) for i, d in enumerate(both)]
    nodes = sides[0].unionByName(sides[1])

    wrong = None
    for level in range(levels - 1, -1, -1):
        here = nodes.where(F.col("level") == level)
        if wrong is not None:
            here = here.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(wrong, ["archive", "parent"], "left_semi")
        differs = (F.count("*") < 2) | (F.min("digest") != F.max("digest"))
        wrong = stored(here.groupBy("archive", "node").agg(differs.alias("differs")).where("differs").select("archive", F.col("node").alias("parent")))

    records = both[0].withColumn("side", F.lit(0)).unionByName(both[1].withColumn("side", F.lit(1)))
    records = records.withColumn("parent", F.floor(F.col("offset") / LEAF_BYTES)).join(wrong, ["archive", "parent"], "left_semi")
    side = [F.sort_array(F.collect_list(F.when(F.col("side") == i, F.col("digest")))) for i in (0, 1)]
    records = records.groupBy("archive", "offset").agg(F.max_by("size", -F.col("side")).alias("size"), side[0].alias("was"), side[1].alias("now"))
    fault = F.when(F.size("now") == 0, "missing").when(F.size("was") == 0, "extra").otherwise("changed")
    return records.where("was != now").select("archive", "offset", "size", fault.alias("fault"))
