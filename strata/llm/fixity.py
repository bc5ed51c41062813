"""Audit replicas of web archives with Merkle trees.

Every record is hashed.  The records of an archive file that begin in the same
range of offsets form a leaf; ``FANOUT`` neighbouring ranges form the next node,
up to one root per file.  Two replicas are compared at the roots; below equal
nodes nothing is read any more, and only the ranges that differ are compared
record by record.

A record that grew or shrank moves all that follow it in the file.  So records are
compared by what they hold, not by where they stand: those found on both sides are
intact, and the others are paired in the order in which they lie between these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.running import running_total
from strata.session import checkpoint_dir

RANGE_BYTES = 1 << 16
FANOUT = 16


def record_digests(records: DataFrame) -> DataFrame:
    """(archive, offset, length, digest) of records (archive, offset, record)."""
    body = F.coalesce(F.col("record").cast("binary"), F.lit("").cast("binary"))
    return records.select("archive", F.col("offset").cast("long").alias("offset"),
                          F.octet_length(body).cast("long").alias("length"), F.sha2(body, 256).alias("digest"))


def _parents(nodes: DataFrame, position: str, width: int) -> DataFrame:
    """Hash the children in each range of ``width`` positions, in order."""
    children = F.sort_array(F.collect_list(F.struct(F.col(position).alias("at"), F.col("digest").alias("hash"))))
    listed = F.transform(children, lambda c: F.concat_ws(":", c["at"].cast("string"), c["hash"]))
    return nodes.groupBy("archive", F.floor(F.col(position) / width).alias("node")).agg(
        F.sha2(F.array_join(listed, ","), 256).alias("digest"))


def merkle_levels(digests: DataFrame, depth: int) -> list[DataFrame]:
    """The tree's levels (archive, node, digest), leaves first, each ``FANOUT`` times as wide."""
    record = digests.withColumn("digest", F.concat_ws("/", F.col("length").cast("string"), "digest"))
    levels = [_parents(record, "offset", RANGE_BYTES).checkpoint()]
    for _ in range(depth):
        levels.append(_parents(levels[-1], "node", FANOUT))
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    pairs = left.withColumnRenamed("digest", "expected").join(
        right.withColumnRenamed("digest", "found"), keys, "full")
    return pairs.filter(~F.col("expected").eqNullSafe(F.col("found"))).select(*keys)


def _unmatched(side: DataFrame, other: DataFrame, digest: str) -> DataFrame:
    """The records that the other side lacks, each with its gap: how many records found on
    both sides lie before it, and its number among those in the same gap."""
    alike = Window.partitionBy("archive", "digest").orderBy("offset")
    copies = other.groupBy("archive", "digest").agg(F.count("*").alias("copies"))
    rows = side.withColumn("copy", F.row_number().over(alike)).join(copies, ["archive", "digest"], "left").withColumn(
        "intact", F.when(F.col("copy") <= F.col("copies"), 1).otherwise(0))
    rows = running_total(rows, "archive", F.floor(F.col("offset") / (RANGE_BYTES * FANOUT**2)), ["offset", "copy"],
                         F.col("intact"), "gap").filter("intact = 0")
    inside = Window.partitionBy("archive", "gap").orderBy("offset", "digest")
    return rows.select("archive", "gap", F.row_number().over(inside).alias("number"),
                       F.col("offset").alias(f"{digest}_offset"), F.col("digest").alias(digest))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` differs from ``original``.

    Both have ``archive``, ``offset`` (of the record in its file) and ``record``
    (its bytes; null counts as empty).  Returns ``archive``, ``offset`` (in the original,
    or of an added record in the replica), ``damage`` (``changed``, ``missing`` or
    ``added``) and both digests.  A record that only moved is intact.  Repeated records
    count: a replica that holds one more often differs.  Rows without an archive or
    offset cannot be located and are left out.  Other columns are ignored.
    """
    checkpoint_dir(original.sparkSession)
    sides = [record_digests(side).filter("archive is not null and offset is not null").checkpoint()
             for side in (original, replica)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    depth = 0
    while last // (RANGE_BYTES * FANOUT**depth) > 0:
        depth += 1
    trees = [merkle_levels(side, depth) for side in sides]
    differing = _differing(trees[0][depth], trees[1][depth], ["archive", "node"])
    for level in range(depth - 1, -1, -1):
        parent = F.floor(F.col("node") / FANOUT)
        below = [tree[level].withColumn("parent", parent).join(
            differing.withColumnRenamed("node", "parent"), ["archive", "parent"], "left_semi").drop("parent")
            for tree in trees]
        differing = _differing(*below, ["archive", "node"])
    differing = differing.checkpoint()
    suspects = [side.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(
        differing, ["archive", "node"], "left_semi").select("archive", "offset", "digest").checkpoint()
        for side in sides]
    damage = (F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added")
              .otherwise("changed"))
    return (_unmatched(*suspects, "expected").join(_unmatched(*reversed(suspects), "found"),
                                                   ["archive", "gap", "number"], "full")
            .select("archive", F.coalesce("expected_offset", "found_offset").alias("offset"), damage.alias("damage"),
                    "expected", "found"))
