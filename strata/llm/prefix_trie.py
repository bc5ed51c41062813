"""Build the trie of conversation beginnings from vertical bitmaps.

Conversations that begin with the same turns share a path of nodes, for example to
compute a shared beginning once when they are packed for training.  The index is
vertical: for each (position, turn) a bitset holds the conversations with that turn
there.  From the root down, a node's bitset is intersected with the postings of the
next position; the results are its children, their popcounts the conversations
below, and what remains is the list of those that end at the node.

A task indexes ``SHARD`` conversations and ``BAND`` positions, so neither a beginning
that very many conversations share nor a very long conversation makes a task large.
Nodes carry a 128-bit hash of the turns that lead to them, by which Spark joins the
shards' nodes.

Sums over subtrees come without walking the tree.  The nodes whose smallest
conversation is the same form a chain; chains hang from chains, and sums along the
pointers between them double their reach in every round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import number_rows
from strata.operators.running import running_total
from strata.session import checkpoint_dir

SHARD = 4096
BAND = 256
_NODE = ("depth int, high long, low long, parent_high long, parent_low long, conv_id long, n_convs long, "
         "bytes long, shard long, ends string")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All columns of ``turns`` and ``place``, each turn's number in its conversation from 0.

    Turns are in order of ``turn``, null first; equal ones are in order of role and text.
    """
    rows = number_rows(turns, ["conv_id", "turn", "role", "text"], "_row")
    first = rows.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("_row").alias("_first"))
    return rows.join(first, F.col("conv_id").eqNullSafe(F.col("_conv"))).withColumn(
        "place", F.col("_row") - F.col("_first")).drop("_row", "_conv", "_first")


def _bits(bitset: int) -> Iterator[int]:
    while bitset:
        low = bitset & -bitset
        yield low.bit_length() - 1
        bitset ^= low


def trie_nodes(band: pa.Table, size_of_band: int = BAND) -> pa.Table:
    """The nodes that a shard's conversations form in one band of positions.

    Rows without a place say where a conversation stands before the band; the others
    are its turns.
    """
    shard, start = band["shard"][0].as_py(), band["band"][0].as_py() * size_of_band
    is_turn = np.asarray(band["place"].is_valid())
    entries = band.filter(pa.array(~is_turn)).sort_by("number").to_pylist()
    local = {row["number"]: i for i, row in enumerate(entries)}
    ids = [row["conv_id"] for row in entries]
    ending: dict[int, int] = {}
    groups: dict[tuple[int, int], int] = {}
    for i, row in enumerate(entries):
        ending[row["length"]] = ending.get(row["length"], 0) | 1 << i
        entry = (row["high"], row["low"])
        groups[entry] = groups.get(entry, 0) | 1 << i

    postings: dict[tuple[int, int, int], int] = {}
    following: list[dict[int, tuple]] = [{} for _ in entries]
    sizes: dict[tuple[int, int, int], int] = {}
    turns = band.filter(pa.array(is_turn))
    for number, place, high, low, size in zip(
            *(turns[c].to_pylist() for c in ("number", "place", "high", "low", "bytes")), strict=True):
        i, turn = local[number], (place, high, low)
        postings[turn] = postings.get(turn, 0) | 1 << i
        following[i][place] = turn
        sizes[turn] = size

    nodes: list[tuple] = []

    def add(depth: int, key: tuple[int, int], parent: tuple, members: int, size: int) -> None:
        ends = ",".join(str(ids[i]) for i in _bits(members & ending.get(depth, 0)))
        first = ids[(members & -members).bit_length() - 1]
        nodes.append((depth, *key, *parent, first, members.bit_count(), size, shard, ends or None))

    if start == 0 and entries:
        add(0, (0, 0), (None, None), (1 << len(entries)) - 1, 0)
    open_nodes = [(start, key, members) for key, members in groups.items()]
    while open_nodes:
        depth, key, members = open_nodes.pop()
        left = members & ~ending.get(depth, 0)
        while left and depth < start + size_of_band:
            turn = following[(left & -left).bit_length() - 1][depth]
            child, below = (key[0] ^ turn[1], key[1] ^ turn[2]), left & postings[turn]
            left ^= below
            add(depth + 1, child, key, below, sizes[turn])
            open_nodes.append((depth + 1, child, below))
    columns = zip(*nodes, strict=True) if nodes else [()] * 10
    kinds = [pa.int32(), *[pa.int64()] * 8, pa.string()]
    names = [field.split()[0] for field in _NODE.split(", ")]
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per node over its shards' lists, which come one after the other."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *key, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.string()), strict=True)],
        ["depth", "high", "low", "ends_sha256"])


def _below(nodes: DataFrame, band: int) -> DataFrame:
    """Add each node's sums of ``leaves`` and ``saved`` over its subtree."""
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    tops = F.min(F.struct("depth", "parent_conv_id")).alias("top")
    chains = nodes.groupBy("conv_id").agg(*sums, tops).select(
        "conv_id", "leaves", "saved", F.col("top.parent_conv_id").alias("to"),
        (F.col("top.depth") - 1).alias("at")).checkpoint()
    hung, reach = chains.select("conv_id", "to", "at"), chains.drop("at")
    while not reach.filter("to is not null").isEmpty():
        more = reach.filter("to is not null").groupBy(F.col("to").alias("_to")).agg(
            F.sum("leaves").alias("_leaves"), F.sum("saved").alias("_saved"))
        ahead = reach.select(F.col("conv_id").alias("_at"), F.col("to").alias("_next"))
        reach = (reach.join(more, F.col("conv_id") == F.col("_to"), "left")
                 .join(ahead, F.col("to") == F.col("_at"), "left")
                 .select("conv_id", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")],
                         F.col("_next").alias("to")).checkpoint())
    hanging = hung.filter("to is not null").join(reach.drop("to"), "conv_id").groupBy(
        F.col("to").alias("conv_id"), F.col("at").alias("depth")).agg(
        F.sum("leaves").alias("_leaves"), F.sum("saved").alias("_saved"))
    rows = nodes.join(hanging, ["conv_id", "depth"], "left").withColumn("_up", -F.col("depth"))
    for c in ("leaves", "saved"):
        rows = rows.withColumn(c, F.col(c) + F.coalesce(f"_{c}", F.lit(0)))
    for c in ("leaves", "saved"):
        rows = running_total(rows, "conv_id", F.floor(F.col("_up") / band), ["_up"], F.col(c), f"_{c}").withColumn(
            f"all_{c}", F.col(c) + F.col(f"_{c}"))
    return rows


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = SHARD,
                band_size: int = BAND) -> DataFrame:
    """All distinct beginnings of conversations, one row per node of their trie.

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``;
    ``conversations`` may list further ``conv_id`` without turns, which end at the root.
    A node stands for the first ``depth`` turns (role and text) of the conversations
    below it, of which there are ``n_convs`` and the smallest is ``conv_id``.  Further
    columns: the parent's smallest conversation, ``n_children``, ``n_leaves`` (childless
    nodes in the subtree, itself included), ``saved_tokens`` (over the subtree, the bytes
    of each node's last text for every conversation but one) and ``ends_sha256`` (of the
    comma-joined ids, in order, of the conversations that end at the node).

    Null roles and texts are empty.  Turns of equal number are in order of role and
    text, repeated ones included.  Rows without a ``conv_id`` are left out, and so are
    other columns.  Without any conversation there are no nodes.  ``shard_size`` and
    ``band_size`` bound what one task indexes; they do not change the result.
    """
    checkpoint_dir(turns.sparkSession)
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    placed = ordered_turns(turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text")))
    content = (F.col("place"), F.col("role"), F.col("text"))
    placed = placed.select("conv_id", "place", F.xxhash64(*content).alias("high"),
                           F.xxhash64(F.lit("low"), *content).alias("low"),
                           F.octet_length("text").cast("long").alias("bytes")).checkpoint()
    ids = placed.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")))
    ids = number_rows(ids.filter("conv_id is not null").distinct(), ["conv_id"], "number").select(
        "conv_id", (F.col("number") - 1).alias("number"))

    band = F.floor(F.col("place") / band_size)
    # What comes before each band: a hash of its turns, the same for the same turns.
    bands = placed.groupBy("conv_id", band.alias("band")).agg(
        F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low"), F.count("*").alias("turns"))
    in_order = Window.partitionBy("conv_id").orderBy("band")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(
        "conv_id", "band", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("high", "low")],
        F.sum("turns").over(Window.partitionBy("conv_id")).alias("length"))
    entries = ids.join(bands, "conv_id", "left").select(
        "conv_id", "number", F.coalesce("band", F.lit(0)).alias("band"), F.lit(None).cast("long").alias("place"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("high", "low", "length")], F.lit(0).cast("long").alias("bytes"))
    rows = entries.unionByName(placed.join(ids, "conv_id").withColumn("band", band), allowMissingColumns=True)
    parts = (rows.withColumn("shard", F.floor(F.col("number") / shard_size)).groupBy("shard", "band")
             .applyInArrow(lambda part: trie_nodes(part, band_size), _NODE).checkpoint())

    key = ["depth", "high", "low"]
    nodes = parts.groupBy(*key, "parent_high", "parent_low").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("bytes").alias("bytes"))
    nodes = nodes.checkpoint()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"),
                           F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.filter("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"), F.col("parent_low").alias("low")
    ).agg(F.count("*").alias("n_children"))
    ends = (parts.filter("ends is not null").select(*key, "shard", "ends").repartition(*key)
            .sortWithinPartitions(*key, "shard").select(*key, "ends")
            .mapInArrow(_digest_rows, "depth int, high long, low long, ends_sha256 string"))
    nodes = (nodes.join(parents, ["depth", "parent_high", "parent_low"], "left").join(children, key, "left")
             .join(ends, key, "left")
             .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
             .withColumn("leaves", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"))
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")).checkpoint())
    return _below(nodes, band_size).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        F.col("all_leaves").alias("n_leaves"), F.col("all_saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
