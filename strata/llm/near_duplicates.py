"""Group near-duplicate documents with an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least ``percent`` / 100.  In any global order of the shingles,
such sets share one among their first few members (their prefixes), so only
documents that share a prefix shingle can link.  Here there are several orders:
all put shingles that many documents hold last (by a sketch of fixed size) and
order the others by a different hash.  The first order brings up candidates.  In
it, the smaller of two similar sets even has a shared shingle among its leading
members, about half of its prefix, and the shared prefix bounds the overlap.
Candidates must then share a prefix shingle in every other order before their
whole sets are compared.

Equal sets are collapsed first.  The others are compared with one document per
shared shingle; after that, only documents that are still in different groups
are compared among each other.  So large groups of copies need no list of all
their pairs, and no link between different groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.stored import stored
from strata.llm.words import Rolling, mix, row_of, text_blocks
from strata.session import checkpoint_dir

SHINGLE = 5
PERCENT = 75
ORDERS = 3
SKETCH_BITS = 21
# Narrow slices, so that a batch of them stays small however many tasks counted.
SLICES = 2048
# Shingles of this level or above are known to be shared; their rows are spread over PARTS groups.
HEAVY = 8
PARTS = 127
# Ids of documents to compare, as a bitmap over their last bits: 2 MB whatever the corpus.
ID_BITS = 24
# Shingling takes about twenty times the size of its texts.
BLOCK_BYTES = 1 << 20


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of texts: (first row, hashes by text, text offsets)."""
    for block in text_blocks(column, fold_case=True, block_bytes=BLOCK_BYTES):
        starts, stops, offsets = block.words()
        rolling = Rolling(block.hash_spans(starts, stops))
        sizes = np.diff(offsets)
        at = np.arange(len(starts))
        end = np.minimum(at + SHINGLE, offsets[1:][row_of(offsets)])
        whole = np.repeat(np.minimum(sizes, SHINGLE), sizes)
        at, end = at[end - at == whole], end[end - at == whole]
        hashes, text = rolling.ranges(at, end), np.searchsorted(offsets, at, side="right") - 1
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        hashes, text = hashes[new], text[new]
        yield block.first, hashes, np.searchsorted(text, np.arange(len(offsets)))


def prefix_size(size: np.ndarray, percent: int) -> np.ndarray:
    """How many members of a set must be looked at to meet every similar set."""
    return size - (size * percent + 99) // 100 + 1


def leading_size(size: np.ndarray, percent: int) -> np.ndarray:
    """How many members of a set must be looked at to meet every similar set that is not smaller."""
    return size - (2 * size * percent + 99 + percent) // (100 + percent) + 1


def in_order(hashes: np.ndarray, levels: np.ndarray, order: int) -> np.ndarray:
    """Sort keys of shingles in one of the global orders: frequent ones come last."""
    level = levels[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)].astype(np.uint64)
    return (level << np.uint64(60)) | (mix(hashes + np.uint64(order)) >> np.uint64(4))


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's number of shingles and a fingerprint of the whole set; at the end, in
    slices, how many shingles of all texts fall into each cell of the sketch."""
    counts = np.zeros(1 << SKETCH_BITS, dtype=np.uint32)
    names, kinds = ["row_id", "size", "print", "part", "counts"], [pa.int64()] * 3 + [pa.int32(), pa.binary()]
    for batch in batches:
        for first, hashes, offsets in shingle_sets(batch.column(1)):
            np.add.at(counts, (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
            sums = np.concatenate(([0], np.cumsum(mix(hashes), dtype=np.uint64))).astype(np.uint64)
            rows = len(offsets) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, rows), pa.array(np.diff(offsets), pa.int64()),
                 pa.array((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)),
                 *[pa.nulls(rows, kind) for kind in kinds[3:]]], names)
    if counts.any():
        yield pa.RecordBatch.from_arrays(
            [*[pa.nulls(SLICES, kind) for kind in kinds[:3]], pa.array(range(SLICES), kinds[3]),
             pa.array([part.astype(np.min_scalar_type(part.max())).tobytes() for part in np.split(counts, SLICES)])],
            names)


def _sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            # A slice has the narrowest integers that hold its counts.
            width = len(counts.as_buffer()) * SLICES >> SKETCH_BITS
            sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), f"u{width}").astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                      pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                     ["part", "counts"])


def frequency_levels(sketches: DataFrame) -> np.ndarray:
    """How far each cell of the shingle sketch lies above the others, in powers of two of
    what chance explains.  The cells below the others have levels of their own.

    The sketch has 2^21 cells whatever the size of the corpus.  A set's prefix is a quarter
    of it and mostly fits into the lowest cells, where a passage that stands in a few dozen
    documents hardly ever is.  Chance grows with the root of the corpus only, so such
    passages are told from rare ones in a large corpus, too.
    """
    rows = sketches.select("part", "counts").repartition("part").mapInArrow(
        _sum_rows, "part int, counts binary").collect()
    counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows, key=lambda r: r.part)]
                            or [np.zeros(1 << SKETCH_BITS, np.int64)])
    usual = np.median(counts)
    above = (counts - usual) / (np.sqrt(usual) + 1)
    return np.digitize(above, [-0.5, 0, *2.0 ** np.arange(13)]).astype(np.uint8)


def _prefix_rows(levels, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for first, hashes, offsets in shingle_sets(batch.column(1)):
                text = row_of(offsets)
                order = np.lexsort((in_order(hashes, levels.value, 0), text))
                place = np.arange(len(hashes)) - offsets[text]
                size = np.diff(offsets)
                chosen = place < prefix_size(size, percent)[text]
                text, picked = text[chosen], hashes[order][chosen]
                level = levels.value[(picked >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                part = mix(ids[first + text].astype(np.uint64)) % np.uint64(PARTS) + np.uint64(1)
                # 48 bits: a collision only brings up a needless candidate.
                token = picked >> np.uint64(16) | np.where(level >= HEAVY, part, np.uint64(0)) << np.uint64(48)
                leads = place[chosen] < leading_size(size, percent)[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(token.astype(np.int64)), pa.array(ids[first + text]),
                     pa.array(size[text] << 32 | (place[chosen] + 1) << 1 | leads)], ["token", "row_id", "about"])
    return run


def _pack(hashes: np.ndarray) -> bytes:
    """The upper 40 bits of each hash: two texts of a thousand words share a false one
    in one of a million pairs."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _unpack(members: pa.Scalar) -> np.ndarray:
    part = np.frombuffer(members.as_buffer(), np.uint8).reshape(-1, 5)
    whole = np.zeros((len(part), 8), dtype=np.uint8)
    whole[:, 3:] = part
    return whole.reshape(-1).view("<u8")


def _member_rows(wanted, sampled: bool):
    """The shingle sets of the documents in a bitmap of ids, or the quarter of them with the
    least hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = np.asarray(batch.column(0)) & ((1 << ID_BITS) - 1)
            batch = batch.filter(pa.array((wanted.value[low >> 6] >> (low & 63)) & 1 == 1))
            for first, hashes, offsets in shingle_sets(batch.column(1)):
                # A set's hashes are in order.
                ends = [a + np.searchsorted(hashes[a:b], np.uint64(1 << 62)) if sampled else b
                        for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                packed = [_pack(hashes[a:b]) for a, b in zip(offsets[:-1], ends, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(packed)), pa.array(packed)],
                                                 ["row_id", "members"])
    return run


def _id_bitmap(ids: DataFrame) -> np.ndarray:
    """Which values the last ``ID_BITS`` bits of the ids take, as 64-bit words."""
    low = F.expr(f"row_id & {(1 << ID_BITS) - 1}")
    words = ids.select(F.shiftright(low, 6).alias("word"), F.expr("shiftleft(1L, cast(row_id & 63 as int))").alias("bit")
                       ).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (ID_BITS - 6), dtype=np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _linked_rows(levels, percent: int, sampled: bool):
    """Of candidate pairs with their sets, those that are similar, or may be by a sample of them."""
    def meet(a: np.ndarray, b: np.ndarray, order: int) -> bool:
        heads = []
        for members in (a, b):
            keys, size = in_order(members, levels.value, order), int(prefix_size(len(members), percent))
            heads.append(np.partition(keys, size - 1)[:size])
        return bool(np.isin(*heads).any())

    def similar(size_a: int, size_b: int, a: np.ndarray, b: np.ndarray) -> bool:
        if not sampled and not all(meet(a, b, order) for order in range(1, ORDERS)):
            return False
        # What is not in the samples may be common as a whole.
        common = len(np.intersect1d(a, b, assume_unique=True)) + min(size_a - len(a), size_b - len(b))
        return 100 * common >= percent * (size_a + size_b - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (batch.column(i).to_pylist() for i in (2, 3))
            keep = [similar(x, y, _unpack(a), _unpack(b))
                    for x, y, a, b in zip(*sizes, batch.column(4), batch.column(5), strict=True)]
            yield batch.select([0, 1, 2, 3]).filter(pa.array(keep, pa.bool_()))
    return run


def _candidates(left: DataFrame, right: DataFrame, percent: int, condition: str = "true") -> DataFrame:
    """Pairs (a, b), a < b, that share a shingle which leads the smaller set, and
    whose shared prefix leaves room for enough common shingles."""
    names = ("row_id", "size", "place")
    sides = [table.select("token", *[F.col(c).alias(f"{c}_{name}") for c in table.columns if c != "token"])
             for table, name in ((left, "l"), (right, "r"))]
    pairs = sides[0].join(sides[1], "token").filter(
        f"row_id_l != row_id_r and (leads_l or size_l > size_r) and (leads_r or size_r > size_l) and ({condition})")
    ahead = F.col("row_id_l") < F.col("row_id_r")
    pairs = pairs.select(*[F.when(ahead, F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}")).alias(f"{c}_{name}")
                           for name, x, y in (("a", "l", "r"), ("b", "r", "l")) for c in names])
    shared = pairs.groupBy(F.col("row_id_a").alias("a"), F.col("row_id_b").alias("b"), "size_a", "size_b").agg(
        F.count("*").alias("common"), F.max("place_a").alias("end_a"), F.max("place_b").alias("end_b"))
    most = F.col("common") + F.least(F.col("size_a") - F.col("end_a"), F.col("size_b") - F.col("end_b"))
    return shared.filter(100 * most >= percent * (F.col("size_a") + F.col("size_b") - most)).select(
        "a", "b", "size_a", "size_b")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          percent: int = PERCENT) -> DataFrame:
    """Each document's shingle count and near-duplicate group.

    Returns the id, ``n_shingles`` and ``component_id``, the smallest id that the
    document reaches by links, itself included.  Texts are lower-cased (A-Z); with
    fewer than five words the whole text is one shingle; null and blank texts have
    none and link with nothing.  Ids must be unique integers; rows without one link
    with nothing and have no group.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    every = docs.select(F.col(id_column).cast("long").alias("row_id"), F.col(text_column).alias("text"))
    texts, unnamed = every.filter("row_id is not null"), every.filter("row_id is null")
    facts = stored(texts.mapInArrow(_set_rows, "row_id long, size long, print long, part int, counts binary"))
    sets = facts.filter("row_id is not null").select("row_id", "size", "print")
    equal = sets.filter("size > 0").groupBy("size", "print").agg(F.min("row_id").alias("first"))
    sets = sets.join(equal, ["size", "print"], "left").select(
        "row_id", "size", F.coalesce("first", "row_id").alias("first")).checkpoint()

    levels = spark.sparkContext.broadcast(frequency_levels(facts.filter("part is not null")))
    # One exchange of the prefixes finds most shingles in a single document, and these go.
    holders = F.count("*").over(Window.partitionBy("token"))
    prefixes = texts.mapInArrow(_prefix_rows(levels, percent), "token long, row_id long, about long")
    prefixes = stored(prefixes.withColumn("holders", holders).filter("holders > 1 or token >= 1L << 48").select(
        F.expr("token & ((1L << 48) - 1)").alias("token"), "row_id", F.expr("cast(about >> 32 as int)").alias("size"),
        F.expr("cast((about & 4294967295) >> 1 as int)").alias("place"), F.expr("about & 1 = 1").alias("leads")))
    shared = stored(prefixes.groupBy("token").agg(F.min("row_id").alias("hub"), F.max("row_id").alias("last"),
                                                  F.max("leads").alias("led"))
                    .filter("hub < last and led").select("token", "hub"))
    copies = sets.filter("row_id > first").select("row_id")
    rows = stored(prefixes.join(shared, "token").join(copies, "row_id", "left_anti"))

    def linked(pairs: DataFrame, sampled: bool = False) -> DataFrame:
        pairs = stored(pairs)
        sides = pairs.select(F.explode(F.array("a", "b")).alias("row_id"), "*")
        wanted = spark.sparkContext.broadcast(_id_bitmap(sides))
        members = texts.mapInArrow(_member_rows(wanted, sampled), "row_id long, members binary").join(sides, "row_id")
        both = members.groupBy(*pairs.columns).agg(*[
            F.max(F.when(F.col("row_id") == F.col(c), F.col("members"))).alias(f"set_{c}") for c in ("a", "b")])
        found = both.mapInArrow(_linked_rows(levels, percent, sampled), pairs.schema).checkpoint()
        wanted.unpersist()
        return found

    links = linked(_candidates(rows.filter("row_id = hub").drop("hub"), rows.drop("hub"), percent))
    groups = connected_components(links)
    # What is left: documents that share a shingle but are in different groups.  One
    # of each such pair is outside the shingle's first group.
    grouped = rows.drop("hub").join(groups, rows["row_id"] == groups["node"], "left").withColumn(
        "component", F.coalesce("component", "row_id")).drop("node")
    mixed = grouped.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")
                                         ).filter("low < high").select("token", "low")
    grouped = stored(grouped.join(stored(mixed), "token").withColumn("outside", F.expr("component > low")).drop("low"))
    # Documents that have only a passage in common are many, and a sample tells them apart.
    more = linked(linked(_candidates(grouped.filter("outside"), grouped, percent,
                              "component_l != component_r and (row_id_l < row_id_r or not outside_r)"), sampled=True))
    groups = connected_components(links.unionByName(more))
    found = sets.join(groups, sets["first"] == groups["node"], "left").select(
        "row_id", "size", F.coalesce("component", "first").alias("component_id"))
    alone = unnamed.mapInArrow(_set_rows, "row_id long, size long, print long, part int, counts binary").filter(
        "part is null").select(
        "row_id", "size", F.col("row_id").alias("component_id"))
    return found.unionByName(alone).withColumnsRenamed({"row_id": id_column, "size": "n_shingles"})


def documents_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
