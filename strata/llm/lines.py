"""Remove lines that many documents share, through an index of all distinct lines.

A line's key is the line without outer white space, A-Z lower-cased.  Spark
counts the documents of every key (a 64-bit hash) and cuts the keys into shards
of bounded size.  Each shard becomes a minimal perfect hash function over its
keys and two compact arrays: a 32-bit fingerprint and the number of documents.
Documents then look their lines up in the arrays; lines are never joined.

A line that a third of all documents hold makes one shard busy.  Such a shard
is copied so often that no copy answers more than ``LOOKUPS`` lookups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import TextBlock, mix, row_of, text_blocks
from strata.session import checkpoint_dir

SHARD_KEYS = 200_000
LOOKUPS = 1_000_000


def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(2 * level + 1)) % np.uint64(size)).astype(np.int64)


def build_index(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimal perfect hash function over distinct keys.

    Level by level, keys that fall alone into a slot of a bit array stay there;
    the others go on to the next level.  A key's number is the rank of its bit.
    Returns the level sizes, the bits and the number of each key.
    """
    sizes, levels, places = [], [], np.zeros(len(keys), dtype=np.int64)
    left, base = np.arange(len(keys)), 0
    while len(left):
        size = max(8, len(left) * 3 // 2)
        slot = _slot(keys[left], len(sizes), size)
        alone = np.bincount(slot, minlength=size) == 1
        settled = alone[slot]
        places[left[settled]] = base + slot[settled]
        sizes.append(size)
        levels.append(alone)
        left, base = left[~settled], base + size
    bits = np.concatenate(levels) if levels else np.zeros(0, dtype=bool)
    return sizes, bits, (np.cumsum(bits) - 1)[places] if len(keys) else places


def probe_index(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The numbers of keys; a key outside the index gets any number, or -1."""
    numbers, rank = np.full(len(keys), -1, dtype=np.int64), np.cumsum(bits) - 1
    left, base = np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        place = base + _slot(keys[left], level, size)
        found = bits[place]
        numbers[left[found]] = rank[place[found]]
        left, base = left[~found], base + size
    return numbers


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


def split_lines(block: TextBlock, folded: TextBlock) -> tuple[np.ndarray, ...]:
    """Line starts and ends, each text's first line number, key hashes and which are blank."""
    data, offsets = block.data, block.offsets
    breaks = np.flatnonzero(data == 10)
    first = np.concatenate(([0], np.searchsorted(breaks, offsets[1:]))) + np.arange(len(offsets))
    starts, ends = np.empty(first[-1], dtype=np.int64), np.empty(first[-1], dtype=np.int64)
    inner = np.ones(first[-1], dtype=bool)
    inner[first[:-1]] = False
    starts[first[:-1]], starts[inner] = offsets[:-1], breaks + 1
    inner = np.ones(first[-1], dtype=bool)
    inner[first[1:] - 1] = False
    ends[first[1:] - 1], ends[inner] = offsets[1:], breaks
    word_starts, word_ends, _ = folded.words()
    low, high = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends) - 1
    blank = low > high
    keys = np.zeros(len(starts), dtype=np.uint64)
    keys[~blank] = folded.hash_spans(word_starts[low[~blank]], word_ends[high[~blank]])
    return starts, ends, first, keys, blank


def _blocks(column: pa.Array) -> Iterator[tuple]:
    for block, folded in zip(text_blocks(column), text_blocks(column, fold_case=True), strict=True):
        yield block, *split_lines(block, folded)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct line keys."""
    for batch in batches:
        ids = np.asarray(batch.column(0))
        for block, _, _, first, keys, blank in _blocks(batch.column(1)):
            text, keys = row_of(first)[~blank], keys[~blank]
            order = np.lexsort((keys, text))
            text, keys = text[order], keys[order]
            new = np.ones(len(keys), dtype=bool)
            new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(ids[block.first + text[new]]),
                                              pa.array(keys[new].view(np.int64))], ["row_id", "key"])


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One index per shard, from rows (shard, copies, key, docs) in order of the shard."""
    def index(shard: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        keys = rows["key"].to_numpy().view(np.uint64)
        sizes, bits, numbers = build_index(keys)
        prints, docs = np.empty(len(keys), np.uint32), np.empty(len(keys), np.uint32)
        prints[numbers] = _fingerprints(keys)
        docs[numbers] = np.minimum(rows["docs"].to_numpy(), 2**32 - 1)
        return pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int64()), pa.array([sizes], pa.list_(pa.int32())),
             pa.array([np.packbits(bits).tobytes()]), pa.array([prints.tobytes()]),
             pa.array([docs.tobytes()])], ["shard", "sizes", "bits", "prints", "docs"])

    shard, parts = None, []
    for batch in batches:
        shards = np.asarray(batch.column(0))
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(shards)) + 1, [len(shards)]))
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if high > low:
                if shards[low] != shard and parts:
                    yield index(shard, parts)
                    parts = []
                shard = int(shards[low])
                parts.append(batch.slice(low, high - low))
    if parts:
        yield index(shard, parts)


def _probe_rows(min_docs: int):
    """Look keys up in the index row that comes before them; keep those of frequent lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, bits, prints, docs = [], np.zeros(0, bool), np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        for batch in batches:
            is_index = np.asarray(batch.column(0).is_valid())
            cuts = np.unique(np.concatenate(([0], np.flatnonzero(is_index), np.flatnonzero(is_index) + 1,
                                             [len(is_index)])))
            for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                if is_index[low]:
                    sizes = batch.column(0)[low].as_py()
                    bits = np.unpackbits(np.frombuffer(batch.column(1)[low].as_py(), np.uint8),
                                         count=sum(sizes)).astype(bool)
                    prints = np.frombuffer(batch.column(2)[low].as_py(), np.uint32)
                    docs = np.frombuffer(batch.column(3)[low].as_py(), np.uint32)
                    continue
                keys = np.asarray(batch.column(5).slice(low, high - low)).view(np.uint64)
                numbers = probe_index(keys, sizes, bits)
                known = (numbers >= 0) & (prints[numbers] == _fingerprints(keys))
                frequent = np.flatnonzero(known & (docs[numbers] >= min_docs))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(4).slice(low, high - low).take(pa.array(frequent)),
                     pa.array(keys[frequent].view(np.int64))], ["row_id", "key"])
    return run


def _kept_rows(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, starts, ends, first, keys, blank in _blocks(batch.column(1)):
                lists = batch.column(2).slice(block.first, block.last - block.first)
                data, texts, digests, dropped = block.data.tobytes(), [], [], []
                for row, (low, high) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                    kept, gone = data[block.offsets[row]:block.offsets[row + 1]], 0
                    if lists[row].is_valid:
                        frequent = np.asarray(lists[row].values).view(np.uint64)
                        stays = np.flatnonzero(~np.isin(keys[low:high], frequent) | blank[low:high]) + low
                        kept = b"\n".join([data[a:b] for a, b in zip(starts[stays].tolist(),
                                                                    ends[stays].tolist(), strict=True)])
                        gone = high - low - len(stays)
                    dropped.append(gone)
                    digests.append(hashlib.sha256(kept).hexdigest())
                    texts.append(kept.decode() if with_text else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.last - block.first),
                     pa.array(np.diff(first), pa.int64()), pa.array(dropped, pa.int64()),
                     pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                    ["row_id", "n_lines", "n_dropped", "kept_sha256", "kept_text"])
    return run


def remove_frequent_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          min_docs: int = 10, with_text: bool = True) -> DataFrame:
    """Drop all lines whose key stands in at least ``min_docs`` documents.

    Lines end at line feeds; blank lines always stay.  Returns one row per
    document: the id, ``n_lines``, ``n_dropped``, ``kept_sha256`` and
    (``with_text``) ``kept_text``, the remaining lines joined by line feeds.
    A null or empty text is one blank line.  Ids must be unique and not null;
    other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("text"))
    key_type = texts.schema["row_id"].dataType.simpleString()
    lines = texts.mapInArrow(_key_rows, f"row_id {key_type}, key bigint")
    counted = lines.groupBy("key").agg(F.count("*").alias("docs")).checkpoint()
    shards = max(1, -(-counted.count() // SHARD_KEYS))
    shard = F.pmod(F.xxhash64("key"), F.lit(shards))
    counted = counted.withColumn("shard", shard)
    index = (counted.select("shard", "key", "docs").repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(_index_rows, "shard long, sizes array<int>, bits binary, prints binary, docs binary"))
    # At most one row per LOOKUPS lines of the corpus, of 16 bytes each.
    busy = (counted.groupBy("shard").agg(F.ceil(F.sum("docs") / LOOKUPS).alias("copies"))
            .filter("copies > 1"))
    index = index.join(F.broadcast(busy), "shard", "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)).cast("int") - 1)))
    lookups = lines.withColumn("shard", shard).join(F.broadcast(busy), "shard", "left").withColumn(
        "copy", F.pmod(F.xxhash64("row_id"), F.coalesce("copies", F.lit(1))).cast("int"))
    frequent = (index.drop("copies").unionByName(lookups.drop("copies"), allowMissingColumns=True)
                .repartition("shard", "copy")
                .sortWithinPartitions("shard", "copy", F.col("sizes").isNull())
                .select("sizes", "bits", "prints", "docs", "row_id", "key")
                .mapInArrow(_probe_rows(min_docs), f"row_id {key_type}, key bigint"))
    dropped = frequent.groupBy("row_id").agg(F.collect_list("key").alias("dropped"))
    kept = texts.join(dropped, "row_id", "left").mapInArrow(
        _kept_rows(with_text),
        f"row_id {key_type}, n_lines long, n_dropped long, kept_sha256 string, kept_text string")
    kept = kept.withColumnRenamed("row_id", id_column)
    return kept if with_text else kept.drop("kept_text")


def frequent_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_frequent_lines(docs, with_text=False)
