"""Remove passages that occur more than once in a corpus, by recompression.

Equal word sequences are found by naming runs and neighbouring pairs of words
over and over: each round replaces ``x x x y y`` or ``x y`` by one symbol whose
name is a hash of what it replaces.  Which neighbours join depends on their
names alone, so every copy of a passage is parsed into the same interior
symbols, wherever it stands; only the symbols at its edges may differ.  A
symbol is kept with the range of words its parse depends on.

A window of ``window`` words picks one of the high-level symbols whose range it
contains (the one with the least hash).  Two equal windows pick equal symbols,
so a window whose symbol occurs once in the corpus cannot be repeated.  Only
windows behind shared symbols are then compared word by word (as 64-bit
hashes); a word is removed if a repeated window covers it.

Names are functions of the text, not entries of a dictionary: they are the same
in all tasks without being exchanged.  Spark counts them across the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import Rolling, list_array, mix, row_of, text_blocks
from strata.session import checkpoint_dir

WINDOW = 35


def name_symbols(hashes: np.ndarray, offsets: np.ndarray, rounds: int) -> tuple[np.ndarray, ...]:
    """Parse the texts' words into symbols: (word start, context start, context end).

    The parse of a symbol depends on the words [context start, context end).  At
    the edge of a text the range reaches one word beyond it, so that no window
    inside the text contains it.
    """
    words = len(hashes)
    names, starts = hashes, np.arange(words)
    low, high = starts, starts + 1
    text = row_of(offsets)
    edge_low, edge_high = offsets[:-1][text] - 1, offsets[1:][text] + 1
    for round_no in range(rounds):
        if len(names) < 2:
            break
        right_class = ((names >> np.uint64(round_no + 7)) & np.uint64(1)).astype(bool)
        same_text = text[starts[1:]] == text[starts[:-1]]
        joined = (names[1:] == names[:-1]) | (~right_class[:-1] & right_class[1:])
        first = np.flatnonzero(np.concatenate(([True], ~(joined & same_text))))
        last = np.append(first[1:], len(names)) - 1
        rights = np.concatenate(([0], np.cumsum(right_class)))
        second_count = (rights[last + 1] - rights[first]).astype(np.uint64)
        size = (last - first + 1).astype(np.uint64)
        named = mix(mix(names[first]) + names[last] * np.uint64(0xD6E8FEB86659FD93)
                    + size * np.uint64(0xA0761D6478BD642F) + second_count)
        before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(names) - 1)
        begin, end = starts[first], starts[last]
        at_start = (first == 0) | (text[starts[before]] != text[begin])
        at_end = (last == len(names) - 1) | (text[starts[after]] != text[end])
        low, high = (np.where(at_start, edge_low[begin], low[before]),
                     np.where(at_end, edge_high[end], high[after]))
        names = np.where(size > 1, named, names[first])
        starts = begin
    return starts, low, high


def window_anchors(rolling: Rolling, hashes: np.ndarray, offsets: np.ndarray, window: int,
                   rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window: its first word, its anchor's word position, its anchor's key.

    The anchor is the contained symbol of least key.  A window inside a long run
    of one symbol contains none; its own words are then its anchor.
    """
    first_words = np.arange(len(hashes))
    text_end = offsets[1:][row_of(offsets)]
    at = first_words[first_words + window <= text_end]
    starts, low, high = name_symbols(hashes, offsets, rounds)
    useful = (high - low <= window) & (low >= 0) & (high <= len(hashes))
    starts, low, high = starts[useful], low[useful], high[useful]
    keys = rolling.ranges(low, high)
    begin = np.searchsorted(low, at, side="left")
    end = np.searchsorted(high, at + window, side="right")
    count = end - begin
    best = np.full(len(at), -1)
    level = np.arange(len(keys))
    width = 1
    while len(level) and width <= max(count.max(initial=0), 1):
        pick = np.flatnonzero((count >= width) & (count < 2 * width))
        left, right = level[begin[pick]], level[end[pick] - width]
        best[pick] = np.where(keys[left] <= keys[right], left, right)
        if len(level) <= width:
            break
        left, right = level[:-width], level[width:]
        level = np.where(keys[left] <= keys[right], left, right)
        width *= 2
    bare = best < 0
    anchor = np.where(bare, at, starts[best] if len(starts) else at)
    key = np.where(bare, rolling.ranges(at, at + window), keys[best] if len(keys) else np.uint64(0))
    return at, anchor * 2 + bare, key


def _parsed(column: pa.Array) -> Iterator[tuple]:
    for block in text_blocks(column):
        starts, stops, offsets = block.words()
        hashes = block.hash_spans(starts, stops)
        yield block, starts, stops, offsets, hashes, Rolling(hashes)


def _anchor_rows(window: int, rounds: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for block, _, _, offsets, hashes, rolling in _parsed(batch.column(1)):
                _, anchor, key = window_anchors(rolling, hashes, offsets, window, rounds)
                anchor, where = np.unique(anchor, return_index=True)
                row = np.searchsorted(offsets, anchor // 2, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[block.first + row]), pa.array(anchor - 2 * offsets[row], pa.int32()),
                     pa.array(key[where].view(np.int64))], ["row_id", "place", "key"])
    return run


def _members(lists: pa.ListArray, offsets: np.ndarray, scale: int) -> np.ndarray:
    """Per-text positions as one sorted array of block positions times ``scale``."""
    sizes = np.diff(np.asarray(lists.offsets))
    flat = np.asarray(lists.flatten()).astype(np.int64)
    return np.sort(flat + scale * np.repeat(offsets[:-1], sizes))


def _contains(members: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(members):
        return np.zeros(len(values), dtype=bool)
    place = np.minimum(np.searchsorted(members, values), len(members) - 1)
    return members[place] == values


def _lists(column: pa.Array, block) -> pa.ListArray:
    return column.slice(block.first, block.last - block.first).fill_null([])


def _candidate_rows(window: int, rounds: int):
    """Windows whose anchor is shared, one row each, with the hash of their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for block, _, _, offsets, hashes, rolling in _parsed(batch.column(1)):
                at, anchor, _ = window_anchors(rolling, hashes, offsets, window, rounds)
                shared = _members(_lists(batch.column(2), block), offsets, 2)
                at = at[_contains(shared, anchor)]
                row = np.searchsorted(offsets, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[block.first + row]), pa.array(at - offsets[row], pa.int32()),
                     pa.array(rolling.ranges(at, at + window).view(np.int64))],
                    ["row_id", "place", "key"])
    return run


def _kept_rows(window: int, rounds: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, starts, stops, offsets, hashes, rolling in _parsed(batch.column(1)):
                at, anchor, _ = window_anchors(rolling, hashes, offsets, window, rounds)
                shared = _members(_lists(batch.column(2), block), offsets, 2)
                single = _members(_lists(batch.column(3), block), offsets, 1)
                at = at[_contains(shared, anchor)]
                at = at[~_contains(single, at)]
                edges = np.zeros(len(hashes) + 1, dtype=np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                removed = np.cumsum(edges)[:-1] > 0
                texts, digests = [], []
                data = block.data.tobytes()
                for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                    keep = np.flatnonzero(~removed[low:high]) + low
                    kept = b" ".join([data[a:b] for a, b in zip(starts[keep].tolist(),
                                                               stops[keep].tolist(), strict=True)])
                    digests.append(hashlib.sha256(kept).hexdigest())
                    texts.append(kept.decode() if with_text else None)
                gone = np.concatenate(([0], np.cumsum(removed)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.last - block.first),
                     pa.array(np.diff(offsets), pa.int64()),
                     pa.array(gone[offsets[1:]] - gone[offsets[:-1]], pa.int64()),
                     pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                    ["row_id", "n_words", "n_removed", "kept_sha256", "kept_text"])
    return run


def _places(rows: DataFrame, shared: bool) -> DataFrame:
    """Per text, the places whose key occurs more than once, or exactly once."""
    if not shared:
        counted = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("row_id").alias("row_id"),
                                          F.min("place").alias("place")).filter("n = 1")
    else:
        repeated = rows.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
        counted = rows.join(repeated, "key", "left_semi")
    return counted.groupBy("row_id").agg(F.collect_list("place").alias("places"))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """Drop every word covered by a window of ``window`` words that also starts elsewhere.

    Windows are judged on the input, within and across documents, so of a
    repeated passage no copy stays.  Returns one row per document: the id,
    ``n_words``, ``n_removed``, ``kept_sha256`` and (``with_text``) ``kept_text``,
    the remaining words joined by one space.  Ids must be unique; rows without one
    lose no words, and their passages do not count as repeats.
    Null and empty texts have no words; texts shorter than the window lose none.
    Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rounds = max(1, window.bit_length() - 2)
    # With this filter both joins below read the same exchange: texts move once.
    every = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("text"))
    texts = every.filter("row_id is not null")
    key_type = texts.schema["row_id"].dataType.simpleString()
    rows = f"row_id {key_type}, place int, key bigint"
    anchors = texts.mapInArrow(_anchor_rows(window, rounds), rows)
    shared = _places(anchors, shared=True).withColumnRenamed("places", "shared").checkpoint()
    windows = texts.join(shared, "row_id").mapInArrow(_candidate_rows(window, rounds), rows)
    single = _places(windows, shared=False).withColumnRenamed("places", "single")
    marks = shared.join(single, "row_id", "left")
    marked = texts.join(marks, "row_id", "left")
    unnamed = every.filter("row_id is null").select("*", *[F.lit(None).cast("array<int>").alias(c)
                                                           for c in ("shared", "single")])
    kept, others = [rows.mapInArrow(
        _kept_rows(window, rounds, with_text),
        f"row_id {key_type}, n_words long, n_removed long, kept_sha256 string, kept_text string")
        for rows in (marked, unnamed)]
    kept = kept.unionByName(others).withColumnRenamed("row_id", id_column)
    return kept if with_text else kept.drop("kept_text")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs, with_text=False)
