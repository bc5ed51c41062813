"""Group the spelling variants of a vocabulary by finite-state composition.

A minimal acceptor of the vocabulary, a transducer that makes exactly one edit
(inserts, deletes or replaces one character) and the acceptor again are composed:
the accepted pairs are the words one edit apart.  The states of the first acceptor
are shared by all words that end alike, so what follows them is composed once.

The whole vocabulary need not fit one task.  Two words one edit apart share their
first half or their last half, so the vocabulary is split by halves, and groups that
are still large are split again by the halves of what is left.  Each group has its
own initial state, behind the characters its words share.  A pair that meets in
both kinds of groups is taken from the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import TextBlock, text_blocks
from strata.session import checkpoint_dir

MIN_CHARS = 6
MIN_COUNT = 5
TIMES = 5
GROUP = 5_000
LONGEST = 64
_LETTER = np.zeros(256, dtype=bool)
# Lower-case letters, and the first byte of U+00C0 to U+00FF in UTF-8.
_LETTER[97:123] = _LETTER[0xC3] = True


def _letters(block: TextBlock) -> np.ndarray:
    inside = _LETTER[block.data]
    inside[1:] |= (block.data[:-1] == 0xC3) & (block.data[1:] >= 0x80)
    return inside


def _count_rows(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0), fold_case=True):
                inside = _letters(block)
                starts, stops, _ = block.runs(inside)
                # The runs' bytes, one after the other, are an Arrow string column.
                ends = np.concatenate(([0], np.cumsum(stops - starts)))
                words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int32)),
                                                    pa.py_buffer(block.data[inside]))
                _, first, counts = np.unique(block.hash_spans(starts, stops), return_index=True, return_counts=True)
                found = pa.RecordBatch.from_arrays([words.take(pa.array(first)), pa.array(counts, pa.int64())],
                                                   ["word", "n"])
                leads = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
                yield found.filter(pa.array((leads[stops] - leads[starts])[first] >= min_chars))
    return run


def count_words(docs: DataFrame, text_column: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """The words (word, n) of all texts with at least ``min_chars`` characters.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF; A-Z are lower-cased.
    Null texts have none.
    """
    return docs.select(F.col(text_column).alias("text")).mapInArrow(
        _count_rows(min_chars), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_pairs(words: Iterable[str]) -> list[tuple[str, str]]:
    """All pairs of distinct words that one edit turns into each other, each once."""
    words = sorted(set(words))
    numbers: dict[tuple, int] = {}
    states: list[tuple[bool, dict[str, int]]] = []

    def state(low: int, high: int, depth: int) -> int:
        """The minimal acceptor's state behind the first ``depth`` characters of words [low, high)."""
        final, arcs = len(words[low]) == depth, {}
        low += final
        while low < high:
            letter, end = words[low][depth], low + 1
            while end < high and words[end][depth] == letter:
                end += 1
            arcs[letter], low = state(low, end, depth + 1), end
        key = (final, *arcs.items())
        if key not in numbers:
            numbers[key] = len(states)
            states.append((final, arcs))
        return numbers[key]

    both: dict[tuple[int, int], list[str]] = {}

    def common(a: int, b: int) -> list[str]:
        """The endings that both states accept: after the edit, both words go on alike."""
        key = (a, b) if a < b else (b, a)
        if key not in both:
            (final_a, arcs_a), (final_b, arcs_b) = states[a], states[b]
            both[key] = [""] * (final_a and final_b) + [
                letter + end for letter in arcs_a.keys() & arcs_b.keys()
                for end in common(arcs_a[letter], arcs_b[letter])]
        return both[key]

    edited: dict[int, list[tuple[str, str]]] = {}

    def pairs(at: int) -> list[tuple[str, str]]:
        """The endings behind a state that are one edit apart."""
        if at not in edited:
            found, arcs = [], list(states[at][1].items())
            for place, (letter, to) in enumerate(arcs):
                found += [(letter + end, other + end) for other, also in arcs[:place] for end in common(to, also)]
                # Of a run of equal letters, the last is the one that is missing.
                found += [(letter + end, end) for end in common(to, at) if end[:1] != letter]
                found += [(letter + a, letter + b) for a, b in pairs(to)]
            edited[at] = found
        return edited[at]

    return pairs(state(0, len(words), 0)) if len(words) > 1 else []


def _near_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a group: how many near words it meets there, and the most frequent one."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    out: list[tuple[str, int, int, str]] = []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [()] * 4
        out.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)],
            ["word", "n_near", "near_n", "near"])

    for _, same_hash in groupby(rows, key=lambda row: row[0]):
        groups: dict[tuple, dict[str, int]] = {}
        for _, word, n, size, head, tail, before in same_hash:
            shared = (size, before, word[:head], word[len(word) - tail:])
            groups.setdefault(shared, {})[word] = n
        for (size, before, head, tail), counts in groups.items():
            if len(counts) < 2:
                continue
            best: dict[str, tuple[int, int, str]] = {}
            for a, b in one_edit_pairs(word[len(head):len(word) - len(tail)] for word in counts):
                a, b = head + a + tail, head + b + tail
                if min(len(a), len(b)) != size or (before and a[:before] == b[:before]):
                    continue  # This pair belongs to another group.
                for word, near in ((a, b), (b, a)):
                    met, rank, name = best.get(word, (0, 0, ""))
                    best[word] = (met + 1, *min((rank, name), (-counts[near], near)))
            out += [(word, met, -rank, name) for word, (met, rank, name) in best.items()]
            if len(out) >= 10_000:
                yield flush()
    yield flush()


def _halves(rows: DataFrame) -> DataFrame:
    """Split groups by the first and by the last half of the characters not yet shared."""
    half = F.expr("head + (size - head - tail) div 2").cast("int")
    first = F.struct(half.alias("head"), F.col("tail"), F.col("before"))
    last = F.struct(F.col("head"), (F.col("size") - half).alias("tail"), half.alias("before"))
    rows = rows.withColumn("part", F.explode(F.array(first, last))).select("word", "n", "size", "part.*")
    shared = F.expr("substr(word, 1, head)"), F.expr("substr(word, char_length(word) - tail + 1)")
    return rows.withColumn("key", F.xxhash64("size", "head", "tail", "before", *shared))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: ``n_near``, and the most frequent near word and its count."""
    rows = _halves(words.select("word", "n", F.expr(
        "explode(array(char_length(word), char_length(word) - 1))").alias("size"),
        *[F.lit(0).alias(c) for c in ("head", "tail", "before")])).checkpoint()
    ready = []
    while True:
        large = rows.groupBy("key").agg(F.count("*").alias("words"), F.max(F.expr("size - head - tail")).alias("open")
                                        ).filter(f"words > 1 and (words > {GROUP} and open > 1 or open > {LONGEST})"
                                                 ).select("key").checkpoint()
        if large.isEmpty():
            ready.append(rows)
            break
        ready.append(rows.join(large, "key", "left_anti"))
        rows = _halves(rows.join(large, "key", "left_semi")).checkpoint()
    groups = ready[0]
    for more in ready[1:]:
        groups = groups.unionByName(more)
    found = (groups.select("key", "word", "n", "size", "head", "tail", "before").repartition("key")
             .sortWithinPartitions("key").mapInArrow(_near_rows, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      times: int = TIMES) -> DataFrame:
    """Each word's usual form, from a vocabulary (word, n).

    Words of at least ``min_chars`` characters and ``min_count`` occurrences take part.
    Two are near if one inserted, deleted or replaced character sets them apart.  A
    word's ``form`` is its most frequent near word (of equals, the first in code-point
    order) if that one is at least ``times`` as frequent, else null; ``root`` is where
    following the forms ends.  ``n_near`` counts the near words and ``form_n`` is the
    form's count.  ``times`` must be 2 or more.  Repeated rows of a word are added up;
    null words are left out.
    """
    checkpoint_dir(words.sparkSession)
    words = (words.filter("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
             .filter((F.char_length("word") >= min_chars) & (F.col("n") >= min_count)).checkpoint())
    usual = F.col("near_n") >= times * F.col("n")
    forms = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near")).alias("form"),
        F.when(usual, F.col("near_n")).alias("form_n")).checkpoint()
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by ``times`` with every step, which bounds the steps; each join doubles them.
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.floor(math.log(most) / math.log(times)) + 1)
    for _ in range(math.ceil(math.log2(steps))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
