"""Judge texts by how well they compress.

Natural language compresses within a narrow band: repetitive text (spam, stuck
generators, filled tables) comes out far smaller, encoded or random data hardly
shrinks.  The band depends on the length, since a short text gives the compressor
little to refer back to.  A text is kept if its zstandard ratio lies in the band of
its length and if no more than ``ODD_PERCENT`` of it lies in fixed chunks that fall
outside theirs, which catches a repetitive or encoded part of a long text.

Counts of words, symbols, repeated lines and repeated word windows come with the
verdict; texts with hardly any words, or made of repeated ones, fail before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.lines import split_lines
from strata.llm.words import Rolling, TextBlock, mix, row_of, text_blocks

# From this many bytes on: the least and the greatest ratio of compressed to raw size.
BANDS = [(0, 0.0, 99.0), (256, 0.35, 0.95), (1024, 0.30, 0.75), (4096, 0.25, 0.70), (16384, 0.20, 0.65),
         (65536, 0.15, 0.60)]
CHUNK = 4096
ODD_PERCENT = 25
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def in_band(size: int, ratio: float) -> bool:
    """Whether a text of ``size`` bytes compresses as text of that length does."""
    _, low, high = next(band for band in reversed(BANDS) if size >= band[0])
    return low <= ratio <= high


def compression(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float | None, float, bool]:
    """The ratio of a whole text, the share of it in chunks outside their band, and the verdict."""
    if not data:
        return None, 0.0, True
    ratio, odd = len(compressor.compress(data)) / len(data), 0
    view = memoryview(data)
    for start in range(0, len(data), CHUNK) if len(data) > CHUNK else ():
        chunk = view[start:start + CHUNK]
        if not in_band(len(chunk), len(compressor.compress(chunk)) / len(chunk)):
            odd += len(chunk)
    return ratio, odd / len(data), in_band(len(data), ratio) and 100 * odd <= ODD_PERCENT * len(data)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _between(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` in each text."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def text_counts(block: TextBlock) -> tuple[np.ndarray, ...]:
    """Per text: words, code points in words, symbols, repeated lines, words in repeated windows."""
    starts, stops, offsets = block.words()
    text = row_of(offsets)
    at = np.arange(len(starts))
    at = at[at + WINDOW <= offsets[1:][text]]
    rolling = Rolling(block.hash_spans(starts, stops))
    # The text's number goes into the key, so that only repeats inside a text meet.
    twice = at[_repeated(rolling.ranges(at, at + WINDOW) ^ mix(text[at].astype(np.uint64)))]
    edges = np.zeros(len(starts) + 1, dtype=np.int64)
    edges[twice] += 1
    edges[twice + WINDOW] -= 1
    covered = np.cumsum(edges)[:-1] > 0

    leads = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80, dtype=np.int64)))
    chars = leads[stops] - leads[starts]

    low, high, first, _, blank = split_lines(block, block)
    line_text = row_of(first)[~blank]
    lines = block.hash_spans(low[~blank], high[~blank]) ^ mix(line_text.astype(np.uint64))
    _, earliest = np.unique(lines, return_index=True)
    repeats = np.ones(len(lines), dtype=np.int64)
    repeats[earliest] = 0
    return (np.diff(offsets), _between(chars, offsets), _between(_SYMBOL[block.data], block.offsets),
            np.bincount(line_text, weights=repeats, minlength=len(offsets) - 1).astype(np.int64),
            _between(covered, offsets))


def _quality_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor()
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            words, chars, symbols, lines, repeats = text_counts(block)
            cuts = block.offsets.tolist()
            found = [compression(block.data[a:b].tobytes(), compressor)
                     for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
            kept = ~failed & np.array([verdict for _, _, verdict in found], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(words)),
                 *(pa.array(c, pa.int64()) for c in (words, chars, symbols, lines, repeats)),
                 pa.array(failed), pa.array(kept), pa.array([ratio for ratio, _, _ in found], pa.float64()),
                 pa.array([odd for _, odd, _ in found], pa.float64())],
                ["row_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                 "kept", "ratio", "odd_share"])


def judge_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's counts and whether to keep it.

    Returns the id, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in five-word windows found twice or more in the text),
    ``base_failed`` (under ten words, or over a fifth of them repeated), ``kept``, the
    compression ``ratio`` of the whole text and ``odd_share``, the share of it in
    chunks outside their band.

    Every row is judged alone, so repeated ids or rows are no trouble.  Null and empty
    texts have no words and no ratio and fail.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("text"))
    kind = rows.schema["row_id"].dataType.simpleString()
    return rows.mapInArrow(
        _quality_rows, f"row_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, ratio double, odd_share double",
    ).withColumnRenamed("row_id", id_column)


def documents_judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
