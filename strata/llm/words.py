"""Vectorised word, line and shingle hashing over Arrow text columns.

The helpers run inside Spark tasks.  They work on the UTF-8 bytes of a whole
Arrow batch at once, cut into blocks of bounded size, so no Python object is
made per word.  A word is a run of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return; null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# For tokens of letters and digits: every other ASCII character separates.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextBlock:
    """Consecutive texts of an Arrow column: rows [first, last), their bytes
    and the byte offset at which each text begins."""

    def __init__(self, first: int, last: int, data: np.ndarray, offsets: np.ndarray,
                 fold_case: bool = False):
        self.first, self.last, self.offsets = first, last, offsets
        padded = np.zeros(len(data) + 8, dtype=np.uint8)
        padded[:len(data)] = _LOWER[data] if fold_case else data
        self._padded = padded
        self.data = padded[:len(data)]

    def words(self, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and each text's first word number."""
        return self.runs(~separators[self.data])

    def runs(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``words``, for the maximal runs of chosen bytes."""
        size = len(self.data)
        inside = np.zeros(size + 2, dtype=bool)
        inside[1:-1] = chosen
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        # A word never spans two texts, even where no space lies between them.
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < size)]
        begins[cuts] = inside[cuts + 1]
        ends[cuts - 1] = inside[cuts]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        return starts, stops, np.searchsorted(starts, self.offsets)

    def hash_spans(self, starts: np.ndarray, stops: np.ndarray, seed: int = 0) -> np.ndarray:
        """64-bit hashes of the byte ranges [start, stop)."""
        sizes = (stops - starts).astype(np.int64)
        loads = np.ndarray(shape=(len(self._padded) - 7,), dtype="<u8", buffer=self._padded,
                           strides=(1,))
        out = mix(sizes.astype(np.uint64) + np.uint64((seed * 2 + 1) * _BASE % (1 << 64)))
        if not len(starts):
            return out
        live, at, left = slice(None), starts, sizes
        while len(at):
            part = loads[at] & _MASKS[np.minimum(left, 8)]
            value = (out[live] ^ part) * np.uint64(0xFF51AFD7ED558CCD)
            out[live] = value ^ (value >> np.uint64(32))
            more = np.flatnonzero(left > 8)
            live = more if isinstance(live, slice) else live[more]
            at, left = at[more] + 8, left[more] - 8
        return mix(out)


def text_blocks(column: pa.Array, fold_case: bool = False,
                block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow string column into blocks of about ``block_bytes`` (a longer
    text is a block of its own).  Every row is in exactly one block."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    if column.null_count:
        column = column.fill_null("")
    rows = len(column)
    if not rows:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(rows, max(last, first + 1))
        low, high = offsets[first], offsets[last]
        yield TextBlock(first, last, data[low:high], offsets[first:last + 1] - low, fold_case)
        first = last


class Rolling:
    """Hashes of word ranges from one prefix sum over the words' hashes."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        powers = np.full(n + 1, _BASE, dtype=np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(hashes * powers[:n], out=self._sums[1:])
        inverse = np.full(n + 1, _BASE_INVERSE, dtype=np.uint64)
        inverse[0] = 1
        self._inverse = np.multiply.accumulate(inverse)

    def ranges(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hashes of the word ranges [start, stop); equal words give equal hashes."""
        sums = (self._sums[stops] - self._sums[starts]) * self._inverse[starts]
        return mix(sums + (stops - starts).astype(np.uint64))


def list_array(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of each element, given the row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
