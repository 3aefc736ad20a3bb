"""Texts of an Arrow batch as byte arrays, their words, and rolling hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_POWERS = {}


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, UTF-8 bytes, text offsets) of runs of rows that
    hold about PIECE_BYTES together; null counts as the empty text."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run of bytes other than space and
    0x09-0x0D), and for each text the index of its first word, plus the end."""
    inside = (data != 32) & ((data - np.uint8(9)) > 4)
    change = np.empty(len(data) + 1, bool)
    change[0], change[-1] = len(data) and inside[0], len(data) and inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
    starts, ends = np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside) + 1
    # a word that runs over the border of two texts is two words
    borders = offsets[1:-1]
    borders = np.unique(borders[(borders > 0) & (borders < len(data))])
    cut = borders[inside[borders] & inside[borders - 1]]
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return starts, ends, np.searchsorted(starts, offsets)


def powers(n: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of a fixed odd base and of its inverse, modulo 2**64."""
    known = _POWERS.get(step)
    if known is None or len(known[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        base = pow(_ODD, 2 * step + 1, 1 << 64)
        known = tuple(np.full(size, b, np.uint64) for b in (base, pow(base, -1, 1 << 64)))
        for p in known:
            p[0] = 1
            np.multiply.accumulate(p, out=p)
        if size <= 4 * PIECE_BYTES:
            _POWERS[step] = known
    return known[0][:n], known[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class Rolling:
    """Hashes of any ranges of a sequence of 64-bit values in constant time each.

    A range's hash depends on its values and their order alone, not on where
    it lies. ``seed`` gives independent functions.
    """

    def __init__(self, values: np.ndarray, seed: int = 0):
        self.up, self.down = powers(len(values) + 1, seed)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:-1], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return mix(h + (ends - starts).astype(np.uint64) * np.uint64(_ODD))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
BYTE_VALUES.flags.writeable = False


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return Rolling(BYTE_VALUES[data]).ranges(starts, ends)


def row_values(batch: pa.RecordBatch, column: str, first: int, end: int) -> np.ndarray:
    return batch.column(column)[first:end].to_numpy(zero_copy_only=False)
