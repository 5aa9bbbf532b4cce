"""Vectorised splitting of texts into words and of words into hashed shingles, over Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
#: Odd multiplier of the rolling hash; any odd constant has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 1


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit integers, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


BYTE_KEYS = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_KEYS = BYTE_KEYS.copy()
FOLDED_KEYS[65:91] = BYTE_KEYS[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def slices(batch: pa.RecordBatch, column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts hold about `size` bytes, one row at least, so that memory stays bounded."""
    if not batch.num_rows:
        return
    lengths = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
    part = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset of each text in them; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, A-Z folded to a-z, and the index of each text's first word (with the total at the end).

    A word is a run of bytes other than white space (9 to 13 and 32); words never cross
    texts. The work is done in pieces cut at white space, so a very long text needs no
    more than a few times its own size.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | first[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | first[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    out = np.zeros(len(start), np.uint64)
    done = 0
    while done < len(start):
        at = start[done]
        upto = max(done + 1, int(np.searchsorted(end, at + PIECE, "right")))
        a, b = start[done:upto] - at, end[done:upto] - at
        n = int(b[-1])
        up, down = power_tables(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(FOLDED_KEYS[data[at : at + n]] * up[:n], out=sums[1:])
        out[done:upto] = scramble((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        done = upto
    return out, np.searchsorted(start, offsets)


_tables: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's base and of its inverse, kept for the next call."""
    global _tables
    if len(_tables[0]) < n:
        size = max(n, PIECE + 1)
        _tables = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
    return _tables


def shingles(column: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `width` words.

    A text with fewer words gives one hash of its whole word sequence; one without words
    gives none.
    """
    words, at = word_hashes(*text_bytes(column))
    count = np.diff(at)
    end = np.repeat(at[1:], count)
    place = np.arange(len(words))
    mixed = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k, factor in enumerate(scramble(np.arange(11, 11 + width, dtype=np.uint64)) | np.uint64(1)):
        mixed += np.where(place + k < end, padded[k : k + len(words)], 0) * factor
    mixed = scramble(mixed)
    last = np.maximum(at[1:] - width + 1, np.minimum(at[:-1] + 1, at[1:]))
    return [np.unique(mixed[a:b]) for a, b in zip(at[:-1], last)]
