"""Words of whole Arrow text columns as NumPy arrays.

The text operators cut texts into words at ASCII white space and compare runs
of words.  Doing that for a whole Arrow batch at once, on its byte buffer,
costs a few nanoseconds per byte and never builds a Python string per word.

A word is identified by a 64-bit hash of its bytes; a run of words by a hash
of its word hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_ODD1 = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)
_ODD3 = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LENGTH_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows (null counts as empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    cuts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[cuts[0]:cuts[-1]], cuts - cuts[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * _ODD3
    h = (h ^ (h >> np.uint64(29))) * _ODD2
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = ends - starts
    h = length.astype(np.uint64) * _ODD1
    at, left = starts, length
    todo = None  # all spans in the first turn, then only the longer ones
    while len(at):
        part = eights[at] & _LENGTH_MASK[np.minimum(left, 8)]
        if todo is None:
            h = mix(h ^ part)
            todo = np.flatnonzero(left > 8)
        else:
            h[todo] = mix(h[todo] * _ODD1 ^ part)
            todo = todo[left > 8]
        more = left > 8
        at, left = at[more] + 8, left[more] - 8
    return h


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    data: np.ndarray     # the bytes the spans refer to
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    first: np.ndarray    # for each text, the index of its first word; one more entry at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def place(self) -> np.ndarray:
        """For each word, its position in its text, from 0."""
        return np.arange(len(self.starts)) - np.repeat(self.first[:-1], self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def split_words(column: pa.Array, lower: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """Cut every text at runs of ``gaps`` bytes (ASCII white space); ``lower`` folds A-Z only."""
    data, cuts = text_bytes(column)
    solid = np.empty(len(data) + 1, dtype=bool)
    np.logical_not(gaps[data], out=solid[:-1])
    solid[-1] = False
    before = np.empty(len(data) + 1, dtype=bool)  # the previous byte belongs to a word of the same text
    before[0] = False
    before[1:] = solid[:-1]
    edge = cuts[:-1]
    opens = solid.copy()
    opens &= ~before
    opens[edge[solid[edge]]] = True
    starts = np.flatnonzero(opens)
    closes = before & ~solid
    closes[edge[before[edge]]] = True
    ends = np.flatnonzero(closes)
    if lower:
        data = _LOWER[data]
    return Words(data, starts, ends, np.searchsorted(starts, cuts))


def run_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each word (by doubling, so in log2 steps).

    Runs that would pass the end of the array are left out; runs that pass the
    end of a text must be masked by the caller.
    """
    n = len(word_hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, power, size, done = None, word_hashes, 1, 0
    while True:
        if length & size:
            part = power[done:done + n]
            total = mix(part) if total is None else mix(total * _ODD1 + part)
            done += size
        size *= 2
        if size > length:
            return total
        half = size // 2
        power = mix(power[:-half] * _ODD1 + power[half:])


def in_slices(batches, *columns: str, limit: int = 4 << 20):
    """Cut Arrow batches into row ranges of about ``limit`` bytes in the text ``columns``, so that memory stays bounded.

    A row longer than the limit makes a slice of its own.
    """
    for batch in batches:
        cuts = sum(text_bytes(batch.column(batch.schema.get_field_index(c)))[1] for c in columns)
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(cuts, cuts[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by single spaces."""
    index, row = np.flatnonzero(kept), words.row()[kept]
    final = np.ones(len(index), dtype=bool)
    final[:-1] = row[1:] != row[:-1]
    starts, sizes = words.starts[index], words.ends[index] - words.starts[index]
    # Cover each word and, but for a text's last one, the byte after it, which then becomes the space.
    flags = np.zeros(len(words.data) + 1, dtype=np.int8)
    flags[starts] += 1
    flags[starts + sizes] -= 1
    covered = np.cumsum(flags[:-1], dtype=np.int8).astype(bool)
    data, gaps = words.data.copy(), (starts + sizes)[~final]
    covered[gaps], data[gaps] = True, 0x20
    length = np.bincount(row, weights=sizes + ~final, minlength=len(words.first) - 1).astype(np.int64)
    cuts = np.concatenate([[0], np.cumsum(length)])
    text = pa.py_buffer(data[covered].tobytes())
    return pa.LargeStringArray.from_buffers(len(length), pa.py_buffer(cuts.tobytes()), text).cast(pa.string())
