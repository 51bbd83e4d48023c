"""Words of many texts at once, as NumPy arrays over Arrow string columns.

The helpers here run inside Spark tasks on one Arrow batch at a time. Words are
found on the UTF-8 bytes, so an 8 MB slice of texts costs a few array passes
instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of texts handled at once; a single longer text is still taken whole.
SLICE_BYTES = 8 << 20

# Bytes that belong to a word. Any byte of a non-ASCII character does.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_2 = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)
# FIRST_BYTES[n] keeps the first n bytes of a little-endian 64-bit number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> HALF)) * ODD_2
    x = (x ^ (x >> HALF)) * ODD_2
    return x ^ (x >> HALF)


@dataclass
class Words:
    """The words of a column of texts.

    starts and ends are byte positions in data; the words of text i are those
    numbered first[i] to first[i + 1] - 1.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_bytes: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first `longest` bytes."""
        sizes = self.ends - self.starts
        if longest is not None:
            sizes = np.minimum(sizes, longest)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, 0, (1,))
        out = sizes.astype(np.uint64) * ODD
        at, left, rows = self.starts, sizes, None
        while len(at):
            part = eight[at] & FIRST_BYTES[np.minimum(left, 8)]
            if rows is None:
                out = mixed(out ^ part)
            else:
                out[rows] = mixed(out[rows] ^ part)
            more = np.flatnonzero(left > 8)
            rows = more if rows is None else rows[more]
            at, left = at[more] + 8, left[more] - 8
        return out


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def find_words(texts: pa.Array, member: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Maximal runs of member bytes in each text; lower folds A-Z first."""
    data, at = text_buffer(texts)
    if lower:
        data = LOWER[data]
    inside = member[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, at), np.diff(at))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive entries, by its first entry.

    Runs are put together from runs of one, two, four and so on.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, part, size = None, 0, hashes, 1
    while True:
        if length & size:
            tail = part[done:done + n]
            out = tail if out is None else mixed(out * ODD + tail)
            done += size
        if done == length:
            return out
        part = mixed(part[:-size] * ODD + part[size:])
        size *= 2


def runs_inside(words: Words, length: int) -> np.ndarray:
    """Numbers of the words at which a run of `length` words of one text starts."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    owners = words.owners()
    return np.flatnonzero(owners[:n] == owners[length - 1:])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches into pieces of whole rows with at most SLICE_BYTES of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0)
                         .to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            upto = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(row, upto - row)
            row = upto


def found_at(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each wanted number its place in the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    # Most wanted numbers are in no key: a small table of leading bits sorts them out.
    bits = np.uint64(64 - min(24, max(8, int(len(keys)).bit_length() + 3)))
    some = np.zeros(1 << (64 - int(bits)), bool)
    some[keys >> bits] = True
    out = np.full(len(wanted), -1)
    maybe = np.flatnonzero(some[wanted >> bits])
    place = np.minimum(np.searchsorted(keys, wanted[maybe]), len(keys) - 1)
    hit = keys[place] == wanted[maybe]
    out[maybe[hit]] = place[hit]
    return out
