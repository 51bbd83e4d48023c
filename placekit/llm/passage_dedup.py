"""Removes passages that occur more than once in a corpus.

A passage is a window of consecutive words. Most windows are unique, and a count-min
sketch finds out which cannot be: every partition counts its windows in a sketch, the
merged sketch never counts too few, and only windows that it takes for repeated are
grouped exactly. To keep the sketch small it counts anchors: of the short runs in
a window the one with the lowest hash, which equal windows have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekit.llm.words import ODD, Words, find_words, mixed, run_hashes, runs_inside, slices
from placekit.session import parquet_store

# Two counters for each cell number of this many bits make one block of a sketch.
BLOCK_BITS = 16
# A merged sketch has between 2 ** 20 and 2 ** 27 cells (16 MB) in each of its rows.
LEAST_BITS, MOST_BITS = 20, 27
ROWS = 2
# Tells different texts with one doc_id apart.
VERSION = "hash(text) as version"


def window_anchors(words: Words, hashes: np.ndarray, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Of all windows inside texts: first word, and first word of the anchor.

    The anchor is the run of half a window's words with the lowest hash, the
    first of equal ones, so equal windows have it at the same offset.
    """
    starts = runs_inside(words, window_words)
    size = (window_words + 1) // 2
    runs = run_hashes(hashes, size)
    best = np.arange(len(runs))
    done = 1
    choices = window_words - size + 1
    while done < choices:  # the best of 2, 4, 8, ... runs from each word on
        step = min(done, choices - done)
        other = best[step:]
        best = np.where(runs[other] < runs[best[:len(other)]], other, best[:len(other)])
        done += step
    return starts, best[starts]


def _cells(runs: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each run in each row of a sketch."""
    seeds = np.arange(1, ROWS + 1, dtype=np.uint64) * ODD
    return [(mixed(runs ^ seed) >> np.uint64(64 - bits)).astype(np.int64) for seed in seeds]


def repeated_cells(docs: DataFrame, window_words: int, bits: int) -> list[np.ndarray]:
    """For each row of the merged sketch a bit per cell: is its count two or more?"""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):  # only cells in use are sent, so memory depends on the slice alone
            words = find_words(batch.column("text"))
            hashes = words.hashes()
            anchors = np.unique(window_anchors(words, hashes, window_words)[1])
            runs = run_hashes(hashes, (window_words + 1) // 2)[anchors]
            del words, hashes, anchors
            for row, cells in enumerate(_cells(runs, bits)):
                used, n = np.unique(cells, return_counts=True)
                if not len(used):
                    continue
                blocks = used >> BLOCK_BITS
                first = np.flatnonzero(np.diff(blocks, prepend=-1))
                parts = [(x % (1 << BLOCK_BITS)).astype(np.uint16) for x in np.split(used, first[1:])]
                counts = np.split(n > 1, first[1:])
                yield pa.RecordBatch.from_arrays([
                    pa.array((blocks[first] + (row << bits - BLOCK_BITS)).astype(np.int32)),
                    pa.array([x[~more].tobytes() for x, more in zip(parts, counts)], pa.binary()),
                    pa.array([x[more].tobytes() for x, more in zip(parts, counts)], pa.binary()),
                ], names=["block", "once", "more"])

    def merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << BLOCK_BITS, np.int64)
        for part in parts:
            for once, more in zip(part["once"], part["more"]):
                counts[np.frombuffer(once, np.uint16)] += 1
                counts[np.frombuffer(more, np.uint16)] += 2
        yield pd.DataFrame({"block": [key[0]], "bits": [np.packbits(counts > 1).tobytes()]})

    merged = (docs.select("text").mapInArrow(sketch, "block int, once binary, more binary")
              .groupBy("block").applyInPandas(merge, "block int, bits binary"))
    out = np.zeros((ROWS << bits - BLOCK_BITS, (1 << BLOCK_BITS) // 8), np.uint8)
    for block, row in merged.toLocalIterator():  # at most 2 ** MOST_BITS bits a row
        out[block] = np.frombuffer(row, np.uint8)
    return list(out.reshape(ROWS, -1))


def repeated_windows(docs: DataFrame, window_words: int, bits: int) -> DataFrame:
    """(doc_id, version, starts): first words of all windows that also start anywhere else."""
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window_words, bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            hashes = words.hashes()
            starts, anchors = window_anchors(words, hashes, window_words)
            runs = run_hashes(hashes, (window_words + 1) // 2)
            maybe = np.zeros(len(runs), bool)
            used = np.unique(anchors)
            maybe[used] = True
            for row, cells in zip(sketch.value, _cells(runs[used], bits)):
                maybe[used] &= (row[cells >> 3] >> (7 - (cells & 7)) & 1).astype(bool)
            starts = starts[maybe[anchors]]
            keys = run_hashes(hashes, window_words)[starts]
            checks = run_hashes(mixed(hashes ^ ODD), window_words)[starts]
            # One row speaks for all equal windows of a batch; the others are known to be repeated.
            order = np.lexsort((checks, keys))
            first = np.ones(len(order), bool)
            first[1:] = (np.diff(keys[order]) != 0) | (np.diff(checks[order]) != 0)
            copies = np.diff(np.append(np.flatnonzero(first), len(order)))
            speaks, n = np.zeros(len(order), bool), np.full(len(order), 2)
            speaks[order[first]] = True
            n[order[first]] = np.minimum(copies, 2)
            owner = words.owners()[starts]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.where(speaks, keys, starts.astype(np.uint64)).view(np.int64)),
                pa.array(np.where(speaks, checks, np.uint64(0)).view(np.int64)),
                pa.array(n.astype(np.int8)), batch.column("doc_id").take(pa.array(owner)),
                batch.column("version").take(pa.array(owner)), pa.array((starts - words.first[owner]).astype(np.int32)),
            ], names=["key", "check", "n", "doc_id", "version", "start"])

    rows = docs.selectExpr("doc_id", VERSION, "text").mapInArrow(
        candidates, "key long, check long, n byte, doc_id long, version int, start int")
    # Windows known to be repeated have check 0 and n 2; they need no company.
    return (rows.withColumn("seen", F.expr("sum(n) over (partition by key, check)")).where("seen > 1")
            .groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts")))


def without_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Removes every word inside a window of words that also starts anywhere else.

    docs needs doc_id (long) and text; other columns are left
    aside. Words are separated by ASCII white space and compared as they are.
    All copies of a repeated passage go, the first one too, and windows are
    judged on the texts as given. Returns one row per input row: doc_id, text (the words
    that are left, joined by one space), n_words and n_removed.

    Null and empty texts have no words and give an empty text. Rows without a
    doc_id are compared with the others, but lose nothing themselves. Rows that repeat a document
    lose all windows; different texts with one doc_id each lose their own. An empty table gives an empty result.

    The sketch grows with the corpus up to 2 ** MOST_BITS cells a row; in a still larger corpus it
    lets more windows through to the exact grouping, with the same result.
    """
    store = parquet_store(docs.sparkSession, "repeated-passages")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    # An anchor comes about every 50 characters; at most a cell in four is to be in use.
    bits = min(MOST_BITS, max(LEAST_BITS, int(chars // 12).bit_length()))
    starts = store(repeated_windows(docs, window_words, bits))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, n_words, n_removed = [], [], []
            for text, begun in zip(batch.column("text"), batch.column("starts")):
                left = (text.as_py() or "").encode().split()
                n_words.append(len(left))
                if begun.is_valid:
                    edge = np.zeros(len(left) + window_words + 1, np.int64)
                    at = begun.values.to_numpy()
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + window_words, -1)
                    left = [left[i] for i in np.flatnonzero(np.cumsum(edge)[:len(left)] == 0)]
                texts.append(b" ".join(left).decode())
                n_removed.append(n_words[-1] - len(left))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()),
                pa.array(n_removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return (docs.selectExpr("doc_id", VERSION, "text").join(starts, ["doc_id", "version"], "left")
            .mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long"))
