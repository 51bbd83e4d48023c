"""Finds benchmark passages in documents by a prefix-filtered join on shingles.

Every benchmark item is cut into windows of consecutive words. A document can only
contain a window if it contains the window's rarest shingle, so this one shingle is
all that is joined. Its place in the window then gives the only place where the
window could start, and the words there are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekit.llm.words import ALPHANUMERIC, Words, find_words, found_at, run_hashes, runs_inside, slices

SHINGLE_WORDS = 3
# Characters of benchmark text that one pass over the documents compares with.
BLOCK_CHARS = 2_000_000


class ItemWindows:
    """The distinct windows of one block of benchmark items, by window length."""

    def __init__(self, items: pd.DataFrame, window_words: int):
        words = find_words(pa.array(items["text"], pa.string()), ALPHANUMERIC, lower=True)
        hashes, counts, owners = words.hashes(), words.counts(), words.owners()
        self.groups = []
        for length in sorted(set(np.minimum(counts[counts > 0], window_words).tolist())):
            starts = runs_inside(words, length)
            if length < window_words:
                starts = starts[counts[owners[starts]] == length]
            keys = run_hashes(hashes, length)[starts]
            order = np.argsort(keys, kind="stable")
            _, first = np.unique(keys[order], return_index=True)
            self.groups.append({
                "length": length, "shingle": min(length, SHINGLE_WORDS),
                "words": hashes[starts[order[first]][:, None] + np.arange(length)],
                "items": np.split(owners[starts[order]], first[1:])})
        self.ids = items["item_id"].astype(object).tolist()

    def shingles(self) -> dict[int, np.ndarray]:
        """The distinct shingle hashes of the windows, by shingle size."""
        found: dict[int, list] = {}
        for g in self.groups:
            for row in g["words"]:
                found.setdefault(g["shingle"], []).append(run_hashes(row, g["shingle"]))
        return {size: np.unique(np.concatenate(rows)) for size, rows in found.items()}

    def choose_prefixes(self, frequency: dict[int, int]) -> None:
        """Takes each window's rarest shingle as its prefix; of equally rare ones the first."""
        for g in self.groups:
            all_keys = np.array([run_hashes(row, g["shingle"]) for row in g["words"]])
            rarity = np.vectorize(lambda key: frequency.get(int(key), 0), otypes=[np.int64])(all_keys)
            offset = rarity.argmin(axis=1)
            key = all_keys[np.arange(len(all_keys)), offset]
            order = np.argsort(key, kind="stable")
            g["prefixes"], g["first"] = np.unique(key[order], return_index=True)
            g["first"] = np.append(g["first"], len(order))
            g["order"], g["offset"] = order, offset

    def occurrences(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        """For each window length: first words and window numbers of all occurrences."""
        text_ends = np.repeat(words.first[1:], words.counts())
        for g in self.groups:
            starts = runs_inside(words, g["shingle"])
            key = found_at(g["prefixes"], run_hashes(hashes, g["shingle"])[starts])
            at, key = starts[key >= 0], key[key >= 0]
            for nth in range(int(np.diff(g["first"]).max())):  # windows that share a prefix
                held = g["first"][key] + nth < g["first"][key + 1]
                at, key = at[held], key[held]
                window = g["order"][g["first"][key] + nth]
                start = at - g["offset"][window]
                fits = (start >= 0) & (start + g["length"] <= text_ends[at])
                start, window, anchor = start[fits], window[fits], at[fits]
                same = text_ends[start] == text_ends[anchor]
                for k in range(g["length"]):
                    same[same] = hashes[start[same] + k] == g["words"][window[same], k]
                yield g, start[same], window[same]


def _frequencies(docs: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, int]:
    """In how many places of all documents each wanted shingle stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in wanted.items()}
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            for size, keys in wanted.items():
                place = found_at(keys, run_hashes(hashes, size)[runs_inside(words, size)])
                totals[size] += np.bincount(place[place >= 0], minlength=len(keys))
        for size, keys in wanted.items():
            some = totals[size] > 0
            yield pa.RecordBatch.from_arrays([pa.array(keys[some].view(np.int64)), pa.array(totals[size][some])],
                                             names=["key", "n"])

    rows = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return {key & (2 ** 64 - 1): n for key, n in rows.collect()}  # at most one row per benchmark shingle


def _find(windows: ItemWindows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            owners = words.owners()
            edge = np.zeros(len(words) + 1, np.int64)
            items: list[set] = [set() for _ in range(batch.num_rows)]
            for g, start, window in windows.occurrences(words, words.hashes()):
                np.add.at(edge, start, 1)
                np.add.at(edge, start + g["length"], -1)
                for text, number in np.unique(np.stack([owners[start], window], axis=1), axis=0):
                    items[text].update(g["items"][number].tolist())
            covered = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
            cuts = np.searchsorted(covered, words.first)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("version"), pa.array(words.counts(), pa.int64()),
                pa.array([covered[a:b] - f for a, b, f in zip(cuts, cuts[1:], words.first)], pa.list_(pa.int64())),
                pa.array([sorted({str(windows.ids[i]) for i in found}) for found in items], pa.list_(pa.string())),
            ], names=["doc_id", "version", "n_words", "hit_words", "items"])
    return find


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Which words of each document repeat a passage of a benchmark.

    docs needs doc_id (long) and text, benchmark item_id and text; other columns are
    left aside. A passage is window_words consecutive words of an item, or all
    words of a shorter one. Words are runs of letters and digits, and A-Z count as
    a-z. Returns one row per input row: doc_id, n_words, hit_words (numbers of the
    words inside an occurrence, from 0) and items (ids of the items met, as sorted
    strings).

    Null and empty texts have no words, and items without words or without an id
    are never met. With an empty benchmark nothing is hit.

    The benchmark is taken in blocks of about BLOCK_CHARS characters, each of which
    every task can hold. The documents are read twice for each block: to count the
    block's shingles, then to find its windows.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    schema = "doc_id long, version long, n_words long, hit_words array<long>, items array<string>"
    found = None
    for block in range(blocks):
        windows = ItemWindows(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas(),
                              window_words)
        windows.choose_prefixes(_frequencies(docs, windows.shingles()) if windows.groups else {})
        part = (docs.selectExpr("doc_id", "xxhash64(text) as version", "text").mapInArrow(_find(windows), schema)
                .withColumn("block", F.lit(block)))
        found = part if found is None else found.union(part)
    if blocks == 1:
        return found.drop("version", "block")
    # Rows with the same id and text have the same hits; one of them speaks for all in each block.
    row = ["doc_id", "version", "n_words"]
    once = found.groupBy(*row, "block").agg(
        F.any_value("hit_words").alias("hit_words"), F.any_value("items").alias("items"), F.count("*").alias("rows"))
    merged = once.groupBy(*row).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.max("rows").alias("rows"))
    return (merged.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "n_words", "hit_words", "items"))
